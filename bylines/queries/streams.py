"""Streaming jobs that process the full history of a raw table.

When rerun with the same ``output_dir``, each job resumes from its checkpoint. Pass ``arrivals`` to
read the table's rows from a different stream.
"""

from pyspark.sql import DataFrame, SparkSession

from bylines.sources.raw import read_source
from bylines.sources.store import Warehouse
from bylines.staging.members import Members
from bylines.streaming import jobs
from bylines.streaming.arrivals import replay_source

OptionalStream = DataFrame | None


def stream_lookup_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: OptionalStream = None,
) -> DataFrame:
    """Request a registry lookup exactly once for every new member DOI in the stream.

    DOIs already in ``doi_lookups`` are skipped, and requests are never retracted.
    """
    warehouse = Warehouse(spark, output_dir)
    records = arrivals or replay_source(spark, data_dir, "article_records")
    members = Members(read_source(spark, data_dir, "institutions"))
    lookups = read_source(spark, data_dir, "doi_lookups")
    return jobs.lookup_requests(records, members, lookups, warehouse).catch_up()


def stream_current_articles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: OptionalStream = None,
) -> DataFrame:
    """Maintain the latest record for each article, ignoring duplicates and stale versions.

    The stored table holds the full records; the result includes only their ``record_md5``.
    """
    warehouse = Warehouse(spark, output_dir)
    records = arrivals or replay_source(spark, data_dir, "article_records")
    current = jobs.current_articles(records, warehouse).catch_up()
    return current.selectExpr(
        "article_doi",
        "index_date",
        "publication_date",
        "cited_count",
        "md5(record_json) AS record_md5",
    )


def stream_monthly_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: OptionalStream = None,
) -> DataFrame:
    """Maintain running counts of incoming records per index month and publisher.

    ``late_count`` counts records delivered more than 30 days after indexing. Late records are never
    dropped.
    """
    warehouse = Warehouse(spark, output_dir)
    records = arrivals or replay_source(spark, data_dir, "article_records")
    return jobs.monthly_intake(records, warehouse).catch_up()


def stream_research_area(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: OptionalStream = None,
) -> DataFrame:
    """Classify article vectors into research areas as they arrive.

    The output is append-only, so an article with two different vectors may get two areas.
    """
    warehouse = Warehouse(spark, output_dir)
    vectors = arrivals or replay_source(spark, data_dir, "article_vectors")
    exemplars = read_source(spark, data_dir, "exemplar_vectors")
    return jobs.research_areas(vectors, exemplars, warehouse).catch_up()


def stream_pair_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: OptionalStream = None,
) -> DataFrame:
    """Maintain the collaboration history of every co-author pair.

    Each DOI counts once per pair, even if the pair appears in several of its versions.
    """
    warehouse = Warehouse(spark, output_dir)
    records = arrivals or replay_source(spark, data_dir, "article_records")
    members = Members(read_source(spark, data_dir, "institutions"))
    return jobs.pair_totals(records, members, warehouse).catch_up()
