"""Individual star schema tables. Fact tables are stored and validated before being published."""

from pyspark.sql import DataFrame, SparkSession

from bylines.operators.packing import packed
from bylines.plans import tables
from bylines.plans.run import Recipe, Run
from bylines.plans.stored_run import StoredRun, store_table
from bylines.staging.articles import BYLINE_FIELDS, PUBLICATION_DATE
from bylines.star import bands, dimensions


def dim_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member articles with their language, text quality and collaboration type.

    ``is_relevant`` flags those usable for text analysis: English, with an abstract or references.
    """
    return tables.dim_article(Run(spark, data_dir))


def dim_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved authors, with flags for member affiliation and high collaborativeness."""
    run = Run(spark, data_dir)
    tables.parse_people(run)
    return tables.dim_author(run)


def dim_institution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member institutions, plus rows for unknown and external institutions."""
    return tables.dim_institution(Run(spark, data_dir))


def dim_research_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the research areas with surrogate keys, plus a row for unknown areas."""
    return tables.dim_research_area(Run(spark, data_dir))


def dim_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and validate the date dimension, and return it with a daily member ``article_count``.

    Articles with an unknown date map to 2030-01-01; those outside the date range are not counted.
    """
    run = StoredRun(spark, data_dir, output_dir, store=[tables.dim_date])
    articles = tables.member_articles(run, {"publication_date": PUBLICATION_DATE})
    dates = articles.select("publication_date")
    return dimensions.with_usage_count(
        run.keep(tables.dim_date), dates, "article_count"
    )


def dim_bands(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and validate the nine bands, and count the collaboration ``fact_rows`` in each.

    A nearly empty band indicates that its thresholds do not suit the alliance's data.
    """
    run = StoredRun(spark, data_dir, output_dir, store=[tables.dim_bands])
    tables.parse_sources(run, BYLINE_FIELDS)
    inputs = (
        tables.resolved_collaborations,
        tables.resolved_experience,
        tables.resolved_spans,
    )
    references = bands.band_references(*map(packed, run.keep_all(*inputs)))
    return dimensions.with_usage_count(
        run.keep(tables.dim_bands), references, "fact_rows"
    )


def fact_collaboration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store one row per article, resolved author and institution, with bands, citations and flags.

    This is the central fact table and can be sliced by any dimension.
    """
    return store_table(spark, data_dir, output_dir, tables.fact_collaboration)


def fact_article(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the collaboration features and success metrics of each member article since 2000.

    Use this table to study which types of team perform well. Missing numeric values default to 0.
    """
    return store_table(spark, data_dir, output_dir, tables.fact_article)


def fact_collaboration_novelty(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each article's novelty index, with one row per article and institution.

    The index is repeated in full on each row, so average it rather than summing across
    institutions.
    """
    return _build_and_store_author_table(
        spark, data_dir, output_dir, tables.fact_collaboration_novelty
    )


def fact_author_collaborativeness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the collaboration rate and percentile of each productive resolved author."""
    return _build_and_store_author_table(
        spark, data_dir, output_dir, tables.fact_author_collaborativeness
    )


def _build_and_store_author_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, recipe: Recipe
) -> DataFrame:
    run = StoredRun(spark, data_dir, output_dir, store=[recipe])
    tables.parse_people(run)
    return run.keep(recipe)
