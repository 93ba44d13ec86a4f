"""Incrementally update a populated warehouse and report what changed.

Only new raw files are parsed. The per-article and per-researcher tables are updated incrementally,
as are the co-author graph, both kinds of name matches, the identities and the resolved
collaborations. The star schema is rebuilt from those, and only if its inputs have changed.
"""

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bylines.concurrency import run_concurrently
from bylines.plans import harvest, identities, propagation, refresh, relations, tables
from bylines.plans.run import DEFAULT_AS_OF, Run
from bylines.plans.stamps import source_states, table_stamps
from bylines.plans.stored_run import StoredRun
from bylines.sources.inline import inline_table
from bylines.sources.raw import RESPONSE_SCHEMAS, SCHEMAS, verify_schemas
from bylines.sources.registry import Registry
from bylines.sources.store import Warehouse
from bylines.staging.authors import AUTHORSHIP_KEY
from bylines.staging.current import ParsedArticles
from bylines.staging.responses import DeliveredResponses

DEFAULT_CUT = datetime.datetime(2024, 1, 1)

# The tables included in the change report, mapped to their key columns.
REPORTED_KEYS = {
    "fill_article_vectors": ("article_doi",),
    "classify_article_language": ("article_doi",),
    "match_by_shared_work": ("article_doi", "author_sid", "orcid_id"),
    "author_components": ("author_sid",),
    "resolved_collaborations": AUTHORSHIP_KEY,
    "dim_article": ("article_sid",),
    "dim_author": ("author_sid",),
    "fact_collaboration": AUTHORSHIP_KEY,
    "fact_article": ("article_sid",),
    "fact_collaboration_novelty": ("article_sid", "institution_sid"),
    "fact_author_collaborativeness": ("author_sid",),
}


def harvest_pending(
    run: Run, warehouse: Warehouse, registry: Registry | None = None, batches: int = 1
) -> DataFrame:
    """Harvest pending records from ``registry``, which defaults to the delivered responses."""
    if registry is None:
        registry = DeliveredResponses(*map(run.source, RESPONSE_SCHEMAS))
    dois = run.plan(tables.select_member_articles)
    existing = map(run.source, harvest.RESPONSE_TABLES)
    return harvest.harvest(registry, dois, *existing, warehouse, batches)


def refresh_from_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of: datetime.date = DEFAULT_AS_OF,
    loaded_before: datetime.datetime | None = None,
    with_harvest: bool = False,
) -> DataFrame:
    """Produce the same tables and report as ``full_refresh``, using the stored archive.

    The first run parses all records into the archive; later runs parse only new files.
    ``with_harvest`` queries the registry for new member DOIs before the staging layer is built.
    """
    verify_schemas(spark, data_dir, SCHEMAS)
    reused = (*propagation.MAINTAINED, *relations.MAINTAINED, *identities.MAINTAINED)
    source_run = StoredRun(
        spark, data_dir, output_dir, (), reused, loaded_before=loaded_before
    )
    warehouse = source_run.warehouse
    members = source_run.keep(tables.members)
    article_staging = propagation.ArticleStaging(warehouse, members)
    raw_articles = source_run.source_by_file("article_records")
    article_staging.archive_new_files(
        raw_articles, name=str(as_of), is_whole=loaded_before is None
    )
    if with_harvest:
        article_staging.catch_up_member_dois()
        harvest_pending(source_run, warehouse)

    def update_researchers() -> None:
        records = map(
            source_run.source_by_file,
            ("researcher_api_records", "researcher_dump_records"),
        )
        propagation.merge_new_researchers(warehouse, members, *records)

    def run_in_parallel(*steps: Callable[[], None]) -> None:
        run_concurrently(spark, lambda step: step(), steps)

    run_in_parallel(article_staging.catch_up, update_researchers)
    relation_tables = relations.Relations(warehouse, article_staging)
    run_in_parallel(
        relation_tables.catch_up_authors, relation_tables.catch_up_shared_work
    )
    identities.Identities(warehouse, as_of).catch_up()

    # Duplicates, stale versions and non-member articles do not affect the member article checksum.
    parsed = ParsedArticles(
        warehouse.table(propagation.parsed_articles.__name__).read()
    )
    member_articles = parsed.rows.filter("is_member_article")
    checksum_df = member_articles.agg(F.bit_xor(F.xxhash64("article_doi", "digest")))
    states = source_states(data_dir, warehouse) | {
        "article_records": article_staging.archive.table.writes()[-1].name,
        tables.MEMBER_ARTICLES: (checksum_df.first()[0], members.digest),
        tables.AS_OF: as_of,
    }
    stamps = table_stamps(states, revision="")
    run = StoredRun(
        spark, data_dir, warehouse.root, refresh.STORED_TABLES, reused, stamps, as_of
    )
    run.assuming({tables.current_articles: parsed, tables.members: members})
    return refresh.build_stale_tables(run)


def update_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of: datetime.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Harvest the registry, ingest new data, and compare the reported tables before and after.

    Stored vectors and languages are kept, and only missing ones are added. Like a refresh, an
    update can be interrupted and rerun; its report is relative to the tables at the start of the
    current call.
    """
    warehouse = Warehouse(spark, output_dir)
    # Published directories are immutable, so these DataFrames keep reading the pre-update rows.
    snapshots = {name: warehouse.table(name).read() for name in REPORTED_KEYS}
    refresh_from_archive(spark, data_dir, output_dir, as_of, with_harvest=True)

    def count_changes(name: str) -> tuple:
        old_keys = snapshots[name].selectExpr(
            *REPORTED_KEYS[name], "1 AS old", "0 AS new"
        )
        new_keys = (
            warehouse.table(name).read().selectExpr(*REPORTED_KEYS[name], "0", "1")
        )
        by_key = old_keys.union(new_keys).groupBy(*REPORTED_KEYS[name])
        counts = by_key.agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
        totals = counts.selectExpr(
            "sum(old)", "sum(new)", "count_if(old = 0)", "count_if(new = 0)"
        )
        return name, *(total or 0 for total in totals.first())

    rows = run_concurrently(spark, count_changes, REPORTED_KEYS)
    counts_schema = (
        "rows_before bigint, rows_after bigint, keys_added bigint, keys_removed bigint"
    )
    return inline_table(spark, rows, f"table_name string, {counts_schema}")


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut: datetime.datetime = DEFAULT_CUT,
) -> DataFrame:
    """Run ``update_warehouse`` to report the changes from articles loaded since ``cut`` (UTC).

    An unpopulated warehouse is first initialized from the articles loaded before ``cut``.
    """
    warehouse = Warehouse(spark, output_dir)
    if not REPORTED_KEYS.keys() <= set(warehouse.table_names()):
        refresh_from_archive(spark, data_dir, warehouse.root, loaded_before=cut)
    return update_warehouse(spark, data_dir, warehouse.root)
