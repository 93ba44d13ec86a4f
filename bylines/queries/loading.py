"""Loads that can be stopped and repeated without losing or doubling a row."""

import datetime
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bylines.concurrency import run_concurrently
from bylines.operators.joins import lookup
from bylines.plans import (
    deliveries,
    harvest,
    identities,
    index_months,
    propagation,
    refresh,
    relations,
    tables,
    update,
)
from bylines.plans.run import DEFAULT_AS_OF, Run
from bylines.plans.stored_run import StoredRun, store_table
from bylines.sources.store import Warehouse
from bylines.staging.authors import AUTHORSHIP_KEY

# First the whole history, then the months around the large re-indexing of March 2023 once more.
BACKFILL_RANGES = (
    (datetime.date(2021, 1, 1), datetime.date(2024, 12, 1)),
    (datetime.date(2022, 11, 1), datetime.date(2023, 4, 1)),
)

# First the candidates are found; a later run groups the stored ones and classifies the vectors.
SWITCHED_RUNS = (
    (
        "select_member_articles",
        "collaboration_flags",
        "match_by_shared_work",
        "match_by_neighborhood",
    ),
    ("author_components", "classify_research_area"),
)


def switched_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Sequence[Collection[str]] = SWITCHED_RUNS,
) -> DataFrame:
    """Refresh in several ``runs``, each with only its tasks switched on; report on the last.

    A task reads what earlier runs have stored, so that an expensive one need not be repeated.
    """
    output_dir = Warehouse(spark, output_dir).root
    all_off = {task.__name__: "FALSE" for task in refresh.SWITCHABLE_TASKS}
    for tasks in runs:
        switches = all_off | dict.fromkeys(tasks, refresh.SWITCHED_ON)
        report = refresh.run_switched_tasks(spark, data_dir, output_dir, switches)
    return report


def pending_doi_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member DOIs that have not been looked up in the researcher registry yet.

    A lookup that found nobody counts as done. Nothing is fetched; that is the harvest's job.
    """
    return tables.pending_doi_lookups(Run(spark, data_dir))


def pending_researcher_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store, and log the number of, the ids that lookups found but whose records are missing.

    A stored error answer counts as fetched, so that a removed record is not asked for again.
    """
    return store_table(spark, data_dir, output_dir, tables.pending_researcher_ids)


def harvest_researcher_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the registry's delivered answer for every pending DOI, and then for every pending id.

    Keys without a readable response stay pending. The report has, for both answer tables, the keys
    ``requested`` now and the rows ``stored`` by all harvests.
    """
    return update.harvest_pending(Run(spark, data_dir), Warehouse(spark, output_dir))


def append_researcher_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, sittings: int = 2
) -> DataFrame:
    """Load the fetched record of every listed researcher once, and fingerprint what is stored.

    Each of the ``sittings`` loads one batch through the stage table and stops. The next one knows
    only what is stored.
    """
    run = Run(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    wanted = harvest.listed_ids(run.source("doi_lookups"))
    loader = harvest.StagedLoad.into(warehouse, "researcher_records", "orcid_id")

    def ask(ids: DataFrame) -> DataFrame:
        return harvest.get_stored_responses(ids, run.source("researcher_api_records"))

    for remaining in range(sittings, 0, -1):
        loader.load(wanted, ask, batches=remaining, stop_after=1)
    return loader.target.read().selectExpr(
        "orcid_id",
        "md5(record_json) AS record_md5",
        "length(record_json) AS record_length",
    )


def replace_index_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = 2023,
    month: int = 3,
) -> DataFrame:
    """Reload one index month of the flattened archive, and read its author rows back.

    Use it when a month has been delivered anew. All other months stay as they are.
    """
    first_day = datetime.date(year, month, 1)
    archive = _load_archive(spark, data_dir, output_dir, [(first_day, first_day)])
    return archive.filter(F.col("index_month") == first_day).select(
        *index_months.AUTHOR_COLUMNS
    )


def backfill_index_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ranges: Sequence[tuple[datetime.date, datetime.date]] = BACKFILL_RANGES,
) -> DataFrame:
    """Load each range of months into the flattened archive, and count what each month holds.

    A range replaces exactly its own months, so ranges may overlap and be repeated.
    """
    return (
        _load_archive(spark, data_dir, output_dir, ranges)
        .groupBy("index_month")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("article_doi").alias("article_count"),
            F.count("member_sid").alias("member_rows"),
        )
    )


def merge_article_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each year's deliveries into the table of current records, and count the changes.

    A stale version that arrives late never overwrites a newer one.
    """
    target = Warehouse(spark, output_dir).table(deliveries.TABLE)
    raw = Run(spark, data_dir).source("article_records")
    return deliveries.merge_yearly_deliveries(raw, target)


def update_from_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive each year's delivery, oldest first, and list the authorships that each has changed.

    A delivery is parsed once, and the staging tables are worked out anew only for its articles. The
    log shows what a consumer of ``collaboration_flags`` has to add, remove or change.
    """
    run = Run(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    raw = run.source("article_records")
    staging = propagation.ArticleStaging(warehouse, run.keep(tables.members))
    # Without any record, one empty delivery still makes the tables.
    for year, delivery in list(deliveries.yearly_deliveries(raw)) or [(0, raw)]:
        staging.deliver(delivery, name=str(year))
    changes = warehouse.table(propagation.CHANGE_LOG).read()
    return changes.selectExpr(
        "try_cast(delivery AS INT) AS delivery_year", "* EXCEPT (delivery)"
    )


def name_match_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut: datetime.datetime = update.DEFAULT_CUT,
) -> DataFrame:
    """The pairs of similarly named authors that new article records add or withdraw.

    Whoever reviews such pairs need then look only at these. The co-author graph and its matches are
    patched around the authors of the new records. A warehouse that lacks them is first filled from
    the articles loaded before ``cut`` (UTC).
    """
    run = Run(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    staging = propagation.ArticleStaging(warehouse, run.keep(tables.members))
    matches = warehouse.table(tables.match_by_neighborhood.__name__)

    def deliver(source: Run, name: str) -> None:
        staging.deliver(source.source("article_records"), name)
        relations.Relations(warehouse, staging).catch_up_authors()

    if not matches.exists():
        deliver(Run(spark, data_dir, loaded_before=cut), f"before-{cut.date()}")
    before = matches.read()
    deliver(run, f"since-{cut.date()}")
    return relations.differences(before, matches.read())


def restated_authorships(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut: datetime.datetime = update.DEFAULT_CUT,
    as_of: datetime.date = DEFAULT_AS_OF,
) -> DataFrame:
    """The resolved authorships that new records add to or remove from unchanged bylines.

    A new article can show two earlier authors to be one person, or tie one to a researcher and an
    employer. These rows explain why figures that were already reported have moved. A warehouse
    without resolved collaborations is first filled from the articles loaded before ``cut`` (UTC).
    """
    run = Run(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    members = run.keep(tables.members)
    staging = propagation.ArticleStaging(warehouse, members)
    with_harvests = StoredRun(spark, data_dir, warehouse.root, store=())
    dialects = ("researcher_api_records", "researcher_dump_records")
    records = [with_harvests.source_by_file(table) for table in dialects]

    def deliver(source: Run, name: str) -> None:
        staging.deliver(source.source("article_records"), name)
        propagation.merge_new_researchers(warehouse, members, *records)
        related = relations.Relations(warehouse, staging)
        matchers = related.catch_up_authors, related.catch_up_shared_work
        run_concurrently(spark, lambda catch_up: catch_up(), matchers)
        identities.Identities(warehouse, as_of).catch_up()

    def authorships() -> list[DataFrame]:
        both = tables.collaboration_flags, tables.resolved_collaborations
        return [
            warehouse.table(r.__name__).read().select(*AUTHORSHIP_KEY) for r in both
        ]

    stored = warehouse.table(tables.resolved_collaborations.__name__)
    if not stored.exists():
        deliver(Run(spark, data_dir, loaded_before=cut), f"before-{cut.date()}")
    before = authorships()
    last_write = stored.writes()[-1].number
    deliver(run, f"since-{cut.date()}")
    patched = relations.patched_since(stored, last_write)
    before = map(patched, before)
    after = map(patched, authorships())
    printed, resolved = map(relations.differences, before, after)
    return lookup(
        resolved, printed.select("article_sid").distinct(), ["article_sid"], "anti"
    )


def _load_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    ranges: Sequence[tuple[datetime.date, datetime.date]],
) -> DataFrame:
    run = Run(spark, data_dir)
    archive = index_months.MonthlyArchive(
        Warehouse(spark, output_dir).table(index_months.TABLE)
    )
    for first, last in ranges:
        archive.load(
            run.source_by_file("article_records"), run.keep(tables.members), first, last
        )
    return archive.read()
