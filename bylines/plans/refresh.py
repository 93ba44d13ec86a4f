"""The refresh: from raw records to the tested star schema, whole or in parts."""

import datetime
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from bylines.concurrency import run_concurrently
from bylines.operators.checks import Audit
from bylines.plans import tables
from bylines.plans.run import DEFAULT_AS_OF, Recipe
from bylines.plans.stamps import source_states, table_stamps
from bylines.plans.stored_run import FailedTestsError, StoredRun
from bylines.sources.inline import inline_table
from bylines.sources.raw import SCHEMAS, verify_schemas
from bylines.sources.store import Warehouse

REGISTRY_REQUESTS = (
    tables.select_member_articles,
    tables.pending_doi_lookups,
    tables.pending_researcher_ids,
)
MATCHING = (
    tables.match_by_shared_work,
    tables.match_by_neighborhood,
    tables.author_components,
)
CLASSIFICATION = (
    tables.fill_article_vectors,
    tables.classify_research_area,
    tables.classify_article_language,
)

# The tables of one phase are built side by side, and only once the phase before is complete.
PHASES = (
    (*tables.STAGING_TABLES, *REGISTRY_REQUESTS),
    (*MATCHING, tables.resolved_collaborations, *CLASSIFICATION),
    tables.STAR_TABLES,
)
STORED_TABLES = tuple(recipe for phase in PHASES for recipe in phase)

# The tables whose sizes tell whether a refresh went well.
REPORTED_TABLES = (
    *REGISTRY_REQUESTS,
    tables.collaboration_flags,
    *MATCHING,
    *CLASSIFICATION,
    tables.resolved_collaborations,
    tables.dim_article,
    tables.dim_author,
    tables.fact_collaboration,
    tables.fact_article,
    tables.fact_collaboration_novelty,
    tables.fact_author_collaborativeness,
)

SWITCHABLE_TASKS = (
    tables.select_member_articles,
    tables.collaboration_flags,
    *MATCHING,
    *CLASSIFICATION,
)
SWITCHED_ON = "TRUE"

_PEOPLE_SOURCES = (
    "article_records",
    "institutions",
    "researcher_api_records",
    "researcher_dump_records",
)
_VECTOR_SOURCES = ("article_vectors", "exemplar_vectors")

log = logging.getLogger(__name__)


class ControlListError(ValueError):
    """A control list does not say for every task whether it is to run."""


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime.date = DEFAULT_AS_OF,
    revision: str = "",
    loaded_before: datetime.datetime | None = None,
) -> DataFrame:
    """Build and store everything, and return the ``row_count`` of each ``REPORTED`` table.

    The staging layer comes first, then matching and classification side by side, then the star
    schema. A failure, such as a failed test, ends the refresh before anything is built on it.

    A stored table is left alone if it was built from the same files and harvested answers of its
    own ``tables.INPUTS``, and under the same ``revision``, which may be any text, such as the
    version of the code. So a stopped refresh carries on where it was.

    ``loaded_before`` (UTC) builds the tables from the articles that had arrived by then.
    """
    verify_schemas(spark, data_dir, SCHEMAS)
    warehouse = Warehouse(spark, output_dir)
    stamps = table_stamps(
        source_states(data_dir, warehouse) | {tables.AS_OF: as_of}, revision
    )
    run = StoredRun(
        spark, data_dir, warehouse.root, STORED_TABLES, (), stamps, as_of, loaded_before
    )
    return build_stale_tables(run)


def build_stale_tables(run: StoredRun) -> DataFrame:
    """Build what is not done of all ``PHASES``, and return the sizes of the ``REPORTED`` tables."""
    staging, analysis, star = (
        [r for r in phase if not run.is_done(r)] for phase in PHASES
    )
    if any(
        tables.MEMBER_ARTICLES in tables.INPUTS[r] for r in (*staging, *analysis, *star)
    ):
        tables.parse_sources(run, tables.STAGING_FIELDS | tables.STAR_FIELDS)
    run.keep_all(*staging)
    run.keep_all(*analysis, *[tables.article_measures] * (tables.fact_article in star))
    run.keep_all(*star)
    return _row_count_report(run, REPORTED_TABLES)


def build_staging_layer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace all staging tables, and return the ``row_count`` of each."""
    verify_schemas(
        spark, data_dir, (*_PEOPLE_SOURCES, "open_access_records", "area_exemplars")
    )
    run = StoredRun(spark, data_dir, output_dir, tables.STAGING_TABLES)
    tables.parse_sources(run, tables.STAGING_FIELDS)
    run.keep_all(*tables.STAGING_TABLES)
    return _row_count_report(run, tables.STAGING_TABLES)


def build_star_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime.date = DEFAULT_AS_OF,
    must_pass: bool = False,
    reuse_stored: bool = False,
) -> DataFrame:
    """Replace and test all dimensions and facts, and return what the tests measured on each.

    A table that fails a test is reported but not published, so its previous version stays in use.
    The tables that depend on it are skipped and have nulls in the report. With ``must_pass``, the
    first failure is raised once all other tables are built.

    With ``reuse_stored``, the staging, matching and classification tables that the warehouse
    already has are read instead of being computed again.
    """
    audits = _build_star(spark, data_dir, output_dir, as_of, must_pass, reuse_stored)
    rows = [
        (
            (table, tested.row_count, tested.bad_keys, tested.orphan_rows)
            if tested
            else (table,)
        )
        for table, tested in audits.items()
    ]
    schema = "table_name string, row_count bigint, bad_keys bigint, orphan_rows bigint"
    return inline_table(spark, rows, schema)


def check_star_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Like ``build_star_schema``, but return one row for every single test that was run."""
    audits = _build_star(
        spark, data_dir, output_dir, as_of, must_pass=False, reuse_stored=False
    )
    rows = [
        (t, *finding)
        for t, tested in audits.items()
        if tested
        for finding in tested.findings
    ]
    schema = "table_name string, test string, columns string, failed_rows bigint, blocks boolean"
    return inline_table(spark, rows, schema)


def run_switched_tasks(
    spark: SparkSession, data_dir: str, output_dir: str, switches: Mapping[str, str]
) -> DataFrame:
    """Run those ``SWITCHABLE`` tasks whose switch is exactly ``SWITCHED_ON``.

    A task that is off keeps its stored output, and the tasks after it read that. The report says
    whether each task ``ran``, and its stored ``row_count``, which is null if it never has.
    """
    unlisted = [
        task.__name__ for task in SWITCHABLE_TASKS if task.__name__ not in switches
    ]
    if unlisted:
        raise ControlListError(
            f"The control list has no switch for {', '.join(unlisted)}."
        )
    verify_schemas(spark, data_dir, (*_PEOPLE_SOURCES, *_VECTOR_SOURCES))
    on = [task for task in SWITCHABLE_TASKS if switches[task.__name__] == SWITCHED_ON]
    off = [task for task in SWITCHABLE_TASKS if task not in on]
    for task in off:
        log.info("%s: skipped, because it is switched off", task.__name__)

    run = StoredRun(spark, data_dir, output_dir, store=on, reuse=off)
    if {tables.match_by_shared_work, tables.match_by_neighborhood} & set(on):
        run.keep(tables.member_bylines)
    run.keep_all(*on)
    counts = _row_counts(run, SWITCHABLE_TASKS)
    rows = [
        (task.__name__, task in on, count)
        for task, count in zip(SWITCHABLE_TASKS, counts)
    ]
    return inline_table(spark, rows, "task_name string, ran boolean, row_count bigint")


def _build_star(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    as_of: datetime.date,
    must_pass: bool,
    reuse_stored: bool,
) -> dict[str, Audit | None]:
    """Build every star table that can be built, and return the audits of those not skipped."""
    sources = (*_PEOPLE_SOURCES, *_VECTOR_SOURCES, "research_areas", "area_exemplars")
    verify_schemas(spark, data_dir, sources)
    warehouse = Warehouse(spark, output_dir)
    available = warehouse.table_names() if reuse_stored else ()
    reuse = [
        recipe
        for phase in PHASES[:-1]
        for recipe in phase
        if recipe.__name__ in available
    ]
    run = StoredRun(
        spark, data_dir, warehouse.root, tables.STAR_TABLES, reuse, as_of=as_of
    )

    def attempt(recipe: Recipe) -> None:
        try:
            run.keep(recipe)
        except FailedTestsError as failure:
            log.error("%s: not published, because %s", recipe.__name__, failure)
            if must_pass:
                raise

    tables.parse_sources(run, tables.STAR_FIELDS)
    run_concurrently(spark, attempt, tables.STAR_TABLES)
    return {recipe.__name__: run.audits.get(recipe) for recipe in tables.STAR_TABLES}


def _row_counts(run: StoredRun, recipes: Sequence[Recipe]) -> list[int | None]:
    def count(recipe: Recipe) -> int | None:
        return run.row_count(recipe) if run.table(recipe).exists() else None

    return run_concurrently(run.spark, count, recipes)


def _row_count_report(run: StoredRun, recipes: Sequence[Recipe]) -> DataFrame:
    rows = zip((recipe.__name__ for recipe in recipes), _row_counts(run, recipes))
    return inline_table(run.spark, rows, "table_name string, row_count bigint")
