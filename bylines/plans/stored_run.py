"""A run that writes tables to a warehouse using the write-audit-publish pattern."""

import datetime
import logging
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from bylines.operators.checks import Audit, audit_table
from bylines.operators.joins import broadcast_if_small
from bylines.plans import tables
from bylines.plans.harvest import RESPONSE_TABLES
from bylines.plans.run import DEFAULT_AS_OF, Recipe, Result, Run
from bylines.sources.store import APPEND, REPLACE, Table, Warehouse

log = logging.getLogger(__name__)


class FailedTestsError(RuntimeError):
    """A table failed its data quality tests, so it and its downstream tables were not published."""

    def __init__(self, table: str, audit_result: Audit):
        failures = ", ".join(
            f"{failure.test}({failure.column}) on {failure.failed_rows} rows"
            for failure in audit_result.failures
        )
        super().__init__(f"{table} failed {failures}")
        self.table = table


class StoredRun(Run):
    """A ``Run`` that stores selected tables in the warehouse at ``output_dir``.

    Args:
        store: Recipes whose results are stored. Those in ``tables.APPEND_ONLY_TABLES`` are appended
            to and the rest are overwritten. Those in ``tables.STAR_TABLES`` are audited first.
        reuse: Recipes to skip. Downstream recipes read their existing stored tables instead.
        stamps: The label to write with each recipe's table. A table whose label already matches is
            considered up to date, so a restarted run resumes where it stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        store: Collection[Recipe],
        reuse: Collection[Recipe] = (),
        stamps: Mapping[Recipe, str] | None = None,
        as_of: datetime.date = DEFAULT_AS_OF,
        loaded_before: datetime.datetime | None = None,
    ):
        super().__init__(spark, data_dir, as_of, loaded_before)
        self.warehouse = Warehouse(spark, output_dir)
        self.audits: dict[Recipe, Audit] = {}
        self._row_counts: dict[Recipe, int] = {}
        self._store = store
        self._reuse = reuse
        self._stamps = stamps or {}

    def table(self, recipe: Recipe) -> Table:
        """Return the warehouse table that stores the result of ``recipe``."""
        return self.warehouse.table(recipe.__name__)

    def row_count(self, recipe: Recipe) -> int:
        """Return the row count of a stored table, building it first if needed."""
        df = self.keep(recipe)
        return self._row_counts[recipe] if recipe in self._row_counts else df.count()

    def is_done(self, recipe: Recipe) -> bool:
        is_current = (
            recipe in self._stamps
            and self.table(recipe).label() == self._stamps[recipe]
        )
        return is_current or recipe in self._reuse

    def holds(self, recipe: Recipe) -> bool:
        return recipe in self._store or recipe in self._reuse or super().holds(recipe)

    def pending(self, recipe: Recipe, articles: DataFrame) -> DataFrame:
        if recipe not in self._store:
            return articles
        return self.table(recipe).missing(articles, ["article_doi"])

    def _locations(self, table: str) -> list[list[str]]:
        """Return the paths of a raw table and of its harvested responses in this warehouse."""
        harvests = (
            self.warehouse.table(table).writes() if table in RESPONSE_TABLES else []
        )
        return super()._locations(table) + (
            [[w.path for w in harvests]] if harvests else []
        )

    def _compute(self, recipe: Callable[[Run], Result]) -> Result:
        if recipe in self._store and not self.is_done(recipe):
            return self._write(recipe)
        if recipe in self._store or recipe in self._reuse:
            return self.table(recipe).read()
        return super()._compute(recipe)

    def _write(self, recipe: Recipe) -> DataFrame:
        table, df = self.table(recipe), recipe(self)
        mode = APPEND if recipe in tables.APPEND_ONLY_TABLES else REPLACE
        draft = table.draft(df, mode, self._stamps.get(recipe, ""))
        reader = self.spark.read.schema(df.schema)
        draft_df = reader.parquet(draft.path)
        count = (
            self._test(recipe, draft_df).row_count
            if recipe in tables.STAR_TABLES
            else draft_df.count()
        )
        table.publish(draft)
        if len(writes := table.writes()) == 1:
            self._row_counts[recipe] = count
        log.info("%s: stored %d rows (%s)", recipe.__name__, count, draft.mode)
        return reader.parquet(*(write.path for write in writes))

    def _test(self, recipe: Recipe, draft_df: DataFrame) -> Audit:
        expectations = self.keep(tables.expectations)[recipe.__name__]
        referenced_tables = {name for name, _ in expectations.references.values()}
        dimensions = {
            other.__name__: broadcast_if_small(self.keep(other), self.row_count(other))
            for other in self._store
            if other.__name__ in referenced_tables
        }
        audit_result = self.audits[recipe] = audit_table(
            draft_df, expectations, dimensions
        )
        for test, column, failed_rows, _ in audit_result.failures:
            log.warning(
                "%s: %s(%s) failed on %d rows",
                recipe.__name__,
                test,
                column,
                failed_rows,
            )
        if not audit_result.passed:
            raise FailedTestsError(recipe.__name__, audit_result)
        return audit_result


def store_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, recipe: Recipe
) -> DataFrame:
    """Build one table from the raw tables, store it, and read it back."""
    return StoredRun(spark, data_dir, output_dir, store=[recipe]).keep(recipe)
