"""A pipeline run over a directory of raw tables that builds each derived table at most once."""

import datetime
import threading
from collections.abc import Callable, Mapping
from concurrent.futures import Future
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from bylines.concurrency import job_description, run_concurrently
from bylines.sources.files import FiledRows
from bylines.sources.raw import read_with_schema, source_path
from bylines.sources.scratch import materialize, materialize_bucketed

# The default reporting date. Open-ended employments count up to the day before it.
DEFAULT_AS_OF = datetime.date(2025, 1, 1)

Result = TypeVar("Result")

# A function that builds a table and is named after it. Recipes are defined in ``plans.tables``.
Recipe = Callable[["Run"], DataFrame]


def bucketed_by(key: str) -> Callable[[Recipe], Recipe]:
    """Mark a recipe so that its table is bucketed by the join key ``key`` when materialized."""

    def decorator(recipe: Recipe) -> Recipe:
        recipe.bucket_key = key
        return recipe

    return decorator


class Run:
    """Provides inputs to recipes and caches the results they share.

    If ``loaded_before`` (UTC) is set, only article records loaded before that time are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None,
        as_of: datetime.date = DEFAULT_AS_OF,
        loaded_before: datetime.datetime | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of
        self._loaded_before = loaded_before
        self._kept: dict[Callable, Future] = {}
        self._lock = threading.Lock()

    def source(self, table: str) -> DataFrame:
        """Read a raw table."""
        return reduce(DataFrame.unionByName, self._scans(table))

    def source_by_file(self, table: str) -> FiledRows:
        """Read a raw table in a form that can be filtered by source file."""
        return FiledRows.of(self._scans(table), sum(self._locations(table), []))

    def assuming(self, results: Mapping[Callable, object]) -> "Run":
        """Seed the cache with ``results``, overriding their recipes, and return this run."""
        for recipe, result in results.items():
            self._kept[recipe] = Future()
            self._kept[recipe].set_result(result)
        return self

    def is_done(self, recipe: Recipe) -> bool:
        """Return whether the stored table can be reused. Always false without a warehouse."""
        return False

    def holds(self, recipe: Recipe) -> bool:
        """Return whether this run materializes the table anyway, so reusing it adds no cost."""
        return recipe in self._kept

    def plan(self, recipe: Recipe) -> DataFrame:
        """Return a table for a single read: the cached result if any, otherwise its lazy plan."""
        return self.keep(recipe) if self.holds(recipe) else recipe(self)

    def keep(self, recipe: Callable[["Run"], Result]) -> Result:
        """Return the result of ``recipe``, computing and caching it on first use. Thread-safe."""
        with self._lock:
            is_cache_miss = recipe not in self._kept
            future = self._kept.setdefault(recipe, Future())
        if is_cache_miss:
            try:
                with job_description(self.spark, recipe.__name__):
                    future.set_result(self._compute(recipe))
            except BaseException as error:
                future.set_exception(error)
        return future.result()

    def keep_all(self, *recipes: Callable[["Run"], Result]) -> list[Result]:
        """Call ``keep`` on several recipes, running independent ones concurrently."""
        return run_concurrently(self.spark, self.keep, recipes)

    def pending(self, recipe: Recipe, articles: DataFrame) -> DataFrame:
        """Return the ``articles`` the recipe has not processed: all of them without a warehouse."""
        return articles

    def _locations(self, table: str) -> list[list[str]]:
        """Return the paths of a raw table, in groups that can each be read in one scan."""
        return [[source_path(self.data_dir, table)]]

    def _scans(self, table: str) -> list[DataFrame]:
        scans = [
            read_with_schema(self.spark, table, paths)
            for paths in self._locations(table)
        ]
        if self._loaded_before and "loaded_at" in scans[0].columns:
            return [
                df.filter(f"loaded_at < TIMESTAMP_NTZ'{self._loaded_before}'")
                for df in scans
            ]
        return scans

    def _compute(self, recipe: Callable[["Run"], Result]) -> Result:
        result = recipe(self)
        if bucket_key := getattr(recipe, "bucket_key", None):
            return materialize_bucketed(result, bucket_key)
        return materialize(result) if isinstance(result, DataFrame) else result
