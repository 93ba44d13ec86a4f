"""Running counts and prefix sums that avoid sorting all rows of a hot key in one task.

A regular window costs one shuffle but sends all rows of a key to one task. Rows of hot keys are
therefore pre-aggregated into *cells* (buckets such as days). The window runs over the much smaller
set of cells, and each cell's result is joined back to its rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bylines.operators.joins import broadcast_if_small, lookup
from bylines.sources.scratch import materialize_with_count

# One task sorts this many rows in well under a second. The value only affects performance.
HOT_KEY_THRESHOLD = 100_000


def flag_hot_keys(
    df: DataFrame, keys: DataFrame, threshold: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Add an ``is_hot`` flag for rows whose key occurs more than ``threshold`` times in ``keys``.

    With no hot keys the column is a literal, so the hot-key branches of the plan read no data.
    """
    hot_counts = keys.groupBy(*keys.columns).count().filter(F.col("count") > threshold)
    hot_keys, count = materialize_with_count(
        hot_counts.select(*keys.columns, F.lit(True).alias("is_hot"))
    )
    if count == 0:
        return df.withColumn("is_hot", F.lit(False))
    return lookup(df, broadcast_if_small(hot_keys, count), keys.columns).fillna(
        {"is_hot": False}
    )


def with_day_counts(
    df: DataFrame, keys: Sequence[str], date_column: str, may_be_hot: Column | None
) -> DataFrame:
    """Add the number of rows with the same key on ``earlier`` and on ``later`` dates.

    ``may_be_hot`` must be constant within a key. Flagged keys are pre-aggregated by day. Pass None
    if there are no hot keys.
    """
    if may_be_hot is None:
        return _with_earlier_and_later_sums(df, keys, date_column, F.lit(1))
    regular_df = df.filter(~may_be_hot)
    hot_df = df.filter(may_be_hot)
    daily_counts = _with_earlier_and_later_sums(
        hot_df.groupBy(*keys, date_column).count(), keys, date_column, F.col("count")
    )
    hot_with_counts = lookup(
        hot_df, daily_counts.drop("count"), [*keys, date_column], "inner"
    )
    return _with_earlier_and_later_sums(
        regular_df, keys, date_column, F.lit(1)
    ).unionByName(hot_with_counts)


def with_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    cell: Column,
    **weights: Column,
) -> DataFrame:
    """Add the exclusive prefix sum of each of the ``weights`` per key, ordered by ``order_by``.

    Defaults to a weight of 1 named ``preceding``, which gives each row's zero-based position.

    ``cell`` buckets the rows and must be non-decreasing in ``order_by``. Alternatively, it may be
    null for all rows of a key that is small enough for one task.
    """
    weights = weights or {"preceding": F.lit(1)}
    weighted = df.withColumns({"_cell": cell, **weights})
    cell_keys = [*keys, "_cell"]
    offset_struct = F.struct(
        *(_exclusive_prefix_sum(name, keys, ["_cell"]).alias(name) for name in weights)
    )
    offsets = (
        weighted.filter(F.isnotnull("_cell"))
        .groupBy(*cell_keys)
        .agg(*(F.sum(name).alias(name) for name in weights))
        .select(*cell_keys, offset_struct.alias("_offsets"))
    )
    sums = {
        name: F.coalesce(f"_offsets.{name}", F.lit(0))
        + _exclusive_prefix_sum(name, cell_keys, order_by)
        for name in weights
    }
    return (
        weighted.join(offsets, cell_keys, "left")
        .withColumns(sums)
        .drop("_cell", "_offsets")
    )


def _exclusive_prefix_sum(
    weight: str, keys: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight).over(window) - F.col(weight)


def _with_earlier_and_later_sums(
    df: DataFrame, keys: Sequence[str], date_column: str, weight: Column
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("_day")

    def sum_through(frame_end: int) -> Column:
        return F.sum(weight).over(
            window.rangeBetween(Window.unboundedPreceding, frame_end)
        )

    # Spark recomputes an unbounded-following frame for every row, so later = total - running sum.
    counts = {
        "earlier": F.coalesce(sum_through(-1), F.lit(0)),
        "later": sum_through(Window.unboundedFollowing)
        - sum_through(Window.currentRow),
    }
    return (
        df.withColumn("_day", F.unix_date(date_column)).withColumns(counts).drop("_day")
    )
