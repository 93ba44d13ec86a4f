"""Join helpers that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bylines.sources.scratch import materialize_with_count

TILE_KEYS = ["_tile_row", "_tile_column"]
_ANY_NUMBER_OF_PARTITIONS = 2**30

# Tens of megabytes for a table with a few id columns.
_BROADCAST_ROWS = 500_000


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` across all shuffle partitions, by ``keys`` if given, before a fan-out.

    Adaptive query execution (AQE) sizes tasks by their input, so it would coalesce a small input
    that is about to grow. An explicit partition count prevents that.
    """
    return df.repartition(shuffle_partitions(df), *keys)


def is_broadcastable(row_count: int) -> bool:
    """Return whether a narrow table with ``row_count`` rows is small enough to broadcast."""
    return row_count <= _BROADCAST_ROWS


def broadcast_if_small(table: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``row_count`` is within the threshold.

    AQE would make the same decision, but only after shuffling both sides of the join.
    """
    return F.broadcast(table) if is_broadcastable(row_count) else table


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str] | Sequence[Column],
    how: str = "left",
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup ``table`` with few rows per key.

    AQE broadcasts the table if its runtime size allows, and otherwise splits skewed partitions. It
    skips the split when an adjacent aggregate or join shares the join's partitioning, which happens
    whenever totals are joined back to their source rows. A no-op coalesce hides that partitioning
    from the planner at no cost.
    """
    joined = df.join(table.coalesce(_ANY_NUMBER_OF_PARTITIONS), list(on), how)
    return joined.coalesce(_ANY_NUMBER_OF_PARTITIONS)


def join_within_group(df: DataFrame, group: str, *tables: DataFrame) -> DataFrame:
    """Left-join ``tables`` to ``df`` in one shuffle on ``group``. Group sizes must be bounded.

    Each table's join key is the columns it shares with ``df``. The key must include ``group`` and
    be unique in that table. Regular joins would reshuffle ``df`` for each different join key.
    """
    combined = df.withColumn("_is_row", F.lit(True))
    lookup_columns = {}
    for table in tables:
        keys = [column for column in df.columns if column in table.columns]
        combined = combined.unionByName(
            table.dropna(subset=keys), allowMissingColumns=True
        )
        key_window = Window.partitionBy(*keys)
        lookup_columns |= {
            c: F.max(c).over(key_window) for c in table.columns if c not in keys
        }
    return (
        spread(combined, group)
        .withColumns(lookup_columns)
        .filter("_is_row")
        .drop("_is_row")
    )


def assign_tiles(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    tile_size: int,
    is_wide: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Add ``TILE_KEYS`` salts that split each key into tiles of about ``tile_size`` rows per side.

    A left and a right row with the same key share exactly one tile. Keys that fit in one tile are
    not replicated. Both inputs are read twice. With ``is_wide``, the first pass runs eagerly so the
    tile counts of hot keys can be broadcast, avoiding an extra shuffle of the wide rows.
    """
    tagged_keys = left.select(*on, F.lit(True).alias("_is_left")).union(
        right.select(*on, F.lit(False))
    )

    def count_splits(side_filter: Column) -> Column:
        return F.greatest(F.ceil(F.count_if(side_filter) / tile_size), F.lit(1))

    is_left = F.col("_is_left")
    grid_sizes = (
        tagged_keys.groupBy(*on)
        .agg(
            count_splits(is_left).alias("_tile_row"),
            count_splits(~is_left).alias("_tile_column"),
        )
        .filter("_tile_row > 1 OR _tile_column > 1")
    )
    if is_wide:
        grid_sizes = broadcast_if_small(*materialize_with_count(grid_sizes))

    def add_salt(df: DataFrame, salt_column: str, replica_column: str) -> DataFrame:
        return (
            lookup(df, grid_sizes, on)
            .fillna(1, TILE_KEYS)
            .withColumn(
                salt_column, F.pmod(F.xxhash64(*df.columns), F.col(salt_column))
            )
            .withColumn(
                replica_column,
                F.explode(F.sequence(F.lit(0), F.col(replica_column) - 1)),
            )
        )

    return add_salt(left, "_tile_row", "_tile_column"), add_salt(
        right, "_tile_column", "_tile_row"
    )


def fan_out_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join across all shuffle partitions. Rows per key must be bounded."""
    return spread(left, *on).join(spread(right, *on).hint("merge"), list(on))


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_size: int = 2_000
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys to distribute them across tasks."""
    return fan_out_join(
        *assign_tiles(left, right, on, tile_size), [*on, *TILE_KEYS]
    ).drop(*TILE_KEYS)
