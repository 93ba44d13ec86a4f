"""Select the top N rows per key.

Spark optimizes a rank window followed by a rank filter into a group limit that also runs before the
shuffle. Each task therefore shuffles only its local top rows per key, even for hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SortOrder = Sequence[Column | str]


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    count: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``count`` rows per key, numbered from 1 in ``rank_column``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= count)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Return the first row per key."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def first_per_key_with_ties(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the top-ranked rows per key, including ties."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")
