"""Encode long ids as integer surrogate keys for steps that shuffle each id many times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bylines.operators.joins import broadcast_if_small, lookup
from bylines.operators.packing import packed, unpacked
from bylines.sources.scratch import materialize


def with_ordered_id(df: DataFrame, key: str) -> DataFrame:
    """Add a non-consecutive ``number`` that increases with the unique ``key``, and materialize."""
    return materialize(
        df.orderBy(key).withColumn("number", F.monotonically_increasing_id())
    )


class OrderedIdMapping:
    """An order-preserving mapping from the values in the single column of ``ids`` to integers."""

    def __init__(self, ids: DataFrame):
        mapping = with_ordered_id(packed(ids.toDF("id"), "id").distinct(), "id").toDF(
            "_id", "_number"
        )
        self._table = broadcast_if_small(mapping, mapping.count())

    def encode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the ids in ``columns`` with integers, dropping rows with a null or unknown id."""
        return self._replaced(packed(df, *columns), columns, "_id", "_number")

    def decode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Restore the original ids in ``columns``."""
        return unpacked(self._replaced(df, columns, "_number", "_id"), *columns)

    def _replaced(
        self, df: DataFrame, columns: tuple[str, ...], source: str, target: str
    ) -> DataFrame:
        for column in columns:
            joined = lookup(
                df, self._table.withColumnRenamed(source, column), [column], "inner"
            )
            df = joined.withColumn(column, F.col(target)).select(*df.columns)
        return df
