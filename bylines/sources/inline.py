"""Small tables defined in code, such as reports and static dimensions."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bylines.functions.arrays import constant_array


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from JSON-like values, padding rows shorter than the schema with nulls.

    Unlike with ``createDataFrame``, reading the result does not start Python workers.
    """
    column_names = StructType.fromDDL(schema).names
    values = constant_array(
        [dict(zip(column_names, row)) for row in rows], f"struct<{schema}>"
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(values))
