"""Helpers for inspecting query plans and shuffle metrics."""

import contextlib
import io
from collections.abc import Iterator
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextlib.contextmanager
def stored_results(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Capture every DataFrame checkpointed or written to Parquet within the block."""
    df_class, captured_dfs = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint
    original_parquet = DataFrameWriter.parquet

    def capture_checkpoint(df: DataFrame) -> DataFrame:
        captured_dfs.append(df)
        return original_checkpoint(df)

    def capture_write(writer: DataFrameWriter, *path: str, **options: str) -> None:
        captured_dfs.append(writer._df)
        original_parquet(writer, *path, **options)

    with mock.patch.object(df_class, "checkpoint", capture_checkpoint):
        with mock.patch.object(DataFrameWriter, "parquet", capture_write):
            yield captured_dfs


def shuffled_columns(dfs: list[DataFrame]) -> set[str]:
    """Return the name and type (e.g. ``doi string``) of every column shuffled by ``dfs``."""

    def visit(node) -> set[str]:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return visit(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return visit(node.plan())
        children = node.children()
        fields = node.schema().fields() if node_type == "ShuffleExchangeExec" else ()
        columns = {f"{field.name()} {field.dataType().typeName()}" for field in fields}
        return columns.union(
            *(visit(children.apply(i)) for i in range(children.size()))
        )

    return set().union(*(visit(df._jdf.queryExecution().executedPlan()) for df in dfs))


def count_shuffled_rows(dfs: list[DataFrame]) -> int:
    """Count the shuffle records written by already checkpointed or collected DataFrames."""

    def visit(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return visit(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return visit(node.plan())
        children = node.children()
        is_shuffle = node_type == "ShuffleExchangeExec"
        row_count = (
            node.metrics().apply("shuffleRecordsWritten").value() if is_shuffle else 0
        )
        return row_count + sum(visit(children.apply(i)) for i in range(children.size()))

    return sum(visit(df._jdf.queryExecution().executedPlan()) for df in dfs)
