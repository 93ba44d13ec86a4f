"""Compare Spark results with the reference SQL statements run in DuckDB."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from bylines.queries import sql
from bylines.sources.raw import SCHEMAS, source_path


class SqlBaseline:
    """Runs the reference SQL on a directory of raw tables and caches each result."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self._connection = duckdb.connect()
        self._connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            self._connection.read_parquet(source_path(data_dir, table)).create_view(
                table
            )

    def table(self, name: str) -> pa.Table:
        for step in sql.lineage(name):
            self._connection.execute(
                f"CREATE TABLE IF NOT EXISTS {step} AS {sql.statement(step)}"
            )
        return self._connection.table(name).to_arrow_table()

    def rows(self, name: str) -> list[dict]:
        return self.table(name).to_pylist()


def assert_same_rows(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point error."""
    actual_table = actual.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual_table.column_names == expected.column_names
    assert actual_table.schema.types == expected.schema.types
    assert (
        actual_table.num_rows == expected.num_rows
    ), f"{actual_table.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected
