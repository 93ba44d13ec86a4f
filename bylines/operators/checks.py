"""Data quality checks: nulls, duplicate keys, accepted values and referential integrity.

The first four functions profile any table without failing on violations. ``audit_table`` runs the
same kinds of check against declared ``Expectations``. After scanning the distinct foreign key
values, it takes two passes regardless of the number of checks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bylines.concurrency import run_concurrently
from bylines.operators.joins import lookup
from bylines.operators.packing import pack, packed


def null_counts(df: DataFrame) -> DataFrame:
    """Return ``row_count``, ``null_count`` and ``passed`` (no nulls) for each ``column_name``."""
    counts = df.agg(
        F.count("*").alias("row_count"),
        *(F.count_if(F.isnull(c)).alias(c) for c in df.columns),
    )
    per_column = counts.unpivot("row_count", df.columns, "column_name", "null_count")
    return per_column.selectExpr(
        "column_name", "row_count", "null_count", "null_count = 0 passed"
    )


def find_duplicate_keys(df: DataFrame, key: Column) -> DataFrame:
    """Return each duplicated non-null ``key_value`` with its number of ``occurrences``."""
    return _frequencies(df, key).filter("count > 1").toDF("key_value", "occurrences")


def value_counts(
    df: DataFrame, value: Column, accepted_values: Sequence[str]
) -> DataFrame:
    """Return each non-null ``found_value`` with its ``row_count`` and an ``is_accepted`` flag."""
    counts = _frequencies(df, value).toDF("found_value", "row_count")
    return counts.withColumn("is_accepted", F.col("found_value").isin(*accepted_values))


def orphan_counts(
    df: DataFrame, foreign_key: Column, parent_keys: DataFrame
) -> DataFrame:
    """Count non-null foreign keys and those missing from the single-column ``parent_keys``."""
    distinct_keys = (
        parent_keys.toDF("value").distinct().withColumn("found", F.lit(True))
    )
    return (
        _frequencies(df, foreign_key)
        .join(distinct_keys, "value", "left")
        .selectExpr(
            "coalesce(sum(count), 0) AS checked_rows",
            "coalesce(sum(count) FILTER (WHERE found IS NULL), 0) AS orphan_rows",
            "count_if(found IS NULL) AS orphan_values",
        )
    )


@dataclass(frozen=True)
class Expectations:
    """Data quality constraints for a table.

    Attributes:
        key: Primary key columns, which must be non-null and unique in combination.
        nullable: The only columns that may contain nulls.
        unique: Additional columns whose non-null values must be unique.
        accepted: Mapping from column to its accepted values.
        references: Mapping from foreign key column to the table and column it references.
        advisory: Externally sourced columns whose failed checks are only warnings.
    """

    key: Sequence[str]
    nullable: Sequence[str] = ()
    unique: Sequence[str] = ()
    accepted: Mapping[str, Sequence[str]] = field(default_factory=dict)
    references: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    advisory: Sequence[str] = ()


class CheckResult(NamedTuple):
    """The result of a single check."""

    test: str
    column: str
    failed_rows: int
    is_blocking: bool


class Audit(NamedTuple):
    """The results of all checks on a table."""

    row_count: int
    bad_keys: int
    orphan_rows: int
    findings: list[CheckResult]

    @property
    def failures(self) -> list[CheckResult]:
        return [finding for finding in self.findings if finding.failed_rows]

    @property
    def passed(self) -> bool:
        return not any(finding.is_blocking for finding in self.failures)


def audit_table(
    df: DataFrame, expectations: Expectations, tables: Mapping[str, DataFrame]
) -> Audit:
    """Validate ``df`` against ``expectations``, skipping references to tables not in ``tables``."""
    failure_conditions = {
        ("not_null", c): f"{c} IS NULL"
        for c in df.columns
        if c not in expectations.nullable
    }
    flagged = df
    for column, values in expectations.accepted.items():
        flagged = flagged.withColumn(f"_refused_{column}", ~F.col(column).isin(*values))
        failure_conditions["accepted_values", column] = f"_refused_{column}"
    parent_keys = {
        column: tables[table].selectExpr(f"{parent_column} AS {column}")
        for column, (table, parent_column) in expectations.references.items()
        if table in tables
    }
    failure_conditions |= {("relationship", column): "false" for column in parent_keys}
    for column in _columns_with_orphans(df, parent_keys):
        distinct_keys = (
            parent_keys[column].distinct().withColumn(f"_found_{column}", F.lit(True))
        )
        flagged = lookup(flagged, distinct_keys, [column])
        failure_conditions["relationship", column] = (
            f"{column} IS NOT NULL AND _found_{column} IS NULL"
        )

    orphan_conditions = [
        condition
        for (test, _), condition in failure_conditions.items()
        if test == "relationship"
    ]
    conditions = [
        "true",
        " OR ".join(["false", *orphan_conditions]),
        *failure_conditions.values(),
    ]
    row_check_counts = flagged.selectExpr(
        *(f"count_if({condition})" for condition in conditions)
    )
    scans = [row_check_counts.first, lambda: _uniqueness_failures(df, expectations)]
    scan_results = run_concurrently(df.sparkSession, lambda scan: scan(), scans)
    (row_count, orphan_rows, *counts), (bad_keys, *duplicate_counts) = scan_results

    failure_counts = dict(zip(failure_conditions, counts))
    failure_counts["key", ", ".join(expectations.key)] = bad_keys
    failure_counts.update(
        {
            ("unique", column): n
            for column, n in zip(expectations.unique, duplicate_counts)
        }
    )
    findings = [
        CheckResult(test, column, count, column not in expectations.advisory)
        for (test, column), count in failure_counts.items()
    ]
    return Audit(row_count, bad_keys, orphan_rows, findings)


def _frequencies(df: DataFrame, value: Column) -> DataFrame:
    return (
        df.select(value.alias("value"))
        .filter("value IS NOT NULL")
        .groupBy("value")
        .count()
    )


def _columns_with_orphans(
    df: DataFrame, parent_keys: Mapping[str, DataFrame]
) -> list[str]:
    """Return the foreign key columns with orphaned values. Only these need a row-level join."""

    def find_orphans(column: str) -> DataFrame:
        values = packed(df.select(column).dropna()).distinct()
        return values.join(packed(parent_keys[column]), column, "anti").select(
            F.lit(column)
        )

    if not parent_keys:
        return []
    column_names = reduce(DataFrame.union, map(find_orphans, parent_keys)).distinct()
    return sorted(column for (column,) in column_names.collect())


def _uniqueness_failures(df: DataFrame, expectations: Expectations) -> list[int]:
    """Count rows with a duplicate or partly null key, then duplicate rows per unique column."""
    unique_keys = [expectations.key, *([column] for column in expectations.unique)]
    values = F.array(
        *(F.array(*(pack(F.col(c).cast("string")) for c in key)) for key in unique_keys)
    )
    failures = (
        df.select(F.posexplode(values).alias("test", "value"))
        .groupBy("test", "value")
        .count()
        .filter("IF(exists(value, part -> part IS NULL), test = 0, count > 1)")
        .groupBy("test")
        .sum("count")
    )
    failure_counts = dict(failures.collect())
    return [failure_counts.get(i, 0) for i in range(len(unique_keys))]
