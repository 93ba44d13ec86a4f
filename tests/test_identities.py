"""Test incremental updates of resolved identities and collaborations from changed input keys."""

import datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from bylines.concurrency import run_concurrently
from bylines.identity import employment
from bylines.plans.update import DEFAULT_CUT
from bylines.queries.loading import restated_authorships
from bylines.sources.inline import inline_table
from bylines.sources.raw import source_path
from tests.support.comparison import SqlBaseline, to_sorted_tuples

# Upstream tables for identity resolution, and the key columns used to patch each one.
INPUT_KEYS = {
    "match_by_neighborhood": ["author_sid_a", "author_sid_c"],
    "match_by_shared_work": ["author_sid"],
    "author_names": ["author_sid"],
    "collaboration_flags": ["article_sid"],
    "researcher_profiles": ["orcid_id"],
    "researcher_works": ["orcid_id"],
    "researcher_employments": ["orcid_id"],
}
SQL_BASELINE_TABLES = (
    "author_components",
    "resolve_by_component",
    "resolved_collaborations",
)
RAW_TABLES = (
    "article_records",
    "institutions",
    "researcher_api_records",
    "researcher_dump_records",
)
IS_BEFORE_CUTOFF = pc.field("loaded_at") < DEFAULT_CUT


def build_subset_baseline(
    baseline: SqlBaseline, output_dir: str, **filters: pc.Expression
) -> SqlBaseline:
    for table in RAW_TABLES:
        rows = pq.read_table(
            source_path(baseline.data_dir, table), filters=filters.get(table)
        )
        pq.write_table(rows, source_path(output_dir, table))
    return SqlBaseline(output_dir)


def row_set(baseline: SqlBaseline, name: str, columns=None) -> set[tuple]:
    rows = baseline.rows(name)
    return {tuple(str(row[column]) for column in columns or row) for row in rows}


def patch_inputs(warehouse, before: SqlBaseline | None, after: SqlBaseline) -> None:
    """Sync input tables to the ``after`` baseline, patching only keys changed since ``before``."""

    def sync_table(name: str) -> None:
        table = warehouse.table(name)
        key_columns = INPUT_KEYS[name]
        df = warehouse.spark.createDataFrame(baseline_tables[name])
        if before is None:
            return table.replace(df)
        key_indices = [
            baseline_tables[name].column_names.index(column) for column in key_columns
        ]
        changed_keys = {
            tuple(row[i] for i in key_indices) for row in changed_rows[name]
        }
        keys_df = inline_table(
            warehouse.spark,
            list(changed_keys),
            ", ".join(f"{c} string" for c in key_columns),
        )
        table.patch(df.join(keys_df, key_columns, "semi").select(df.columns), keys_df)

    baseline_tables = {name: after.table(name) for name in INPUT_KEYS}
    changed_rows = {
        name: row_set(before or after, name) ^ row_set(after, name)
        for name in INPUT_KEYS
    }
    run_concurrently(warehouse.spark, sync_table, INPUT_KEYS)


def test_reporting_date_change_invalidates_months_between_old_and_new_dates(spark):
    days = ["2024-01-31", "2024-02-01", "2024-04-30", "2024-05-01", None]
    df = inline_table(spark, [(day,) for day in days], "day string")
    dated_df = df.selectExpr("day", "date(day) AS publication_date")
    march = datetime.date(2024, 3, 1)
    april = datetime.date(2024, 4, 2)
    for old_date, new_date in ((march, april), (april, march)):
        affected_df = dated_df.filter(
            employment.depends_on_reporting_date(old_date, new_date)
        )
        assert to_sorted_tuples(affected_df, "day") == [
            ("2024-02-01",),
            ("2024-04-30",),
        ]
    assert dated_df.filter(employment.depends_on_reporting_date(april, april)).isEmpty()
