"""Tests for stored tables, scratch space and raw table schema validation."""

import math
import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from bylines.plans.validation import validate_raw_sources
from bylines.sources.inline import inline_table
from bylines.sources.raw import SchemaError, source_path
from bylines.sources.scratch import materialize, create_scratch_dir
from bylines.sources.store import REPLACE, MissingTableError, Table, UpsertTable
from tests.support.comparison import to_sorted_tuples
from tests.support.records import article, broken_article


def test_read_returns_latest_replace_and_subsequent_appends(spark, warehouse):
    table = warehouse.table("numbers")
    with pytest.raises(MissingTableError):
        table.read()
    table.append(spark.range(2))
    table.replace(spark.range(5, 7))
    table.append(table.missing(spark.range(6, 8), ["id"]))
    assert to_sorted_tuples(table.read()) == [(5,), (6,), (7,)]
    [superseded_path] = table.superseded()
    assert to_sorted_tuples(spark.read.parquet(superseded_path)) == [(0,), (1,)]


def test_uncommitted_writes_are_never_read(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(1))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(
            spark.range(8).selectExpr("IF(id < 7, id, raise_error('stopped')) AS id")
        )
    uncommitted_write = table.draft(spark.range(3), REPLACE)
    assert to_sorted_tuples(table.read()) == [(0,)]
    assert table.superseded() == []
    table.replace(spark.range(2))
    assert to_sorted_tuples(table.read()) == [(0,), (1,)]
    assert uncommitted_write.path in table.superseded()
    assert table.writes()[0].path not in table.superseded()


def test_upserts_keep_highest_version_across_compaction(spark, warehouse):
    table = UpsertTable(warehouse.table("versions"), ["key"], ["version"], fan_in=2)
    for rows in (
        [("a", 2), ("b", 1)],
        [("a", 1)],
        [("b", 3), ("c", 1)],
        [("b", 3), ("a", 0)],
    ):
        table.upsert(inline_table(spark, rows, "key string, version int"))
    assert to_sorted_tuples(table.read()) == [("a", 2), ("b", 3), ("c", 1)]
    assert len(table.table.writes()) <= 2 and table.table.read().count() < 7


@pytest.mark.parametrize("keys", ["few", "many"])
def test_patches_replace_and_delete_keys_across_compaction(
    request, spark, warehouse, keys
):
    if keys == "many":
        request.getfixturevalue("plans_for_many_keys")
    table = warehouse.table("patched")
    schema = "value string, key long"
    table.replace(
        spark.range(2_000, numPartitions=1).selectExpr(
            "md5(string(id)) value", "id key"
        )
    )
    expected = {key: [value] for value, key in to_sorted_tuples(table.read())}
    for patch in [
        {1: "ab", 2: "", -1: "c"},
        {1: "d", -1: ""},
        {2: "e", 3: ""},
        {1: "", 4: "f"},
    ]:
        rows = [(value, key) for key, values in patch.items() for value in values]
        table.patch(
            inline_table(spark, rows, schema),
            inline_table(spark, zip(patch), "key long"),
        )
        table.compact(fan_in=2)
        expected |= patch
        assert to_sorted_tuples(table.read()) == sorted(
            (v, key) for key in expected for v in expected[key]
        )
    base_write, *later_writes = table.writes()
    assert base_write.number == 1 and len(later_writes) <= 2


def test_scratch_space_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in create_scratch_dir(spark)
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 3


def test_scratch_space_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_schema_error_reports_missing_columns_and_type_mismatches(spark, raw_tables):
    data_dir = raw_tables()
    pq.write_table(pa.table({"doi": [1]}), source_path(data_dir, "open_access_records"))
    with pytest.raises(SchemaError) as error:
        validate_raw_sources(spark, data_dir)
    assert "open_access_records.doi should be string but is bigint" in str(error.value)
    assert "open_access_records.record_json should be string but is missing" in str(
        error.value
    )


def test_invalid_rows_are_quarantined_with_their_status(spark, raw_tables, warehouse):
    # These malformed records are synthetic test data.
    malformed = [
        broken_article("10.1/b", text) for text in (None, '{"DOI": "10', '{"DOI": 5}')
    ]
    data_dir = raw_tables(article_records=[article("10.1/a"), *malformed])
    for _ in range(2):
        report_df = validate_raw_sources(spark, data_dir, warehouse.root)
    statuses = ["missing", "no_id", "ok", "unreadable"]
    assert to_sorted_tuples(report_df) == [
        ("article_records", status, 1) for status in statuses
    ]
    quarantine_df = warehouse.table("quarantine").read()
    assert to_sorted_tuples(quarantine_df, "status", "record_json") == [
        ("missing", None),
        ("no_id", '{"DOI": 5}'),
        ("unreadable", '{"DOI": "10'),
    ]
    assert all('"doi":"10.1/b"' in row.other_columns for row in quarantine_df.collect())
