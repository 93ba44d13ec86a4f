"""Test idempotency and crash recovery of monthly reloads, upserts and staged appends."""

import json
import logging
from pathlib import Path

import pytest

from bylines.plans import deliveries, index_months
from bylines.plans.harvest import StagedLoad
from bylines.queries import loading
from bylines.sources.inline import inline_table
from bylines.sources.raw import read_source
from tests.support.comparison import assert_same_rows, to_sorted_tuples
from tests.support.interruption import Stopped, crash_after_writes
from tests.support.records import (
    NORTH,
    add_file,
    article,
    author,
    broken_article,
    day,
    corrupt_files,
)


def test_reload_overwrites_only_requested_months(spark, raw_tables, warehouse):
    ada = author("Ada One", NORTH)
    old = [
        article(f"10.1/{m}", ada, indexed=f"2023-0{m}-28", title=["Old"])
        for m in (2, 3, 4)
    ]
    new = [
        article(
            "10.1/4", ada, indexed="2023-04-01", title=["New"], reference=[{"key": "r"}]
        )
    ]
    old_dir = raw_tables(article_records=old)
    new_dir = raw_tables(article_records=new)
    archive = index_months.MonthlyArchive(warehouse.table(index_months.TABLE))

    def backfill(data_dir, start_date, end_date):
        return loading.backfill_index_months(
            spark, data_dir, warehouse.root, [(day(start_date), day(end_date))]
        )

    assert backfill(old_dir, "2023-04-01", "2023-02-01").count() == 0
    assert backfill(old_dir, "2022-12-01", "2023-04-01").count() == 3
    assert (
        loading.replace_index_month(spark, new_dir, warehouse.root, 2023, 3).count()
        == 0
    )
    assert to_sorted_tuples(archive.read(), "article_doi", "title") == [
        ("10.1/2", "Old"),
        ("10.1/4", "Old"),
    ]

    with pytest.raises(Stopped), crash_after_writes(index_months.TABLE):
        backfill(new_dir, "2023-04-01", "2023-05-01")
    assert to_sorted_tuples(archive.read(), "title") == [("Old",), ("Old",)]
    for _ in range(2):
        backfill(new_dir, "2023-04-01", "2023-05-01")
    assert to_sorted_tuples(archive.read(), "title", "references_json") == [
        ("New", '[{"key":"r"}]'),
        ("Old", None),
    ]


def test_reload_reads_only_files_containing_requested_month(
    spark, raw_tables, warehouse
):
    data_dir = raw_tables(article_records=None)
    ada = author("Ada One", NORTH)

    def write_source_file(name: str, *months: int) -> Path:
        rows = [
            article(f"{name}/{month}", ada, indexed=f"2023-0{month}-01")
            for month in months
        ]
        return add_file(
            data_dir, "article_records", name, [*rows, broken_article(name, "{")]
        )

    def reload_month(month: int) -> list[str]:
        df = loading.replace_index_month(spark, data_dir, warehouse.root, 2023, month)
        return [doi for (doi,) in to_sorted_tuples(df, "article_doi")]

    other_months_file = write_source_file("around", 2, 4)
    malformed_file = write_source_file("unreadable")
    _ = write_source_file("a b", 3, 5)
    assert reload_month(3) == ["a b/3"]
    corrupt_files(other_months_file, malformed_file)
    write_source_file("late", 3)
    assert reload_month(3) == ["a b/3", "late/3"] and reload_month(5) == ["a b/5"]
    write_source_file("a b", 3)
    assert reload_month(5) == []


def test_merge_is_atomic_idempotent_and_ignores_stale_versions(
    spark, raw_tables, warehouse
):
    target = warehouse.table("current")

    def merge(*rows):
        raw_df = read_source(
            spark, raw_tables(article_records=list(rows)), "article_records"
        )
        return deliveries.merge_delivery(raw_df, target)

    def read_titles():
        stored_rows = to_sorted_tuples(
            deliveries.current_record_table(target).read(), "article_doi", "record_json"
        )
        return [json.loads(record)["title"] for _, record in stored_rows]

    def make_version(doi, indexed, title):
        return article(doi, indexed=indexed, title=title)

    first_batch = [
        make_version("a", "2023-01-01", "a1"),
        make_version("b", "2023-01-01", "b1"),
    ]
    second_batch = [
        make_version("A", "2022-01-01", "stale"),
        make_version("b", "2023-01-01", "b2"),
    ]
    second_batch += [make_version("c", "2021-01-01", "c1")] * 2

    assert merge(*first_batch) == (2, 2, 0, 0, 2)
    with pytest.raises(Stopped), crash_after_writes("current"):
        merge(*second_batch)
    assert read_titles() == ["a1", "b1"]
    assert merge(*second_batch) == (4, 1, 1, 1, 3)
    assert merge(*second_batch) == (4, 0, 0, 3, 3)
    assert merge(*first_batch) == (2, 0, 0, 2, 3)
    assert read_titles() == ["a1", "b2", "c1"]


@pytest.mark.parametrize(
    ("table", "after_writes"), [("answers", 0), ("answers_stage", 1)]
)
def test_staged_rows_are_loaded_exactly_once_after_crash(
    spark, warehouse, table, after_writes
):
    keys_df = inline_table(spark, [(key,) for key in range(20)], "key int")
    fetched_keys = []

    def fetch(batch_df):
        fetched_keys.extend(to_sorted_tuples(batch_df))
        return batch_df.selectExpr("key", "key * 2 AS answer")

    loader = StagedLoad.into(warehouse, "answers", "key")
    with pytest.raises(Stopped), crash_after_writes(table, after_writes):
        loader.load(keys_df, fetch, batches=3)
    assert not loader.stage.read().isEmpty()

    loader.load(keys_df, fetch, batches=2)
    assert to_sorted_tuples(loader.target.read()) == [
        (key, key * 2) for key in range(20)
    ]
    assert sorted(fetched_keys) == to_sorted_tuples(keys_df)
    assert loader.stage.read().isEmpty()
    assert loader.load(keys_df, fetch, batches=2) == 0


def test_append_is_idempotent_across_batch_sizes(spark, tiny, warehouse):
    for num_batches in (3, 1):
        stored_df = loading.append_researcher_records(
            spark, tiny.data_dir, warehouse.root, num_batches
        )
        assert_same_rows(stored_df, tiny.table("append_researcher_records"))


def test_logs_pending_id_count(spark, raw_tables, caplog):
    caplog.set_level(logging.INFO, "bylines")
    lookups = [("a", '["new", "known"]'), ("b", '["new", "newer"]')]
    data_dir = raw_tables(doi_lookups=lookups, researcher_api_records=[("known", "{}")])
    assert to_sorted_tuples(loading.pending_researcher_ids(spark, data_dir)) == [
        ("new",),
        ("newer",),
    ]
    assert "pending_researcher_ids: stored 2 rows (replace)" in caplog.messages
