"""Tests that updates shuffle IDs as packed bytes and never shuffle already loaded records."""

from bylines.operators import joins
from bylines.operators.key_sets import KeySet
from bylines.operators.packing import packed, unpacked
from tests.support.comparison import to_sorted_tuples
from tests.support.plans import shuffled_columns, stored_results
from tests.support.records import md5


def test_packed_ids_round_trip_and_preserve_sort_order(spark):
    sorted_ids = [
        "",
        "0" * 32,
        *sorted(md5(str(number)) for number in range(50)),
        "f" * 32,
        "n/a",
    ]
    edge_cases = [None, "A" * 32, "a" * 31, "a" * 32 + "\n", "x" * 17, "Zoë"]
    df = spark.createDataFrame(
        list(enumerate(sorted_ids + edge_cases)), "n int, author_sid string"
    )
    assert unpacked(packed(df)).collect() == df.collect()
    sorted_rows = (
        packed(df).filter(f"n < {len(sorted_ids)}").orderBy("author_sid").collect()
    )
    assert [row.n for row in sorted_rows] == list(range(len(sorted_ids)))
    assert packed(df).filter("author_sid = 'n/a'").count() == 1


def test_large_key_set_drops_wide_rows_without_shuffling_payload(spark, monkeypatch):
    monkeypatch.setattr(joins, "_BROADCAST_ROWS", 500)
    wide_df = spark.range(5_000).selectExpr(
        "nullif(id, 7) AS key", "repeat('x', 100) AS payload"
    )
    with stored_results(spark) as steps:
        actual_df = KeySet.of(spark.range(4_000).toDF("key")).drop_from_wide(wide_df)
    assert [row.key for row in actual_df.orderBy("key").collect()] == [
        None,
        *range(4_000, 5_000),
    ]
    assert "payload string" not in shuffled_columns([*steps, actual_df])
    assert (
        KeySet.of(spark.range(5_000).toDF("key"))
        .drop_from_wide(wide_df.dropna())
        .isEmpty()
    )
