"""Test key set filtering with each execution strategy."""

import pytest

from bylines.operators import key_sets
from bylines.operators.key_sets import KeySet
from bylines.sources.inline import inline_table
from bylines.sources.scratch import materialize
from tests.support.comparison import to_sorted_tuples
from tests.support.plans import plan, count_shuffled_rows


@pytest.mark.parametrize("size", ["few", "many", "too many for a filter"])
def test_all_strategies_match_semi_and_anti_joins(request, spark, monkeypatch, size):
    if size != "few":
        request.getfixturevalue("plans_for_many_keys")
        monkeypatch.setattr(key_sets, "_MAX_BLOCKS", 4 if size == "many" else 1)
    rows = [(n, None if n % 7 == 0 else f"k{n % 5}", n // 2) for n in range(3_000)]
    keys = [(name, number) for _, name, number in rows[::11]] + [
        ("k1", 0),
        ("absent", 1),
    ]
    df = inline_table(spark, rows, "id int, name string, number int")
    key_set = KeySet(inline_table(spark, keys, "name string, number long"))
    matching_rows = [row for row in rows if row[1] is not None and row[1:] in keys]

    assert to_sorted_tuples(key_set.keep(df)) == matching_rows
    assert to_sorted_tuples(key_set.drop(df)) == [
        row for row in rows if row not in matching_rows
    ]
    assert set(matching_rows) <= set(to_sorted_tuples(key_set.narrow(df)))
    assert ("_word0" in plan(key_set.keep(df))) == (size == "many")
    assert "Exchange hashpartitioning" not in plan(key_set.narrow(df))


def test_prefilters_most_unmatched_rows_before_shuffle_above_broadcast_limit(spark):
    df = spark.range(6_000_000).selectExpr("'10.1/' || id AS doi")
    key_set = KeySet(spark.range(0, 6_000_000, 10).selectExpr("'10.1/' || id AS doi"))
    matched_df = key_set.keep(df)
    assert materialize(matched_df).count() == key_set.count == 600_000
    assert 0 < count_shuffled_rows([matched_df]) - 2 * 600_000 < 5_400_000 * 0.02
