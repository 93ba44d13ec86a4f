import math

import numpy as np
import pytest

from bylines.llm.top_k import quantize, threshold_search, top_k_by_inner_product
from bylines.sources.inline import inline_table
from tests.llm.corpus import with_clashing_columns
from tests.support.comparison import to_sorted_tuples


def table(spark, rows: list[tuple]):
    return with_clashing_columns(
        inline_table(spark, rows, "vec_id long, vector array<long>")
    )


def brute_force(queries: list[tuple], candidates: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        others = [(i, vector) for i, vector in candidates if i != query_id]
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i) for i, vector in others
        )
        results += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)
        ]
    return results


@pytest.mark.parametrize("spread", [1, 100, 10**9])
def test_top_k_matches_brute_force_across_shards_and_blocks(spark, spread):
    vectors = np.random.default_rng(0).integers(-spread, spread + 1, (300, 6)).tolist()
    rows = list(enumerate([*vectors, *[vectors[0]] * 150, [0] * 6]))
    queries = table(spark, rows[::9])
    candidates = table(spark, rows)
    actual = top_k_by_inner_product(
        queries, candidates, 5, shard_size=100, block_size=20
    )
    assert to_sorted_tuples(actual) == brute_force(rows[::9], rows, 5)


def test_threshold_search_terminates_early_once_top_k_is_final():
    vectors = np.random.default_rng(1).integers(-9, 10, (4_000, 8)).astype(float)
    vectors[[5, 50, 500]] = 1_000
    sorted_lists = np.argsort(-np.abs(vectors), axis=0)
    exclusion_mask = np.zeros((1, 4_000), bool)
    [(depth, _, top_indices)] = threshold_search(
        np.ones((1, 8)), vectors, sorted_lists, exclusion_mask, k=3
    )
    assert depth == 250 and top_indices.tolist() == [5, 50, 500]


def test_handles_edge_case_rows(spark):
    valid_rows = [(1, [2, 3]), (2, [4]), (2, [4]), (3, []), (4, [-1, -1, 9])]
    df = table(spark, [*valid_rows, (None, [9, 9]), (5, None), (6, [9, None])])
    queries = [valid_rows[0], *valid_rows[2:]]
    assert to_sorted_tuples(top_k_by_inner_product(df, df, 9)) == brute_force(
        queries, valid_rows, 9
    )

    single_row_df = table(spark, valid_rows[:1])
    empty_df = table(spark, [])
    for inputs in (
        (single_row_df, single_row_df),
        (single_row_df, empty_df),
        (empty_df, single_row_df),
    ):
        assert top_k_by_inner_product(*inputs, 5).count() == 0
    overflow_df = table(spark, [(1, [2**62]), (2, [-(2**62)])])
    assert (
        to_sorted_tuples(top_k_by_inner_product(overflow_df, overflow_df, 1), "score")
        == [(-(2**63),)] * 2
    )


def test_quantize_floors_values_and_drops_invalid_vectors(spark):
    embeddings = [[0.5, -0.001], None, [1.0, None], [math.nan], [-math.inf], [3e38]]
    df = spark.createDataFrame(
        enumerate(embeddings), "vec_id long, embedding array<float>"
    )
    assert to_sorted_tuples(quantize(df, 256)) == [(0, [128, -1]), (5, [2**63 - 1])]
