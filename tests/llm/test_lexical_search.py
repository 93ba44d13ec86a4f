import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from bylines.llm.lexical_search import Bm25, Postings, score_query, build_index, search
from tests.llm.corpus import documents, prose
from tests.support.comparison import to_sorted_tuples


def terms(text: str | None) -> list[bytes]:
    matches = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [term.encode().lower() for term in matches]


def brute_force(
    docs: list[tuple], items: list[tuple], k: int, bm25: Bm25 = Bm25()
) -> set[tuple]:
    term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    num_docs = len(term_freqs)
    total_length = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    query_terms = defaultdict(set)
    for item_id, text in items:
        query_terms[item_id].update(terms(text))

    def score(query: set, tf: Counter) -> int:
        norm = (
            100
            - bm25.b_percent
            + bm25.b_percent * tf.total() * num_docs // total_length
        )
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * tf[term] // (1000 * tf[term] + bm25.k1_tenths * norm))
            for term in query & tf.keys()
        )

    def get_top_k(query: set) -> list[tuple]:
        hits = [
            (doc_id, score(query, tf)) for doc_id, tf in term_freqs if score(query, tf)
        ]
        return sorted(hits, key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))[:k]

    return {
        (item, rank, *hit)
        for item in query_terms
        for rank, hit in enumerate(get_top_k(query_terms[item]), 1)
    }


def make_queries_df(spark, items: list[tuple]):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("k", [1, 10, 5_000])
def test_accumulator_pruning_preserves_top_k_and_ties(k):
    rng = np.random.default_rng(0)
    rates = np.geomspace(0.005, 0.9, 20)[:, None]
    impacts = rng.integers(1, 4, (20, 3_000)) * (rng.random((20, 3_000)) < rates)
    weights, (term, docs) = np.ceil(-np.log(rates[:, 0]) ** 3).astype(int), np.nonzero(
        impacts
    )
    postings = Postings.of(
        docs, impacts[term, docs], np.searchsorted(term, np.arange(21))
    )

    actual = score_query(postings, np.arange(20), weights, k)
    scores = weights @ impacts
    assert (actual.scores == scores[actual.docs]).all()
    assert set(np.flatnonzero(scores >= max(np.sort(scores)[-k:][0], 1))) <= set(
        actual.docs
    )
    num_matches = np.count_nonzero(scores)
    assert (
        actual.accumulators == num_matches
        if k > 3_000
        else actual.accumulators < num_matches / 3
    )


def test_does_not_prune_document_whose_upper_bound_equals_threshold():
    postings = Postings.of(np.array([1, 0]), np.array([5, 5]), np.array([0, 1, 2]))
    assert sorted(score_query(postings, np.arange(2), np.ones(2, int), k=1).docs) == [
        0,
        1,
    ]


@pytest.mark.parametrize("bm25", [Bm25(), Bm25(k1_tenths=12, b_percent=75)])
def test_full_index_search_matches_brute_force_across_shards_and_blocks(spark, bm25):
    rng = random.Random(1)
    vocab = prose(rng, 300)

    def make_text(max_words: int) -> str:
        weights = [1 / rank for rank in range(1, 301)]
        return " ".join(rng.choices(vocab, weights, k=rng.randint(0, max_words)))

    texts = [make_text(60) for _ in range(400)]
    docs = list(enumerate(rng.sample(texts + texts[:1] * 200, 600)))
    items = [(item_id, make_text(12)) for item_id in range(30)] + [(30, texts[0])]
    index = build_index(documents(spark, docs, partitions=9))
    shard_options = {"postings_per_shard": 3_000, "terms_per_block": 50}
    actual = search(index, make_queries_df(spark, items), 7, bm25, **shard_options)
    assert set(to_sorted_tuples(actual)) == brute_force(docs, items, 7, bm25)


def test_handles_edge_case_rows(spark):
    docs = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "Éa éa R2-D2_x"),
        (5, "twin"),
        (5, "twin"),
    ]
    docs += [(None, "twin"), (6, "TWIN\x00a b"), (7, "long " * 400_000 + "tail")]
    items = [
        (1, None),
        (2, ""),
        (3, "unseen"),
        (4, "ÉA r2 r2"),
        (4, "tail"),
        (None, "a b long"),
    ]
    items += [(5, "twin"), (5, "twin")]
    queries = make_queries_df(spark, items)
    actual = to_sorted_tuples(
        search(build_index(documents(spark, docs), for_queries=queries), queries, 3)
    )
    assert len(actual) == 7 and set(actual) == brute_force(docs, items, 3)
    assert [row[2] for row in actual if row[0] == 5] == [5, 5, 6]

    assert search(build_index(documents(spark, docs[:3])), queries, 3).isEmpty()
    empty_queries = make_queries_df(spark, [])
    assert search(
        build_index(documents(spark, docs), empty_queries), empty_queries, 3
    ).isEmpty()
