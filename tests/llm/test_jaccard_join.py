import itertools
import random
from collections import Counter

import numpy as np
import pytest

from bylines.llm import jaccard_join
from bylines.llm.jaccard_join import (
    Similarity,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from bylines.llm.minhash import Banding, min_hashes
from bylines.llm.words import HashedTokens
from tests.llm.corpus import documents, replace_random_words, ngrams, prose, split
from tests.support.comparison import to_sorted_tuples


def brute_force(texts: list[str]) -> list[tuple]:
    shingle_sets = [set(ngrams(split(text.lower()), 5)) for text in texts]
    cluster_ids, link_counts = list(range(len(texts))), Counter()
    for a, b in itertools.combinations(range(len(texts)), 2):
        if (
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b])
            >= 0.8
        ):
            link_counts.update([a, b])
            low, high = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return [
        (i, cluster_id, cluster_ids.count(cluster_id), link_counts[i])
        for i, cluster_id in enumerate(cluster_ids)
    ]


@pytest.mark.parametrize("block_ngrams", [Similarity().block_ngrams, 2_000])
def test_clusters_and_link_counts_match_brute_force(spark, block_ngrams):
    rng = random.Random(0)
    template = prose(rng, 150)
    window_source = prose(rng, 400)
    boilerplate = prose(rng, 40)
    texts = [replace_random_words(rng, template, rng.randrange(4)) for _ in range(120)]
    texts += [window_source[start : start + 100] for start in range(0, 300, 8)]
    texts += [boilerplate + prose(rng, rng.randrange(12)) for _ in range(60)]
    for _ in range(60):
        text = prose(rng, rng.randint(6, 120))
        texts += [text, replace_random_words(rng, text, 1), text[:-1]][
            : rng.randint(1, 3)
        ]
    # This pair shares four of five n-grams, so it is exactly at the similarity threshold.
    texts += [window_source[:9], [word.upper() for word in window_source[:8]]]
    texts = [" ".join(text) for text in rng.sample(texts, len(texts))]

    docs = documents(spark, list(enumerate(texts)))
    expected = brute_force(texts)
    similarity = Similarity(block_ngrams=block_ngrams)
    assert to_sorted_tuples(cluster_by_jaccard(docs, similarity)) == expected
    deduplicated_ids = to_sorted_tuples(
        drop_near_duplicates(docs, similarity), "doc_id"
    )
    assert deduplicated_ids == sorted(
        {(cluster_id,) for _, cluster_id, _, _ in expected}
    )


def test_links_large_near_duplicate_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_verify_tile", None)
    template = " ".join(prose(random.Random(2), 200))
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", f"'{template} visitor ' || id AS text"
    )
    assert to_sorted_tuples(cluster_by_jaccard(docs).drop("doc_id").distinct()) == [
        (0, 20_000, 19_999)
    ]


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    long_doc_words = prose(rng, 200_000)
    other_text = " ".join(prose(rng, 60))
    rows = [
        (1, None),
        (2, ""),
        (3, "Two  words"),
        (4, "two\nwords"),
        (5, "two"),
        (None, "two"),
    ]
    rows += [
        (6, " ".join(long_doc_words)),
        (7, " ".join(replace_random_words(rng, long_doc_words, 50))),
        (None, "only one"),
    ]
    rows += [(8, other_text), (8, other_text), (9, other_text + " more")]
    docs = documents(spark, rows)
    assert to_sorted_tuples(
        cluster_by_jaccard(docs), "doc_id", "class_id", "n_links"
    ) == [
        *[(None, None, 0), (None, 5, 1), (1, 1, 1), (2, 1, 1), (3, 3, 1), (4, 3, 1)],
        *[(5, 5, 1), (6, 6, 1), (7, 6, 1), (8, 8, 2), (8, 8, 2), (9, 8, 2)],
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_sorted_tuples(deduplicated, "doc_id", "row_key") == [
        (i, "row_key") for i in (None, 1, 3, 5, 6, 8)
    ]


@pytest.mark.parametrize("size", [9, 90, 900])
def test_minhash_estimates_jaccard_similarity_for_small_and_large_sets(size):
    shingles = np.random.default_rng(0).integers(
        -(2**63), 2**63, (2_000, size + size // 9)
    )
    offsets = np.arange(2_001) * size
    sides = [
        HashedTokens(side.ravel(), offsets)
        for side in (shingles[:, :size], shingles[:, -size:])
    ]
    hash_matches = np.equal(*(min_hashes(side, 120) for side in sides))
    assert hash_matches.mean() == pytest.approx(0.8, abs=0.01)
    is_candidate = np.equal(*map(Similarity().banding.band_hashes, sides)).any(axis=1)
    assert is_candidate.mean() >= 0.999


def test_banding_is_derived_from_target_recall():
    assert Banding.for_recall(0.8, 0.9999, 128) == (24, 5)
    assert Banding.for_recall(0.8, 0.9, 128) == (13, 8)
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.9999, 16)
