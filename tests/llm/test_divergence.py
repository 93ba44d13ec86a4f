import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from bylines.llm import divergence
from bylines.llm.divergence import (
    TermDistributions,
    audit_sources,
    iter_divergence_rows,
)
from tests.llm.corpus import documents, prose
from tests.support.comparison import to_sorted_tuples


def brute_force(docs: list[tuple], top_terms: int = 200) -> list[tuple]:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_frequencies = defaultdict(Counter)
    for _, text, lang, source in docs:
        tokens = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [token.encode().lower().decode() for token in tokens]
        term_counts[lang or ""][source or ""].update(terms)
        doc_frequencies[lang or ""].update(set(terms))

    def smoothed_frequencies(counts: Counter, vocabulary: list[str]) -> dict[str, int]:
        total = sum(counts[term] + 1 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary}

    def rank_by_score(scores: dict[str, int]) -> list[tuple]:
        ordered = sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))
        return [(*entry, rank) for rank, entry in enumerate(ordered, 1)]

    rows = []
    for lang, source_counts in term_counts.items():
        vocabulary = [
            term for term, count in doc_frequencies[lang].items() if count >= 3
        ]
        overall = smoothed_frequencies(
            sum(source_counts.values(), Counter()), vocabulary
        )
        by_source = {
            source: smoothed_frequencies(counts, vocabulary)
            for source, counts in source_counts.items()
        }
        for source, p in by_source.items():
            peers = {peer: q for peer, q in by_source.items() if peer != source}
            divergences = {
                s: sum((p[t] - q[t]) ** 2 // q[t] for t in vocabulary)
                for s, q in peers.items()
            }
            overrepresented = [
                t for t in vocabulary if source_counts[source][t] and p[t] > overall[t]
            ]
            terms = {t: (p[t] - overall[t]) ** 2 // overall[t] for t in overrepresented}
            rows += [(lang, source, "pair", *row) for row in rank_by_score(divergences)]
            rows += [
                (lang, source, "term", *row) for row in rank_by_score(terms)[:top_terms]
            ]
    return sorted(rows)


def test_sparse_divergence_matches_dense_computation():
    rng = np.random.default_rng(0)
    baselines = rng.integers(1, 10**4, 9)
    dense = baselines[:, None] * (
        1 + rng.integers(9, size=(9, 200)) * (rng.random((9, 200)) < 0.2)
    )
    dense[[0, 8]] = baselines[[0, 8], None]

    def to_sparse(rows: slice) -> TermDistributions:
        sources, terms = np.nonzero(dense[rows] > baselines[rows, None])
        return TermDistributions(
            sources, terms, dense[rows][sources, terms], baselines[rows]
        )

    result = list(
        iter_divergence_rows(to_sparse(slice(4)), to_sparse(slice(4, 9)), 200)
    )
    assert (
        result == ((dense[:4, None] - dense[4:]) ** 2 // dense[4:]).sum(axis=2)
    ).all()


@pytest.mark.parametrize(
    "tiles", [{}, {"sources_per_block": 3, "postings_per_tile": 60}]
)
def test_skewed_corpus_matches_brute_force_for_any_tiling(spark, tiles):
    rng = random.Random(1)
    vocabulary = prose(rng, 150, "abcé語😀")
    sources = ["hot"] * 5 + [f"s{i}" for i in range(9)]

    def make_text() -> str:
        return " ".join(
            rng.choices(vocabulary[: rng.randint(1, 150)], k=rng.randint(0, 25))
        )

    docs = [
        (doc_id, make_text(), rng.choice("xxy"), rng.choice(sources))
        for doc_id in range(300)
    ]
    result = audit_sources(documents(spark, docs), top_terms=6, **tiles)
    assert to_sorted_tuples(result) == brute_force(docs, top_terms=6)


def test_smoothed_frequency_is_exact_for_large_counts(spark):
    counts = [2**62 // 10**9 - 1, 2**62 // 10**9, 7 * 10**14 + 1]
    df = spark.createDataFrame(
        [(c, 10**15, 13) for c in counts], "n long, size long, v long"
    )
    frequencies = df.withColumnRenamed("v", "vocabulary_size").select(
        divergence._smoothed_frequency("n", "size")
    )
    assert to_sorted_tuples(frequencies) == [
        (1 + 10**9 * (count + 1) // (10**15 + 13),) for count in counts
    ]


def test_handles_edge_case_rows(spark):
    docs = [(1, "Same same1ÉÉ", None, None)] * 3 + [(None, "same éé", "", "")]
    docs += [(3, "one " * 500_000 + "same", None, "long"), *[(4, "one", "", "few")] * 2]
    docs += [
        (5, "rare", "no terms", "a"),
        (6, "", "no terms", "b"),
        (2, None, "", "mute"),
    ]
    docs += [(7, "x y", "alone", "a")] * 3
    result = to_sorted_tuples(audit_sources(documents(spark, docs)))
    assert (
        result == brute_force(docs) and ("no terms", "a", "pair", "b", 0, 1) in result
    )
    assert audit_sources(documents(spark, [])).isEmpty()
