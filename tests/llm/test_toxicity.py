"""Test toxicity scoring and filtering, using made-up words as insults."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from bylines.llm.block_max import BlockMaxIndex, SparseRows
from bylines.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from bylines.sources.inline import inline_table
from tests.llm.corpus import documents, prose, with_clashing_columns
from tests.support.comparison import to_sorted_tuples

INSULTS = ["blarg", "snorkface", "gruntwit", "zib", "quoggle", "drossel"]


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    rows, terms = np.nonzero(matrix)
    return SparseRows(
        terms, matrix[rows, terms], np.searchsorted(rows, np.arange(len(matrix) + 1))
    )


def labels(spark, rows: list[tuple]):
    return with_clashing_columns(inline_table(spark, rows, "doc_id long, toxic int"))


def make_labeled_corpus(
    rng: random.Random, size: int
) -> tuple[list[tuple], list[tuple]]:
    """Return document rows and label rows, with insults in every fifth document."""
    vocab, rows = prose(rng, 500), []
    for doc_id in range(size):
        words = rng.choices(vocab, k=80) + rng.sample(INSULTS, 0 if doc_id % 5 else 2)
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
    return rows, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(size)]


@pytest.mark.parametrize("k", [1, 7, 900])
def test_index_matches_brute_force_and_breaks_ties_by_position(k):
    rng = np.random.default_rng(0)
    vectors = rng.integers(5, size=(899, 30)) * (rng.random((899, 30)) < 0.1)
    examples, queries = vectors[:800], vectors[800:]
    index = BlockMaxIndex.of(to_sparse_rows(examples.astype(float)), 30, block_size=8)
    actual = index.nearest(to_sparse_rows(queries.astype(float)), k)
    scores = queries @ examples.T
    top_indices = np.argsort(-scores, kind="stable")[:, :k]
    top_scores = np.take_along_axis(scores, top_indices, axis=1)
    assert (actual.scores[:, :800] == top_scores).all()
    assert (actual.examples[:, :800] == np.where(top_scores > 0, top_indices, -1)).all()
    total_postings = ((queries > 0).astype(int) @ (examples > 0).T).sum()
    fraction_read = actual.postings_read / total_postings
    assert fraction_read == 1 if k > 800 else fraction_read < 0.5


def test_classifies_held_out_texts_with_same_label_examples_as_evidence(spark):
    rows, true_labels = make_labeled_corpus(random.Random(1), 1_000)
    model = fit_toxicity(
        documents(spark, rows), labels(spark, true_labels[:800]), max_examples=600
    )
    held_out = score_toxicity(
        documents(spark, [*rows[800:], (1_000, "You GRUNTWITS!")]), model
    )
    for row in held_out.collect():
        is_toxic = row.doc_id % 5 == 0
        assert row.score > 0.9 if is_toxic else row.score < 0.05
        assert [neighbor.toxic for neighbor in row.evidence] == [is_toxic] * 3
        assert all(
            (neighbor.example_id in range(0, 800, 5)) == is_toxic
            for neighbor in row.evidence
        )


def reference_tfidf_vectors(
    texts: dict[int, str], label_by_id: dict[int, int]
) -> dict[int, dict]:
    """Compute the L2-normalized TF-IDF vector of each text, one term at a time."""

    def extract_terms(word: str) -> list:
        return [word, *((word[:size],) for size in range(3, min(len(word), 8) + 1))]

    counts = {
        i: Counter(sum(map(extract_terms, text.split()), []))
        for i, text in texts.items()
    }
    prior = (sum(label_by_id.values()) + 0.5) / (len(label_by_id) + 1)
    weights = {}
    likelihood_ratios = {1: (prior + 0.9 * (1 - prior)) / prior, 0: 0.1}
    for term in {term for i in label_by_id for term in counts[i]}:
        odds = math.exp(-12) * math.prod(
            likelihood_ratios[label_by_id[i]] for i in label_by_id if term in counts[i]
        )
        boost = 1 + 200 * odds / (1 + odds)
        if isinstance(term, str) or boost >= 2:
            doc_freq = sum(term in tf for tf in counts.values())
            weights[term] = boost * (1 + math.log((1 + len(texts)) / (1 + doc_freq)))

    def vectorize(tf: Counter) -> dict:
        raw = {
            term: (1 + math.log(tf[term])) * weights[term]
            for term in tf
            if term in weights
        }
        return {
            term: weight / math.hypot(*raw.values()) for term, weight in raw.items()
        }

    return {i: vectorize(tf) for i, tf in counts.items()}


@pytest.mark.parametrize("labelled", [7, 150])
def test_evidence_and_scores_match_brute_force_over_full_vocabulary(spark, labelled):
    rows, true_labels = make_labeled_corpus(random.Random(5), 200)
    docs = documents(spark, rows)
    label_by_id = dict(true_labels[:labelled])
    model = fit_toxicity(docs, labels(spark, true_labels[:labelled]))
    vectors = reference_tfidf_vectors(dict(rows), label_by_id)
    prior = (sum(label_by_id.values()) + 0.5) / (labelled + 1)
    for row in score_toxicity(docs, model, evidence=15).collect():
        term_weights = vectors[row.doc_id].items()
        cosines = {
            i: sum(w * vectors[i].get(term, 0) for term, w in term_weights)
            for i in label_by_id
        }
        nearest = dict((+Counter(cosines)).most_common(15))
        assert nearest and {
            e.example_id: e.cosine for e in row.evidence
        } == pytest.approx(nearest)
        weights = {i: cosine**2 / (1.1 - cosine) for i, cosine in nearest.items()}
        vote = (sum(weights[i] * label_by_id[i] for i in weights) + prior) / (
            sum(weights.values()) + 1
        )
        assert row.score == pytest.approx(model.curve.at(vote))


@pytest.mark.parametrize("stem", ["zib", "blarg", "gruntwit"])
def test_learns_stem_from_word_forms_that_each_occur_once(spark, stem):
    rng = random.Random(4)
    vocab = [*prose(rng, 300, "cdefhjkmopqs"), stem[:-1]]
    forms = [stem + suffix for suffix in prose(rng, 200)]
    texts = [
        rng.choices(vocab, k=150) + [form] * (i % 5 == 0)
        for i, form in enumerate(forms)
    ]
    docs = documents(spark, list(enumerate(map(" ".join, texts))))
    model = fit_toxicity(
        docs, labels(spark, [(i, int(i % 5 == 0)) for i in range(100)])
    )
    assert to_sorted_tuples(drop_toxic(docs, model), "doc_id") == [
        (i,) for i in range(200) if i % 5
    ]


def test_scores_are_calibrated_to_toxic_label_rate(spark):
    rng = random.Random(2)
    rows, true_labels = make_labeled_corpus(rng, 4_000)
    noisy_labels = [
        (doc_id, int(rng.random() < (0.75 if toxic else 0.1)))
        for doc_id, toxic in true_labels
    ]
    docs = documents(spark, rows)
    model = fit_toxicity(docs, labels(spark, noisy_labels[:3_000]), max_postings=900)
    assert len(model.index.examples) <= 900
    scored = score_toxicity(docs, model)
    means = scored.filter("doc_id >= 3000").groupBy(scored.doc_id % 5 == 0).avg("score")
    assert dict(means.collect()) == pytest.approx({True: 0.75, False: 0.1}, abs=0.06)


def test_handles_edge_case_rows(spark):
    rows, true_labels = make_labeled_corpus(random.Random(3), 300)
    edge_case_rows = [
        (None, "blarg zib"),
        (300, None),
        (301, ""),
        (302, "fine " * 300_000 + "blarg zib"),
    ]
    docs = documents(spark, rows + rows[:10] + edge_case_rows)
    label_rows = [
        *true_labels,
        *true_labels[:5],
        (0, 0),
        (None, 1),
        (1, None),
        (2, 7),
        (300, 0),
        (999, 1),
    ]
    model = fit_toxicity(docs, labels(spark, label_rows))
    filtered_df = drop_toxic(docs, model)
    assert to_sorted_tuples(filtered_df) == to_sorted_tuples(
        docs.filter("doc_id % 5 != 0 AND doc_id != 302 OR doc_id = 300")
    )

    for negative_labels in ([], [(1, 0), (2, 0)]):
        assert (
            drop_toxic(docs, fit_toxicity(docs, labels(spark, negative_labels))).count()
            == 314
        )
