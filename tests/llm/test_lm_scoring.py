import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from bylines.llm.hashing import GOLDEN_GAMMA
from bylines.llm.lm_scoring import score_texts, train_language_model
from bylines.llm.maxent import (
    FEATURES,
    Classes,
    Softmaxes,
    run_sgd_epoch,
    log10_gains,
    tokenize,
)
from tests.llm.corpus import documents, prose, split
from tests.support.comparison import to_sorted_tuples


def random_sentence(rng: random.Random) -> str:
    """Generate triples whose first word determines the last, which only skip-grams can capture."""
    triples = [(rng.randrange(12), rng.randrange(400)) for _ in range(20)]
    return " ".join(
        f"open{pair} filler{filler} close{pair}" for pair, filler in triples
    )


def test_probabilities_sum_to_one_over_vocabulary_and_unknown_token():
    rng = random.Random(0)
    tokens = tokenize(pa.array([random_sentence(rng) for _ in range(200)])).hashes
    vocab, token_ids, counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    total = counts.sum() + len(counts) + 1
    classes = Classes.of(
        np.append(counts[:300] + 1, total - (counts[:300] + 1).sum()), width=4
    )
    outputs = np.minimum(np.arange(len(counts)), 300)
    model = Softmaxes.untrained(width=4, hash_bits=8)
    run_sgd_epoch(model, classes, tokens, outputs[token_ids], learning_rate=1.0)
    assert np.abs(model.weights).max() > 0.5

    def probability(token: int, output: int, count: int) -> float:
        text = np.array([*tokens[:5], token, tokens[-1]])
        targets = np.array([*outputs[token_ids[:5]], output, outputs[token_ids[-1]]])
        return (count + 1) / total * 10 ** log10_gains(model, classes, text, targets)[5]

    vocab_probability = sum(map(probability, vocab, outputs, counts))
    assert vocab_probability + probability(1, 300, 0) == pytest.approx(1, abs=1e-5)


def test_context_distinguishes_rare_words_and_scores_match_reference_softmax(spark):
    rng = random.Random(3)
    rows = [(0, f"{i} cue{i % 2_000} rare{i % 2_000}") for i in range(40_000)]
    model = train_language_model(documents(spark, rows))
    cues = rng.sample(range(1_999), 100)
    texts = [f"0 cue{cue} rare{cue + offset}" for cue in cues for offset in (0, 1)]
    scored = to_sorted_tuples(
        score_texts(documents(spark, list(enumerate(texts))), model), "doc_id", "score"
    )
    scores = np.array([score for _, score in scored])
    assert (scores[::2] > scores[1::2] + 1).all()

    (token_slots, class_slots, depths, priors), vocab = (
        model.classes,
        model.common.hashes.tolist(),
    )
    tables = model.softmaxes.weights.reshape(3, len(FEATURES), 2**15, -1)

    def hash_feature(history: list[int], distances: tuple, parent: int) -> int:
        feature = 0
        for distance in distances:
            feature = feature * int(GOLDEN_GAMMA) + history[-distance]
        return (feature + parent) * int(GOLDEN_GAMMA) % 2**64 >> 49

    def log10_prob(history: list[int], slot: int) -> float:
        parent, child_index = divmod(int(slot), 16)
        level_tables = zip(tables[min(depths[parent], 2)], FEATURES)
        exp_logits = priors[parent] * np.exp(
            sum(table[hash_feature(history, f, parent)] for table, f in level_tables)
        )
        parent_log_prob = log10_prob(history, class_slots[parent]) if parent else 0
        return parent_log_prob + math.log10(exp_logits[child_index] / exp_logits.sum())

    for text, score in zip(texts[:10], scores):
        tokens = tokenize(pa.array([text])).hashes.tolist()
        slots = (token_slots[vocab.index(token)] for token in tokens)
        log_probs = (
            log10_prob(tokens[-1:] * 3 + tokens[:i], slot)
            for i, slot in enumerate(slots)
        )
        assert score == pytest.approx(sum(log_probs), abs=1e-4)


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark):
    rng = random.Random(1)
    model = train_language_model(
        documents(spark, [(i, random_sentence(rng)) for i in range(3_000)])
    )
    text = random_sentence(rng)
    shuffled = " ".join(rng.sample(text.split(), 60))
    scored = score_texts(documents(spark, [(0, text), (1, shuffled)]), model)
    (_, base, score), (_, shuffled_base, shuffled_score) = to_sorted_tuples(
        scored, "doc_id", "base_score", "score"
    )
    assert base == pytest.approx(shuffled_base) and shuffled_score < base
    # Learning only the open/filler/close order would gain log10(3) per token.
    assert score - base > 60 * math.log10(3) + 20 * math.log10(12) / 2


def test_counts_are_exact_for_edge_case_rows_and_rare_tokens(spark):
    rng = random.Random(2)
    vocab = prose(rng, 300)
    train_rows = [(i, " ".join(rng.choices(vocab[: 1 + i], k=40))) for i in range(200)]
    train_rows += [
        (None, "Mixed CASE É"),
        (1, None),
        (1, None),
        (2, ""),
        (3, "again " * 400_000),
    ]
    held_out_rows = [(900, "mixed\x0bcase é new word")]
    model = train_language_model(documents(spark, train_rows), common_tokens=20)

    def split_tokens(text: str | None) -> list[str]:
        return [*(word.encode().lower().decode() for word in split(text)), " "]

    counts = Counter(token for _, text in train_rows for token in split_tokens(text))
    smoothed_total = counts.total() + len(counts) + 1
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert len(model.common.hashes) <= 20

    def make_expected_row(doc_id: int | None, text: str | None) -> tuple:
        token_counts = [counts[token] for token in split_tokens(text)]
        base = sum(math.log10((count + 1) / smoothed_total) for count in token_counts)
        return doc_id, len(token_counts), sum(map(bool, token_counts)), round(base, 4)

    scored = score_texts(documents(spark, train_rows + held_out_rows), model).collect()
    actual = [
        (row.doc_id, row.n_tokens, row.n_known, round(row.base_score, 4))
        for row in scored
    ]
    assert Counter(actual) == Counter(
        make_expected_row(*row) for row in train_rows + held_out_rows
    )
    assert all(-math.inf < row.score < 0 for row in scored)


def test_empty_training_set_leaves_all_tokens_unknown(spark):
    scored = score_texts(
        documents(spark, [(1, "a b")]), train_language_model(documents(spark, []))
    )
    assert to_sorted_tuples(scored) == [(1, 3, 0, 0.0, 0.0, 1.0)]
