"""Test the batch helpers against plain Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from bylines.llm.batches import sanitize_texts, split_text_batches
from bylines.llm.hashing import HashIndex
from bylines.llm.words import (
    HashedTokens,
    distinct,
    fold,
    pad_tokens,
    hash_prefixes,
    shingles,
    word_spans,
    words,
)
from tests.llm.corpus import ngrams, split

TEXTS = st.lists(
    st.text("ab \t\n\x00\x0b\x1cé 語", max_size=60), min_size=1, max_size=6
)


def assert_hashes_preserve_equality(hashed: HashedTokens, expected: list[list]) -> None:
    """Assert that two items have the same hash if and only if they are equal."""
    assert hashed.lengths.tolist() == [len(items) for items in expected]
    items = [item for doc_items in expected for item in doc_items]
    assert (
        len(set(zip(hashed.hashes, items)))
        == len(set(items))
        == len(set(hashed.hashes))
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_and_shingles_are_hashed_one_to_one(texts):
    tokens = words(pa.array(["sliced away", *texts])[1:])
    assert_hashes_preserve_equality(tokens, [split(text) for text in texts])
    expected = [ngrams(split(text), 3) for text in texts]
    assert_hashes_preserve_equality(shingles(tokens, 3), expected)
    shingle_sets = distinct(shingles(pad_tokens(tokens, 3), 3))
    assert shingle_sets.lengths.tolist() == [
        max(len(set(doc_ngrams)), 1) for doc_ngrams in expected
    ]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_prefix_hashes_are_one_to_one_and_disjoint_from_word_hashes(texts):
    encoded_docs = [[word.encode() for word in split(text)] for text in texts]
    seen_hashes = set(words(pa.array(texts)).hashes)
    lengths = range(1, 9)
    for length, actual in zip(
        lengths, hash_prefixes(word_spans(pa.array(texts)), lengths)
    ):
        expected = [
            [word[:length] for word in doc if len(word) >= length]
            for doc in encoded_docs
        ]
        assert_hashes_preserve_equality(actual, expected)
        assert seen_hashes.isdisjoint(actual.hashes)
        seen_hashes.update(actual.hashes)


def test_long_word_hashes_depend_on_every_byte():
    variants = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    variants += ["a" * length for length in range(1, 101)]
    assert len(set(words(pa.array(variants)).hashes)) == 200


def test_folding_keeps_only_letters_marks_and_digits():
    folded = fold(pa.array(["«Ça VA?» No. 42—éx", ""]))
    assert [split(text) for text in folded.tolist()] == [
        ["ça", "va", "no", "42", "éx"],
        [],
    ]


def test_split_text_batches_preserves_whole_texts_and_order():
    texts = ["x" * 3_000_000, None, *["y" * 400_000] * 5]
    batches = [
        batch["text"].tolist()
        for batch in split_text_batches([pa.record_batch({"text": texts})])
    ]
    assert len(batches) > 2 and sum(batches, []) == [text or "" for text in texts]


def test_invalid_utf8_is_replaced():
    # Synthetic input: 0xFF never occurs in valid UTF-8.
    invalid_utf8 = pa.array([b"a\xffb", None], pa.binary()).view(pa.string())
    assert sanitize_texts(invalid_utf8).tolist() == ["a�b", ""]


def test_hash_index_handles_slot_collisions():
    hashes = np.arange(-300, 300) << 40
    index = HashIndex(400)
    index.add(hashes[:100])
    index.add(hashes[100:400])
    assert index.find(hashes).tolist() == [*range(400), *[-1] * 200]
