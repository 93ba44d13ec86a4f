"""Tokenizes texts into words and shingles directly on Arrow buffers, without Python strings.

Words are delimited by the six ASCII whitespace characters. Words and shingles are represented
by 64-bit hashes, so two different ones collide with a probability of 1 in 2**64.
"""

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bylines.llm.hashing import GOLDEN_GAMMA, mix
from bylines.llm.ragged import (
    lengths_to_offsets,
    concat_ranges,
    is_run_start,
    list_sums,
    to_lists,
)

# Number of spaces appended to each text, to separate texts and allow reading eight bytes at a time.
PADDING = 8

_ASCII_SEPARATORS_TO_SPACES = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"


class HashedTokens(NamedTuple):
    """The word or shingle ``hashes`` of a batch of texts, with each text's ``offsets``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def as_lists(self) -> pa.ListArray:
        return to_lists(self.hashes, self.offsets)


class WordSpans(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``; ``offsets`` delimit the words of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def eights(self) -> np.ndarray:
        """A view of the eight bytes starting at each position, as a little-endian int64."""
        return np.ndarray(max(len(self.data) - 7, 0), "<i8", self.data, strides=(1,))


def to_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. Inverse of ``to_utf8``."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def fold(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace everything except letters, marks and digits with spaces."""
    data, offsets = to_utf8(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
        )
    )
    return from_utf8(data.tobytes().translate(_ASCII_SEPARATORS_TO_SPACES), offsets)


def fold_ascii(texts: pa.Array, keep_digits: bool) -> pa.Array:
    """Lowercase ASCII letters and replace other ASCII characters with spaces.

    Digits are preserved if ``keep_digits`` is set. Non-ASCII characters are left unchanged.
    """
    table = _ASCII_SEPARATORS_TO_SPACES.lower()
    if not keep_digits:
        table = table.translate(bytes.maketrans(b"0123456789", b" " * 10))
    data, offsets = to_utf8(texts)
    return from_utf8(data.tobytes().translate(table), offsets)


def word_spans(texts: pa.Array) -> WordSpans:
    """Return the byte spans of the words in non-null texts."""
    data, text_starts = to_utf8(pc.binary_join_element_wise(texts, "", " " * PADDING))
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2]
    return WordSpans(data, starts, ends, np.searchsorted(starts, text_starts))


def hash_spans(spans: WordSpans) -> np.ndarray:
    """Hash each word over all of its bytes."""
    int64_view = spans.eights

    def hash_chunk(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix(
            (int64_view[starts] << 8 * np.maximum(8 - remaining, 0))
            + remaining * GOLDEN_GAMMA
        )

    lengths = spans.ends - spans.starts
    hashes = hash_chunk(spans.starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    tail_chunk_counts = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, tail_chunk_counts)
    byte_offsets = 8 * concat_ranges(1, tail_chunk_counts)
    tail_hashes = hash_chunk(
        spans.starts[word_indices] + byte_offsets, lengths[word_indices] - byte_offsets
    )
    hashes[long_words] += list_sums(tail_hashes, lengths_to_offsets(tail_chunk_counts))
    return hashes


def hash_prefixes(spans: WordSpans, lengths: Iterable[int]) -> Iterator[HashedTokens]:
    """Yield word prefix hashes for each of ``lengths`` (at most 8 bytes), skipping shorter words.

    Prefixes are salted, so they hash differently from whole words with the same spelling.
    """
    leading_bytes = spans.eights[spans.starts]
    word_lengths = spans.ends - spans.starts
    salts = -np.arange(9) * GOLDEN_GAMMA
    for length in lengths:
        word_indices = np.flatnonzero(word_lengths >= length)
        hashes = mix(
            (leading_bytes.take(word_indices) << 8 * (8 - length)) + salts[length]
        )
        yield HashedTokens(hashes, np.searchsorted(word_indices, spans.offsets))


def words(texts: pa.Array) -> HashedTokens:
    """Tokenize non-null texts into word hashes, preserving order."""
    spans = word_spans(texts)
    return HashedTokens(hash_spans(spans), spans.offsets)


def pad_tokens(tokens: HashedTokens, length: int) -> HashedTokens:
    """Right-pad texts shorter than ``length`` with a padding token."""
    pad_counts = np.maximum(length - tokens.lengths, 0)
    hashes = np.insert(
        tokens.hashes, np.repeat(tokens.offsets[1:], pad_counts), GOLDEN_GAMMA
    )
    return HashedTokens(hashes, tokens.offsets + lengths_to_offsets(pad_counts))


def shingles(tokens: HashedTokens, width: int) -> HashedTokens:
    """Hash every n-gram of ``width`` words within each text, preserving order and duplicates."""
    count = max(len(tokens.hashes) - width + 1, 0)
    rolling_hashes = tokens.hashes[:count].copy()
    for shift in range(1, width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += tokens.hashes[shift : shift + count]
    lengths = np.maximum(tokens.lengths - width + 1, 0)
    return HashedTokens(
        rolling_hashes.take(concat_ranges(tokens.offsets[:-1], lengths)),
        lengths_to_offsets(lengths),
    )


def distinct(items: HashedTokens) -> HashedTokens:
    """Deduplicate each text's hashes and return them in ascending order."""
    hashes = items.hashes.copy()
    for start, end in itertools.pairwise(items.offsets.tolist()):
        hashes[start:end].sort()
    is_first = is_run_start(hashes)
    is_first[items.offsets[:-1][items.lengths > 0]] = True
    return HashedTokens(
        hashes[is_first], lengths_to_offsets(list_sums(is_first, items.offsets))
    )
