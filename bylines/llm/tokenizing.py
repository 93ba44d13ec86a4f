"""Encodes batches of texts as token ids using a ``tokenizers`` vocabulary file.

The library encodes about one megabyte per second. Most words in a corpus are repeats, so when the
tokenizer handles words independently, each task encodes a word once and caches its token ids.
"""

import itertools
import json
import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from bylines.llm.hashing import HashIndex
from bylines.llm.ragged import lengths_to_offsets, concat_ranges
from bylines.llm.words import WordSpans, hash_spans, word_spans

# Normalizers that never cross word boundaries, and pre-tokenizers that split on and drop whitespace.
_LOCAL_NORMALIZERS = ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents")
_SPACE_COLLAPSER = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_SPACE_DROPPERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)

_REMEMBERED_WORDS = 2**21
_REMEMBERED_IDS = 2**23
_WORDS_PER_CALL = 2_000
_WORDS_PER_TEXT = 50
_SEPARATOR = "^"


class TextEncoder:
    """Encodes texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    Truncation and padding are disabled so that every text is encoded in full.
    """

    def __init__(self, tokenizer_json: str):
        # Spark allocates one core per task, so disable the library's own multithreading.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._by_word = is_wordwise_tokenizer(json.loads(tokenizer_json))
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._encode_each([_SEPARATOR])[0]
        self._forget(_REMEMBERED_WORDS)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the flattened token ids and per-text offsets."""
        if not self._by_word:
            return self._encode_each(texts.to_pylist())
        spans = word_spans(texts)
        may_overflow = self._index.size + len(spans.starts) > self._index.capacity
        if may_overflow or self._offsets[self._index.size] > _REMEMBERED_IDS:
            self._forget(max(_REMEMBERED_WORDS, len(spans.starts)))
        hashes = hash_spans(spans)
        cache_indices = self._index.find(hashes)
        misses = np.flatnonzero(cache_indices < 0)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        cache_indices[misses] = self._index.size + inverse
        self._remember(new_hashes, _decode_words(spans, misses[first_indices]))
        starts = self._offsets.take(cache_indices)
        lengths = self._offsets.take(cache_indices + 1) - starts
        return (
            self._ids.take(concat_ranges(starts, lengths)),
            lengths_to_offsets(lengths)[spans.offsets],
        )

    def _forget(self, capacity: int) -> None:
        self._index = HashIndex(capacity)
        self._offsets, self._ids = np.zeros(capacity + 1, np.int64), np.zeros(
            0, np.uint32
        )

    def _remember(self, hashes: np.ndarray, words: list[str]) -> None:
        for start in range(0, len(words), _WORDS_PER_CALL):
            ids, offsets = self._encode_words(words[start : start + _WORDS_PER_CALL])
            cache_index = self._index.size + start
            write_offset = self._offsets[cache_index]
            if write_offset + len(ids) > len(self._ids):
                self._ids = np.pad(self._ids, (0, write_offset // 2 + len(ids)))
            self._ids[write_offset : write_offset + len(ids)] = ids
            self._offsets[cache_index : cache_index + len(offsets)] = (
                write_offset + offsets
            )
        self._index.add(hashes)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in separator-delimited chunks, which halves the encoding time.

        Falls back to encoding words individually if any of them produces the separator's token id.
        """
        if len(self._separator) == 1:
            chunks = (
                words[i : i + _WORDS_PER_TEXT]
                for i in range(0, len(words), _WORDS_PER_TEXT)
            )
            ids, _ = self._encode_each(
                [f" {_SEPARATOR} ".join([*chunk, ""]) for chunk in chunks]
            )
            ends = np.flatnonzero(ids == self._separator)
            if len(ends) == len(words):
                return ids[ids != self._separator], np.append(
                    0, ends - np.arange(len(ends))
                )
        return self._encode_each(words)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        id_lists = [encoding.ids for encoding in encodings]
        offsets = lengths_to_offsets([len(ids) for ids in id_lists])
        return (
            np.fromiter(
                itertools.chain.from_iterable(id_lists), np.uint32, offsets[-1]
            ),
            offsets,
        )


def is_wordwise_tokenizer(config: dict) -> bool:
    """Return whether encoding word by word is guaranteed to match encoding the whole text."""

    def get_steps(stage: str, steps_key: str) -> list[dict]:
        return config[stage].get(steps_key, [config[stage]]) if config[stage] else []

    normalizers = get_steps("normalizer", "normalizers")
    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        all(
            step["type"] in _LOCAL_NORMALIZERS or step == _SPACE_COLLAPSER
            for step in normalizers
        )
        and any(step in _SPACE_DROPPERS for step in pre_tokenizers[:1])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(token.split() == [token] for token in added_tokens)
        and not config["model"].get("dropout")
    )


def _decode_words(spans: WordSpans, indices: np.ndarray) -> list[str]:
    """Decode the words at ``indices``, copying each with a trailing whitespace byte as delimiter."""
    lengths = spans.ends[indices] - spans.starts[indices] + 1
    data = spans.data[concat_ranges(spans.starts[indices], lengths)]
    data[lengths.cumsum() - 1] = ord(" ")
    return data.tobytes().decode().split(" ")[:-1]
