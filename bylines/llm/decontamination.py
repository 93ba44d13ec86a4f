"""Detects benchmark items in documents using size-partitioned MinHash containment search.

Based on Zhu, Nargesian, Pu and Miller, "LSH Ensemble: Internet-scale domain search" (VLDB 2016).
MinHash estimates Jaccard similarity, which is tiny between a short item and a long document that
contains it. Items are therefore partitioned by size, and each partition splits a document into
overlapping windows of twice its maximum item size. Containment then implies a lower bound on the
similarity, which determines how many min-hashes the partition needs. An item that shares a min-hash
with a window is a candidate, and is verified against the shingles of the whole document. An item
shorter than a shingle is treated as a single n-gram and looked up among all n-grams of that length.

The benchmark is broadcast in blocks sized by shingle count, so the corpus is never shuffled.
"""

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bylines.llm.batches import Shared, map_texts
from bylines.llm.frames import select_ids_and_texts, row_struct
from bylines.llm.hashing import GOLDEN_GAMMA, HashIndex, multipliers, top_bits
from bylines.llm.ragged import (
    from_lists,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    is_run_start,
    list_sums,
    to_lists,
    to_structs,
)
from bylines.llm.words import HashedTokens, distinct, fold, pad_tokens, shingles, words
from bylines.sources.scratch import materialize, materialize_parquet

_MATCHES = "array<struct<item_id: long, containment: double>>"

# Approximate index space taken by one item's MinHash signature, measured in shingles.
_SHINGLES_PER_SIGNATURE = 100


class Containment(NamedTuple):
    """Match criteria and tuning parameters for the containment search.

    A document contains an item if it has at least ``threshold`` of the item's distinct shingles of
    ``shingle_words`` words, ignoring case and punctuation. A contiguous match exactly at the
    threshold is found with probability ``recall``; items below the threshold are never reported.
    Recall is slightly lower for scattered matches, because each fragment shares its window with
    unrelated words: at least 0.998 with the defaults. Every ``block_shingles`` shingles of the
    benchmark require one pass over the corpus.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    block_shingles: int = 4_000_000

    def hashes_needed(self, min_item_size: int, window_size: int) -> int:
        min_overlap = self.threshold * min_item_size
        min_jaccard = min_overlap / (min_item_size + window_size - min_overlap)
        return math.ceil(math.log1p(-self.recall) / math.log1p(-min_jaccard))


class _ItemIndex(NamedTuple):
    """Inverted index from min-hash to items, for one block of the benchmark.

    ``items[key_offsets[i]:key_offsets[i + 1]]`` is the posting list for ``keys[i]``. An item whose
    word count is in ``short_widths`` is keyed by its single n-gram instead.
    """

    item_ids: pa.Array
    shingles: np.ndarray
    offsets: np.ndarray
    hashes_by_size: dict[int, int]
    keys: np.ndarray
    key_offsets: np.ndarray
    items: np.ndarray
    short_widths: list[int]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: Containment = Containment()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the matching items for each row of ``docs``.

    ``benchmark`` must have ``item_id`` and ``text``. ``matches`` lists each contained ``item_id``
    with its exact ``containment``; the top-level ``containment`` column is their maximum, or 0.
    An item shorter than a shingle must appear in full, and a text or item with no words never
    matches. Duplicate items count once. Duplicate documents and null ids get no special handling,
    and extra columns are ignored. If the benchmark is empty, no document is contaminated.
    """
    return _with_matches(select_ids_and_texts(docs), benchmark, config).select(
        "row.doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("containment"),
        F.sort_array("matches").alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: Containment = Containment()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` flags, preserving all columns."""
    return (
        _with_matches(docs, benchmark, config)
        .filter(F.size("matches") == 0)
        .select("row.*")
    )


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, config: Containment
) -> DataFrame:
    def build_shingle_sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _build_item_shingle_sets(words(fold(texts)), config.shingle_words)

    items = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    ).distinct()
    set_col = map_texts(
        "text", build_shingle_sets, "width long, shingles array<long>"
    ).alias("set")
    shingle_sets = materialize(items.select("item_id", set_col))
    shingle_sets = shingle_sets.select("item_id", "set.*").filter("width > 0")
    index_size = (
        shingle_sets.agg(F.sum(F.size("shingles") + _SHINGLES_PER_SIGNATURE)).first()[0]
        or 0
    )
    num_blocks = math.ceil(index_size / config.block_shingles)

    result = docs.select(row_struct(), F.array().cast(_MATCHES).alias("matches"))
    for block in range(num_blocks):
        block_items = shingle_sets.filter(
            F.pmod(F.xxhash64("item_id", "shingles"), F.lit(num_blocks)) == block
        )
        index = Shared(docs.sparkSession, _index(block_items.toArrow(), config))
        # Materialize the matches so far to keep earlier blocks' indexes out of this block's tasks.
        result = materialize_parquet(result) if block else result
        result = result.withColumn(
            "matches", F.concat("matches", _find_matches(index, config))
        )
    return result


def _build_item_shingle_sets(tokens: HashedTokens, shingle_words: int) -> pa.Array:
    """Return each item's distinct ``shingles`` and their ``width`` (smaller for short items)."""
    hashes, offsets = distinct(
        shingles(pad_tokens(tokens, shingle_words), shingle_words)
    )
    for width in range(1, shingle_words):
        short_items = np.flatnonzero(tokens.lengths == width)
        ngrams = shingles(tokens, width)
        hashes[offsets[short_items]] = ngrams.hashes[ngrams.offsets[short_items]]
    widths = np.minimum(tokens.lengths, shingle_words)
    return to_structs(width=widths, shingles=to_lists(hashes, offsets))


def _index(items: pa.Table, config: Containment) -> _ItemIndex:
    sets = HashedTokens(*from_lists(items["shingles"]))
    hashes = _truncate_hashes(sets.hashes)
    sizes = 2 ** np.ceil(np.log2(sets.lengths)).astype(np.int64)
    widths = items["width"].to_numpy()
    is_long = widths == config.shingle_words
    short_items = np.flatnonzero(~is_long)
    hashes_by_size = {}
    postings = [np.stack([sets.hashes[sets.offsets[short_items]], short_items])]
    for size in np.unique(sizes[is_long]).tolist():
        item_idx = np.flatnonzero(is_long & (sizes == size))
        lengths = sets.lengths[item_idx]
        item_hashes = hashes[concat_ranges(sets.offsets[item_idx], lengths)]
        hashes_by_size[size] = config.hashes_needed(lengths.min(), 2 * size)
        for multiplier in _hash_multipliers(size, hashes_by_size[size]):
            minima = np.minimum.reduceat(
                item_hashes * multiplier, lengths_to_offsets(lengths)[:-1]
            )
            postings.append(np.stack([_rehash_minima(minima, multiplier), item_idx]))
    keys, item_idx = np.concatenate(postings, axis=1)
    key_order = np.argsort(keys)
    key_offsets = run_offsets(is_run_start(keys[key_order]))
    item_ids = items["item_id"].combine_chunks()
    inverted_index = keys[key_order][key_offsets[:-1]], key_offsets, item_idx[key_order]
    return _ItemIndex(
        item_ids,
        *sets,
        hashes_by_size,
        *inverted_index,
        np.unique(widths[short_items]).tolist(),
    )


def _find_matches(broadcast_index: Shared[_ItemIndex], config: Containment) -> Column:
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = broadcast_index.value
        key_lookup = HashIndex.of(broadcast_index.value.keys)
        for tokens in map(words, map(fold, batches)):
            texts = shingles(tokens, config.shingle_words)
            hits = [np.empty(0, np.int64)]
            ngrams = (shingles(tokens, width) for width in index.short_widths)
            ngram_keys = (
                (parent_indices(offsets), hashes) for hashes, offsets in ngrams
            )
            for text_idx, keys in itertools.chain(
                ngram_keys, _iter_window_keys(texts, index.hashes_by_size)
            ):
                key_idx = key_lookup.find(keys)
                hits.append(text_idx[key_idx >= 0] << 32 | key_idx[key_idx >= 0])
            yield _verify(
                texts, *np.divmod(np.unique(np.concatenate(hits)), 2**32), index, config
            )

    return map_texts("row.text", search, _MATCHES)


def _iter_window_keys(
    texts: HashedTokens, hashes_by_size: dict[int, int]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the text index and min-hash of every window, per size partition and hash function.

    A window spans two adjacent chunks of the partition's size, so a contiguous item always falls
    entirely within some window.
    """
    hashes = _truncate_hashes(texts.hashes)
    for size, hash_count in hashes_by_size.items():
        num_chunks = -(-texts.lengths // size)
        text_idx = parent_indices(lengths_to_offsets(num_chunks))
        chunk_idx = concat_ranges(0, num_chunks)
        starts = texts.offsets[text_idx] + size * chunk_idx
        left = np.flatnonzero((chunk_idx == 0) | (chunk_idx < num_chunks[text_idx] - 1))
        right = left + (num_chunks[text_idx[left]] > 1)
        for multiplier in _hash_multipliers(size, hash_count):
            minima = np.minimum.reduceat(hashes * multiplier, starts)
            yield text_idx[left], _rehash_minima(
                np.minimum(minima[left], minima[right]), multiplier
            )


def _verify(
    texts: HashedTokens,
    hit_texts: np.ndarray,
    hit_keys: np.ndarray,
    index: _ItemIndex,
    config: Containment,
) -> pa.Array:
    """Return each text's candidate items whose exact containment meets the threshold."""
    counts = np.zeros(len(texts.lengths), np.int64)
    items = [index.items[:0]]
    scores = [np.empty(0)]
    runs = run_offsets(is_run_start(hit_texts))
    for text_idx, key_idx in zip(hit_texts[runs[:-1]], np.split(hit_keys, runs[1:-1])):
        starts = index.key_offsets[key_idx]
        candidates = np.unique(
            index.items[concat_ranges(starts, index.key_offsets[key_idx + 1] - starts)]
        )
        sizes = index.offsets[candidates + 1] - index.offsets[candidates]
        item_hashes = index.shingles[concat_ranges(index.offsets[candidates], sizes)]
        text_hashes = texts.hashes[
            texts.offsets[text_idx] : texts.offsets[text_idx + 1]
        ]
        # A short item is keyed by its n-gram, so a key hit proves that the text contains it.
        text_hashes = np.sort(np.append(text_hashes, index.keys[key_idx]))
        is_present = (
            text_hashes.take(np.searchsorted(text_hashes, item_hashes), mode="clip")
            == item_hashes
        )
        containment = list_sums(is_present, lengths_to_offsets(sizes)) / sizes
        items.append(candidates[containment >= config.threshold])
        scores.append(containment[containment >= config.threshold])
        counts[text_idx] = len(items[-1])
    item_ids = index.item_ids.take(np.concatenate(items))
    matches = to_structs(item_id=item_ids, containment=np.concatenate(scores))
    return to_lists(matches, lengths_to_offsets(counts))


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Truncate hashes to 32 bits, which is enough to find candidates and vectorizes well."""
    return top_bits(hashes, 32).astype(np.uint32)


def _hash_multipliers(size: int, count: int) -> np.ndarray:
    return multipliers(count, seed=size).astype(np.uint32)


def _rehash_minima(minima: np.ndarray, multiplier: np.uint32) -> np.ndarray:
    """Rehash min-hashes, which skew small, to distribute them evenly in the hash table."""
    return (minima.astype(np.int64) * GOLDEN_GAMMA >> 16) + int(multiplier)
