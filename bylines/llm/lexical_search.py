"""Ranks documents for text queries using term-at-a-time BM25 with accumulator pruning.

Uses a lossless variant of the "continue" strategy from Moffat and Zobel, "Self-indexing inverted
files for fast text retrieval" (TOIS 1996). Query terms are processed rarest first. Once the upper
bounds of the remaining terms sum to less than the k-th partial score, no new document can enter the
top k. The long posting lists of common terms are then only probed for the remaining candidates.

The index is sharded by document, so common terms do not become hot keys. Each query block is scored
against each shard in a task of bounded size, which emits only its local top-k documents.

A term is a run of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lower-cased.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bylines.llm.batches import map_texts, split_text_batches
from bylines.llm.frames import explode_range, select_ids_and_texts, hash_bucket
from bylines.llm.hashing import HashIndex
from bylines.llm.ragged import (
    from_lists,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    is_run_start,
)
from bylines.llm.words import HashedTokens, distinct, fold_ascii, words
from bylines.operators.joins import spread
from bylines.operators.ranking import top_per_key
from bylines.sources.scratch import materialize_parquet, materialize_with_count

# Schema of an inverted index segment for about 1 MB of text. Per term, ``docs`` holds ``counts``
# 16-bit indices into ``doc_ids``, and ``frequencies`` the term frequencies in the narrowest dtype.
_SEGMENT = (
    "doc_ids array<long>, lengths array<long>, terms array<long>, counts array<int>, "
    "docs binary, frequencies binary"
)

# Caps the broadcast term hashes at 8 MB.
_MAX_BROADCAST_TERMS = 2**20


class Bm25(NamedTuple):
    """BM25 parameters, with ``k1`` in tenths and ``b`` in percent so scores are exact integers."""

    k1_tenths: int = 20
    b_percent: int = 50


@dataclass(frozen=True)
class LexicalIndex:
    """Materialized index ``segments``, with counts of non-empty ``documents``, tokens and postings."""

    segments: DataFrame
    documents: int
    total_length: int
    postings: int


class Postings(NamedTuple):
    """Per-term posting lists of ascending ``docs`` and positive ``impacts``, split by ``offsets``."""

    docs: np.ndarray
    impacts: np.ndarray
    offsets: np.ndarray
    max_impacts: np.ndarray
    doc_count: int

    @classmethod
    def of(
        cls, docs: np.ndarray, impacts: np.ndarray, offsets: np.ndarray
    ) -> "Postings":
        non_empty = np.flatnonzero(np.diff(offsets))
        max_impacts = np.zeros(len(offsets) - 1, np.int64)
        max_impacts[non_empty] = np.maximum.reduceat(impacts, offsets[non_empty])
        return cls(docs, impacts, offsets, max_impacts, docs.max(initial=-1) + 1)


class ScoredCandidates(NamedTuple):
    """The ``docs`` left after pruning, their exact ``scores``, and the number of accumulators used."""

    docs: np.ndarray
    scores: np.ndarray
    accumulators: int


def build_index(docs: DataFrame, for_queries: DataFrame | None = None) -> LexicalIndex:
    """Index the full ``text`` of ``docs`` by ``doc_id``, in one pass without a shuffle.

    If ``for_queries`` is given, the index may omit other terms and is only valid for those queries.
    A null or empty text has no terms and does not count as a document. Duplicate rows and null ids
    are indexed as ordinary documents, and extra columns are ignored.
    """
    broadcast_terms = None
    if for_queries is not None:
        vocabulary, vocab_size = materialize_with_count(
            _extract_query_terms(for_queries).select("term").distinct()
        )
        if vocab_size <= _MAX_BROADCAST_TERMS:
            hashes = vocabulary.toArrow()["term"].to_numpy()
            broadcast_terms = docs.sparkSession.sparkContext.broadcast(hashes)

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term_filter = broadcast_terms and HashIndex.of(broadcast_terms.value)
        return (
            _build_segment(batch, term_filter) for batch in split_text_batches(batches)
        )

    inverted = select_ids_and_texts(docs).mapInArrow(build_segments, _SEGMENT)
    segments = materialize_parquet(
        inverted.withColumn("segment", F.monotonically_increasing_id())
    )
    totals = segments.selectExpr(
        "sum(size(array_remove(lengths, 0)))",
        "sum(aggregate(lengths, 0L, (total, length) -> total + length))",
        "sum(aggregate(counts, 0L, (total, count) -> total + count))",
    )
    return LexicalIndex(segments, *(total or 0 for total in totals.first()))


def search(
    index: LexicalIndex,
    queries: DataFrame,
    k: int,
    bm25: Bm25 = Bm25(),
    *,
    postings_per_shard: int = 2**21,
    terms_per_block: int = 2**15,
) -> DataFrame:
    """Return the top ``k`` documents for the full ``text`` of each ``item_id`` in ``queries``.

    Each result has a 1-based ``rank``, a ``doc_id`` and a positive ``score``. Each distinct query
    term adds its IDF in thousandths times ``tf / (tf + k1 * (1 - b + b * relative length))`` in
    millionths. Ties are broken by ascending id, with nulls last.

    Rows with the same ``item_id``, including null, form one query. A query with no matching terms,
    such as a null or empty one, returns no rows, as does any query against an empty index.
    """

    def rank_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return _rank_shard(query_block, shard, k, bm25, *corpus_stats)

    corpus_stats = index.documents, index.total_length
    segment_terms = index.segments.select(
        F.inline(F.arrays_zip("terms", "counts")).alias("term", "count")
    )
    doc_freqs = segment_terms.groupBy("term").agg(F.sum("count").alias("df"))
    idf = F.floor(1000 * F.ln((2 * index.documents + 2) / (2 * F.col("df") + 1)))
    weighted_terms = (
        _extract_query_terms(queries)
        .distinct()
        .join(doc_freqs, "term")
        .withColumn("weight", idf)
    )
    terms, term_count = materialize_with_count(weighted_terms)

    num_blocks = max(math.ceil(term_count / terms_per_block), 1)
    num_shards = max(
        math.ceil((index.postings + index.documents) / postings_per_shard), 1
    )
    query_terms = terms.withColumns(
        {
            "block": hash_bucket(num_blocks, "item_id"),
            "shard": explode_range(num_shards),
        }
    )
    segments = index.segments.filter(F.size("terms") > 0)
    segments = segments.withColumns(
        {
            "block": explode_range(num_blocks),
            "shard": hash_bucket(num_shards, "segment"),
        }
    )
    tile_keys = ("block", "shard")
    query_terms, segments = (
        spread(df, *tile_keys).groupBy(*tile_keys) for df in (query_terms, segments)
    )
    schema = f"item_id {dict(terms.dtypes)['item_id']}, doc_id long, score long"
    hits = query_terms.cogroup(segments).applyInArrow(rank_shard, schema)
    top_hits = top_per_key(
        hits, ["item_id"], [F.desc("score"), F.asc_nulls_last("doc_id")], k, "rank"
    )
    return top_hits.select("item_id", "rank", "doc_id", "score")


def score_query(
    postings: Postings, terms: np.ndarray, weights: np.ndarray, k: int
) -> ScoredCandidates:
    """Score one query, given ``terms`` sorted rarest first. The top ``k`` and ties are never pruned."""
    upper_bounds = weights * postings.max_impacts[terms]
    scores = np.zeros(postings.doc_count, np.int64)
    candidates = np.empty(0, np.int64)
    remaining_bound = int(upper_bounds.sum())
    kth_score = 0
    num_accumulators = 0
    for term, weight, upper_bound in np.c_[terms, weights, upper_bounds][
        upper_bounds > 0
    ].tolist():
        term_slice = slice(postings.offsets[term], postings.offsets[term + 1])
        docs = postings.docs[term_slice]
        impacts = postings.impacts[term_slice]
        if remaining_bound >= kth_score:
            candidates = np.concatenate([candidates, docs[scores[docs] == 0]])
            scores[docs] += weight * impacts
            num_accumulators = len(candidates)
        else:
            candidates = candidates[scores[candidates] + remaining_bound >= kth_score]
            positions = np.searchsorted(docs[:-1], candidates)
            scores[candidates] += (
                weight * impacts[positions] * (docs[positions] == candidates)
            )
        remaining_bound -= upper_bound
        if len(candidates) >= k:
            kth_score = np.partition(scores[candidates], -k)[-k]
    return ScoredCandidates(candidates, scores[candidates], num_accumulators)


def _hash_terms(texts: pa.Array) -> HashedTokens:
    return words(fold_ascii(texts, keep_digits=True))


def _extract_query_terms(queries: DataFrame) -> DataFrame:
    def extract_distinct_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (distinct(_hash_terms(texts)).as_lists() for texts in batches)

    terms = map_texts("text", extract_distinct_terms, "array<long>")
    return queries.select("item_id", F.explode_outer(terms).alias("term")).dropna(
        subset="term"
    )


def _build_segment(
    batch: pa.RecordBatch, term_filter: HashIndex | None
) -> pa.RecordBatch:
    tokens = _hash_terms(batch["text"])
    keep_mask = term_filter.find(tokens.hashes) >= 0 if term_filter else slice(None)
    terms, term_ids = np.unique(tokens.hashes[keep_mask], return_inverse=True)
    occurrences = term_ids << 16 | parent_indices(tokens.offsets)[keep_mask]
    posting_keys, frequencies = np.unique(occurrences, return_counts=True)
    freq_dtype = np.min_scalar_type(frequencies.max(initial=0))
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
            "lengths": [tokens.lengths],
            "terms": [terms],
            "counts": [np.bincount(posting_keys >> 16).astype(np.int32)],
            "docs": [posting_keys.astype(np.uint16).tobytes()],
            "frequencies": [frequencies.astype(freq_dtype).tobytes()],
        }
    )


def _rank_shard(
    query_block: pa.Table,
    shard: pa.Table,
    k: int,
    bm25: Bm25,
    num_docs: int,
    total_length: int,
) -> pa.Table:
    """Return the top ``k`` documents in a shard for each query in a block."""
    doc_ids = shard["doc_ids"].combine_chunks().flatten()
    doc_id_ranks = pc.rank(doc_ids, tiebreaker="first").to_numpy()
    # Use Python integers so this product cannot overflow on a large corpus.
    lengths = from_lists(shard["lengths"])[0].astype(object) * bm25.b_percent * num_docs
    norms = bm25.k1_tenths * (100 - bm25.b_percent + lengths // total_length).astype(
        np.int64
    )

    query_block = query_block.sort_by(
        [(column, "ascending") for column in ("item_id", "df", "term")]
    )
    vocabulary, terms = np.unique(query_block["term"].to_numpy(), return_inverse=True)
    postings = _merge_postings(shard, vocabulary, norms)
    weights = query_block["weight"].to_numpy()
    query_ids = pc.rank(query_block["item_id"], tiebreaker="dense").to_numpy()
    hits = [np.empty((0, 3), np.int64)]
    for start, stop in itertools.pairwise(run_offsets(is_run_start(query_ids))):
        docs, scores, _ = score_query(
            postings, terms[start:stop], weights[start:stop], k
        )
        top_k = np.lexsort([doc_id_ranks[docs], -scores])[:k]
        hits.append(np.c_[np.full(len(top_k), start), docs[top_k], scores[top_k]])
    rows, docs, scores = np.concatenate(hits).T
    item_ids = query_block["item_id"].take(rows)
    return pa.table(
        {"item_id": item_ids, "doc_id": doc_ids.take(docs), "score": scores}
    )


def _merge_postings(
    shard: pa.Table, vocabulary: np.ndarray, norms: np.ndarray
) -> Postings:
    """Merge segments into one posting list per ``vocabulary`` term, with shard-wide document indices."""
    docs = [np.empty(0, np.int32)]
    frequencies = [np.empty(0, np.uint8)]
    doc_offsets = from_lists(shard["lengths"])[1].astype(np.int32)
    for doc_offset, doc_bytes, freq_bytes in zip(
        doc_offsets, shard["docs"], shard["frequencies"]
    ):
        docs.append(doc_offset + np.frombuffer(doc_bytes.as_buffer(), np.uint16))
        freq_bytes = freq_bytes.as_buffer()
        frequencies.append(
            np.frombuffer(freq_bytes, f"u{len(freq_bytes) // len(docs[-1])}")
        )

    counts = from_lists(shard["counts"])[0]
    terms = HashIndex.of(vocabulary).find(from_lists(shard["terms"])[0])
    list_order = np.argsort(terms, kind="stable")[np.count_nonzero(terms < 0) :]
    entries = concat_ranges(lengths_to_offsets(counts)[list_order], counts[list_order])
    docs = np.concatenate(docs)[entries].astype(np.int64)
    frequencies = np.concatenate(frequencies)[entries].astype(np.int64)
    impacts = 10**9 * frequencies // (1000 * frequencies + norms[docs])
    offsets = lengths_to_offsets(counts[list_order])[
        np.searchsorted(terms[list_order], range(len(vocabulary) + 1))
    ]
    # Drop impacts that round down to 0, as in a document a million times the average length.
    nonzero = np.flatnonzero(impacts)
    return Postings.of(
        docs[nonzero], impacts[nonzero], np.searchsorted(nonzero, offsets)
    )
