"""Removes passages that are exact or near duplicates of a passage in an earlier document.

1. Each compact window is matched to the earliest window in the corpus with the same min-hash, so
   duplicates point to their first occurrence and never to each other, however many there are.
2. The intervals of those windows are joined. Where enough hash functions match an earlier source,
   the candidate excerpt and each source excerpt are extracted and verified shingle by shingle.
3. Partial copies can collectively contain the first occurrence of every min-hash of a passage,
   masking its true source. Passages whose min-hashes are all shared but that have no known exact
   source are therefore compared with each other by content hash, so no exact duplicate is missed.
4. Words that may still belong to an edited passage are joined to the other earlier documents
   containing their shingles, until they are verified or no candidates remain. See
   ``hidden_sources``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bylines.llm.batches import small_batches, split_text_batches
from bylines.llm.compact_windows import (
    WINDOW,
    build_compact_windows,
    join_intervals,
    find_overlaps,
    get_start_ranges,
    verify,
)
from bylines.llm.frames import (
    select_ids_and_texts,
    materialize_for_join,
    row_key,
    deduplicate_rows,
)
from bylines.llm.hashing import mix
from bylines.llm.hidden_sources import with_hidden_repeats
from bylines.llm.passages import (
    REPEATS,
    SHINGLES_PER_STEP,
    PassageMatchConfig,
    with_excerpt_hashes,
    merge_ranges,
)
from bylines.llm.ragged import (
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    slices_by_budget,
    list_sums,
    to_lists,
    to_structs,
)
from bylines.llm.window_exchange import map_duplicate_windows
from bylines.llm.words import (
    PADDING,
    HashedTokens,
    from_utf8,
    shingles,
    to_utf8,
    word_spans,
)
from bylines.operators.joins import lookup
from bylines.sources.scratch import materialize

_CANDIDATES_SCHEMA = (
    "row_key long, source long, shift long, begin long, end long, doc long, kind string"
)
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, repeated_words long, removed_words long, "
    "removed_spans array<struct<begin: long, end: long>>"
)

_BYTES_PER_WORD = 6
_SOURCE_GRID = 16

# Documents with a null id get surrogate ids spread over the top 2**32 longs. This is the midpoint.
_NULL_ID_BASE = 2**63 - 2**31


def remove_repeated_passages(
    docs: DataFrame, config: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``text`` for each row of ``docs``, with duplicate passages removed.

    Documents are ordered by id, nulls last, and the first occurrence of a passage is kept.
    ``n_words`` is the original word count and ``removed_words`` the number of words removed, each
    with its trailing whitespace. ``removed_spans`` lists them as zero-based, half-open ranges of
    word positions. ``repeated_words`` also counts passages kept as the verified source of a removed
    one, which always includes the first occurrence of an exact duplicate.

    Duplicates within a single document are kept. Null and short texts are returned unchanged. Rows
    with the same id and text are treated as one document and all get the same result. Extra columns
    are ignored, and empty input produces an empty result.
    """
    docs = select_ids_and_texts(docs, row_key())
    with small_batches(docs.sparkSession):
        doc_repeats = _repeats_by_document(docs, config)
    docs_with_repeats = lookup(docs, doc_repeats, ["row_key"]).withColumn(
        "is_null", F.isnull("text")
    )
    return docs_with_repeats.mapInArrow(_remove_repeats, _RESULT_SCHEMA)


def _repeats_by_document(docs: DataFrame, config: PassageMatchConfig) -> DataFrame:
    """Collect each document's ``repeats``: word ranges, each flagged if it is a later copy."""
    sizes = materialize(docs.select("row_key", F.octet_length("text").alias("bytes")))
    unique_docs = deduplicate_rows(docs, sizes)
    total_bytes = sizes.agg(F.sum("bytes")).first()[0] or 0
    candidates = materialize(_candidates(unique_docs, total_bytes, config))
    matches, shared, regions = (
        candidates.filter(F.col("kind") == kind).drop("kind")
        for kind in ("won", "shared", "region")
    )
    near_repeats = materialize(_find_near_repeats(unique_docs, matches, config))
    unresolved = _subtract_resolved_ranges(
        shared, near_repeats.filter("kind = 'settled'")
    )
    repeats = near_repeats.filter("kind != 'settled'").union(
        _find_exact_repeats(unique_docs, unresolved, config)
    )
    repeats = with_hidden_repeats(unique_docs, regions, materialize(repeats), config)

    repeats = repeats.groupBy("row_key", "kind", "begin").agg(F.max("end").alias("end"))
    repeats_agg = F.collect_list(
        F.struct("begin", "end", F.expr("kind = 'copy'"))
    ).alias("repeats")
    return materialize_for_join(
        repeats.groupBy("row_key").agg(repeats_agg), F.size("repeats")
    )


def _candidates(
    docs: DataFrame, total_bytes: int, config: PassageMatchConfig
) -> DataFrame:
    """Generate candidate ranges from min-hash matches, labeled by ``kind``.

    "won" ranges are shingles matched to a ``source`` by min-hash vote. "shared" ranges are start
    positions whose min-hashes are all shared. A "region" covers the shingles around all start
    positions that share enough min-hashes to be a copy or a source.
    """

    def build_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in split_text_batches(batches):
            row_keys = batch["row_key"].to_numpy()
            doc_ids = pc.coalesce(
                batch["doc_id"], pa.array(_NULL_ID_BASE + (row_keys >> 32))
            ).to_numpy()
            doc_shingles = config.shingles(batch["text"])
            yield build_compact_windows(
                doc_shingles, doc_ids, row_keys, config.length, config.hashes
            )

    def build_candidates(windows: np.ndarray, earliest: np.ndarray) -> pa.Table:
        matches = join_intervals(windows, earliest, config.length, config.votes)
        matches = pa.table(
            list(matches), names=["row_key", "source", "shift", "begin", "end"]
        )
        # Windows of one hash function are disjoint, so overlap depth counts hash functions.
        indices, begins, ends = find_overlaps(
            windows["row"], *get_start_ranges(windows), config.hashes
        )
        shared = [windows["row"][indices], begins, ends, windows["doc"][indices]]
        shared = pa.table(shared, names=["row_key", "begin", "end", "doc"])
        hits, begins, ends = find_overlaps(
            windows["row"], *get_start_ranges(windows), config.votes
        )
        hits, margin = windows[hits], config.length // 2
        begins = np.maximum(begins - margin, 0)
        ends = ends + config.length - 1 + margin
        indices, begins, ends = find_overlaps(
            hits["row"], begins, ends, gap=config.shingle_words
        )
        regions = [hits["row"][indices], begins, ends, hits["doc"][indices]]
        by_kind = {
            "won": matches,
            "shared": shared,
            "region": pa.table(regions, shared.column_names),
        }
        tables = (
            t.append_column("kind", pa.repeat(kind, len(t)))
            for kind, t in by_kind.items()
        )
        candidates = pa.concat_tables(tables, promote_options="default")
        return candidates.select([*matches.column_names, "doc", "kind"])

    expected_windows = total_bytes / _BYTES_PER_WORD * 2 / config.length * config.hashes
    sorted_docs = docs.sortWithinPartitions("doc_id", "row_key")
    return map_duplicate_windows(
        sorted_docs,
        build_windows,
        expected_windows,
        build_candidates,
        _CANDIDATES_SCHEMA,
    )


def _find_near_repeats(
    docs: DataFrame, candidates: DataFrame, config: PassageMatchConfig
) -> DataFrame:
    """Verify candidates and return the word ranges of each confirmed "copy" and its "source".

    The start positions of exact matches are also returned, as "settled" ranges.
    """

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in _rebatch_by_shingle_count(batches):
            row_keys, begins, source_keys, source_begins, shifts = (
                pairs[name].to_numpy()
                for name in ("row_key", "begin", "source", "source_begin", "shift")
            )
            copy_shingles, source_shingles = (
                HashedTokens(*from_lists(pairs[side])) for side in ("hashes", "other")
            )
            shifts = begins + shifts - source_begins
            matches = verify(
                copy_shingles, source_shingles, shifts, config.length, config.threshold
            )
            row_keys, (begin, end) = (
                row_keys[matches.pair],
                begins[matches.pair] + matches.here,
            )
            source_begin, source_end = source_begins[matches.pair] + matches.there
            overhang = config.overhang
            is_exact = matches.is_verbatim
            yield merge_ranges("copy", row_keys, begin, end + overhang)
            yield merge_ranges(
                "source", source_keys[matches.pair], source_begin, source_end + overhang
            )
            yield merge_ranges(
                "settled",
                row_keys[is_exact],
                begin[is_exact],
                end[is_exact] - config.length + 1,
            )

    # Align source ranges to a grid so that many copies of a passage share a few source excerpts.
    begin = F.floor(F.expr("greatest(begin + shift, 0)") / _SOURCE_GRID) * _SOURCE_GRID
    end = F.ceil(F.expr("end + shift") / _SOURCE_GRID) * _SOURCE_GRID
    range_cols = ["row_key", "begin", "end"]
    source_cols = ["source", "source_begin", "source_end"]
    candidate_ranges = candidates.withColumns(
        {"source_begin": begin, "source_end": end}
    )
    sources = candidate_ranges.select(source_cols).distinct().toDF(*range_cols)
    all_ranges = candidate_ranges.unionByName(sources, allowMissingColumns=True)
    excerpts = with_excerpt_hashes(docs, all_ranges, config.shingles)
    sources = excerpts.filter("source IS NULL").select(*range_cols, "hashes")
    sources = sources.toDF(*source_cols, "other").hint("merge")
    return lookup(excerpts, sources, source_cols, "inner").mapInArrow(
        verify_pairs, REPEATS
    )


def _subtract_resolved_ranges(shared: DataFrame, resolved: DataFrame) -> DataFrame:
    """Subtract the ``resolved`` ranges of start positions from the ``shared`` ranges."""
    events = shared.selectExpr(
        "row_key", "doc", "stack(2, begin, 1, 0, end, -1, 0)"
    ).union(resolved.selectExpr("row_key", "NULL", "stack(2, begin, 0, 1, end, 0, -1)"))
    running_window = Window.partitionBy("row_key").orderBy("begin")
    intervals = events.toDF("row_key", "doc", "begin", "shared", "settled").select(
        "row_key",
        F.max("doc").over(running_window).alias("doc"),
        "begin",
        F.lead("begin").over(running_window).alias("end"),
        *(
            F.sum(column).over(running_window).alias(column)
            for column in ("shared", "settled")
        ),
    )
    return intervals.filter("shared > 0 AND settled = 0 AND begin < end").drop(
        "shared", "settled"
    )


def _find_exact_repeats(
    docs: DataFrame, start_ranges: DataFrame, config: PassageMatchConfig
) -> DataFrame:
    """Return "copy" and "source" word ranges for exact duplicates starting in ``start_ranges``."""

    def build_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in _rebatch_by_shingle_count(batches):
            hashes, offsets = from_lists(batch["hashes"])
            yield _point_windows(
                batch, shingles(HashedTokens(mix(hashes), offsets), config.length)
            )

    def build_repeats(windows: np.ndarray, earliest: np.ndarray) -> pa.Table:
        is_repeat = windows["row"] != earliest["row"]
        return pa.Table.from_batches(
            merge_ranges(
                kind, side["row"], side["center"], side["center"] + config.min_words
            )
            for kind, side in (
                ("copy", windows[is_repeat]),
                ("source", earliest[is_repeat]),
            )
        )

    excerpt_ranges = start_ranges.withColumn("end", F.col("end") + config.length - 1)
    excerpts = with_excerpt_hashes(docs, excerpt_ranges, config.shingles)
    expected_windows = excerpts.agg(
        F.sum(F.col("end") - F.col("begin") - config.length + 1)
    ).first()[0]
    sorted_excerpts = excerpts.sortWithinPartitions("doc", "row_key", "begin")
    return map_duplicate_windows(
        sorted_excerpts, build_windows, expected_windows or 0, build_repeats, REPEATS
    )


def _point_windows(excerpts: pa.RecordBatch, keys: HashedTokens) -> np.ndarray:
    """Build one window per key, centered on its position in the excerpt's document."""
    windows = np.zeros(len(keys.hashes), WINDOW)
    windows["key"] = keys.hashes
    windows["doc"] = excerpts["doc"].to_numpy().repeat(keys.lengths)
    windows["row"] = excerpts["row_key"].to_numpy().repeat(keys.lengths)
    windows["center"] = concat_ranges(excerpts["begin"].to_numpy(), keys.lengths)
    return windows


def _rebatch_by_shingle_count(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slices_by_budget(
            batch["hashes"].value_lengths().to_numpy(), SHINGLES_PER_STEP
        ):
            yield batch[row_slice]


def _remove_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        columns = (
            batch["repeats"].value_parent_indices(),
            *batch["repeats"].flatten().flatten(),
        )
        text_indices, begins, ends, is_copy = map(np.asarray, columns)
        indices, merged_begins, merged_ends = find_overlaps(text_indices, begins, ends)
        repeated_words = np.bincount(
            text_indices[indices], merged_ends - merged_begins, len(batch)
        )
        indices, begins, ends = find_overlaps(
            text_indices[is_copy], begins[is_copy], ends[is_copy]
        )
        text_indices = text_indices[is_copy][indices]
        offsets = np.searchsorted(text_indices, np.arange(len(batch) + 1))
        n_words, deduplicated_texts = _remove_word_ranges(
            batch["text"], text_indices, begins, ends
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pc.if_else(batch["is_null"], None, deduplicated_texts),
                "n_words": n_words,
                "repeated_words": repeated_words.astype(np.int64),
                "removed_words": list_sums(ends - begins, offsets),
                "removed_spans": to_lists(to_structs(begin=begins, end=ends), offsets),
            }
        )


def _remove_word_ranges(
    texts: pa.Array, text_indices: np.ndarray, begins: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the original word counts and the texts with the given disjoint word ranges removed."""
    spans, (data, offsets) = word_spans(texts), to_utf8(texts)
    starts = np.append(spans.starts, len(spans.data))
    first_word = spans.offsets[text_indices]
    byte_begins, byte_ends = (
        starts[first_word + positions] - PADDING * text_indices
        for positions in (begins, ends)
    )
    keep_mask = np.ones(len(data), bool)
    keep_mask[
        concat_ranges(
            byte_begins, np.minimum(byte_ends, offsets[text_indices + 1]) - byte_begins
        )
    ] = False
    return np.diff(spans.offsets), from_utf8(
        data[keep_mask], lengths_to_offsets(list_sums(keep_mask, offsets))
    )
