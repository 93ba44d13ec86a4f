"""Matches a block of unresolved stretches to a strip of candidate sources by their rarest shingles.

Each stretch is compared with earlier candidates in order. Once every candidate containing a shingle
has been checked, no other source can match that shingle. The search therefore stops when the
remaining shingles cannot cover any unresolved word.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from bylines.llm.compact_windows import truncate_hashes, verify
from bylines.llm.hashing import mix
from bylines.llm.open_stretches import potential_passage_mask, range_mask
from bylines.llm.passages import SHINGLES_PER_STEP, PassageMatchConfig, merge_ranges
from bylines.llm.ragged import (
    from_lists,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    slices_by_budget,
    is_run_start,
    list_sums,
)
from bylines.llm.words import HashedTokens, shingles


class Stretches(NamedTuple):
    """Excerpts of ``row_key`` starting at ``begin``, with words ``first`` to ``stop`` unresolved.

    ``is_gap`` marks a stretch between two copies that a passage may span without a match inside it.
    """

    doc: np.ndarray
    row_key: np.ndarray
    begin: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    is_gap: np.ndarray
    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Stretches":
        table = table.sort_by(
            [(name, "ascending") for name in ("row_key", "begin", "first")]
        )
        columns = (table[name].to_numpy() for name in cls._fields[:-2])
        return cls(*columns, *from_lists(table["hashes"]))


def search_holders(
    stretches: Stretches, strip: pa.Table, config: PassageMatchConfig
) -> Iterator[pa.RecordBatch]:
    """Search the candidates in ``strip`` for the sources of ``stretches``.

    Yields ``REPEATS`` rows: a "copy" and its "source" for matches that cover unresolved words, and
    "settled" for stretches that are now fully resolved.
    """
    strip = strip.sort_by(
        [(name, "ascending") for name in ("doc", "row_key", "begin", "home")]
    )
    docs, row_keys, begins = (
        strip[name].to_numpy() for name in ("doc", "row_key", "begin")
    )
    queries = _hash_shingles(stretches.words, stretches.offsets, config)
    candidates = _hash_shingles(*from_lists(strip["hashes"]), config)
    overhang = config.overhang
    order = np.lexsort(
        [np.append(stretches.row_key, row_keys), np.append(stretches.doc, docs)]
    )
    num_earlier = (order >= len(queries.lengths)).cumsum()[np.argsort(order)]
    stretch_idx = parent_indices(queries.offsets)
    postings = _sort_positions_by_hash(
        candidates, np.arange(len(candidates.hashes)), config
    )
    keys = candidates.hashes[postings]
    posting_starts, counts = _lookup_postings(
        queries.hashes, keys, postings, candidates.offsets[num_earlier][stretch_idx]
    )

    def contains_all_shingles(boundary_words: np.ndarray) -> np.ndarray:
        offsets = np.arange(len(boundary_words) + 1) * boundary_words.shape[1]
        boundary_shingles = _hash_shingles(boundary_words.ravel(), offsets, config)
        return (
            list_sums(
                ~_contains_sorted(keys, boundary_shingles.hashes),
                boundary_shingles.offsets,
            )
            == 0
        )

    starts = stretches.offsets[:-1]
    word_to_stretch = parent_indices(stretches.offsets)
    is_unresolved = range_mask(
        starts + stretches.first, starts + stretches.stop, len(word_to_stretch)
    )
    shingle_starts = concat_ranges(starts, queries.lengths)
    can_match = np.zeros(len(word_to_stretch), bool)
    can_match[shingle_starts] = counts > 0
    anchors = _select_anchors(stretches, queries.offsets, counts, config)
    num_searched = 0
    while True:
        can_match[shingle_starts[anchors]] = counts[anchors] > num_searched
        is_coverable = potential_passage_mask(
            can_match, stretches.words, word_to_stretch, config, contains_all_shingles
        )
        is_active = list_sums(is_unresolved & is_coverable, stretches.offsets) > 0
        anchors = anchors[
            (counts[anchors] > num_searched) & is_active[stretch_idx[anchors]]
        ]
        if not len(anchors):
            break
        probes = np.sort(_sort_positions_by_hash(queries, anchors, config))
        fetch_counts = np.minimum(counts[probes] - num_searched, num_searched + 1)
        unresolved_cumsum = lengths_to_offsets(is_unresolved)
        for chunk in slices_by_budget(fetch_counts, SHINGLES_PER_STEP):
            query_pos = probes[chunk].repeat(fetch_counts[chunk])
            candidate_pos = postings[
                concat_ranges(
                    posting_starts[probes[chunk]] + num_searched, fetch_counts[chunk]
                )
            ]
            matches = _find_matching_passages(
                queries,
                candidates,
                query_pos,
                candidate_pos,
                config.length,
                config.threshold,
            )
            for copy_idx, source_idx, copy_range, source_range in matches:
                copy_range[1] += overhang
                source_range[1] += overhang
                adds_coverage = np.less(
                    *unresolved_cumsum[starts[copy_idx] + copy_range]
                )
                if adds_coverage.any():
                    copy_idx = copy_idx[adds_coverage]
                    source_idx = source_idx[adds_coverage]
                    copy_range = copy_range[:, adds_coverage]
                    is_unresolved &= ~range_mask(
                        *(starts[copy_idx] + copy_range), len(is_unresolved)
                    )
                    yield merge_ranges(
                        "copy",
                        stretches.row_key[copy_idx],
                        *(stretches.begin[copy_idx] + copy_range),
                    )
                    yield merge_ranges(
                        "source",
                        row_keys[source_idx],
                        *(begins[source_idx] + source_range[:, adds_coverage]),
                    )
        num_searched += num_searched + 1

    is_complete = list_sums(is_unresolved, stretches.offsets) == 0
    first, stop = (
        stretches.begin + offset for offset in (stretches.first, stretches.stop)
    )
    yield merge_ranges(
        "settled", stretches.row_key[is_complete], first[is_complete], stop[is_complete]
    )


def _hash_shingles(
    words: np.ndarray, offsets: np.ndarray, config: PassageMatchConfig
) -> HashedTokens:
    hashes, offsets = shingles(HashedTokens(mix(words), offsets), config.shingle_words)
    return HashedTokens(truncate_hashes(hashes), offsets)


def _sort_positions_by_hash(
    texts: HashedTokens, positions: np.ndarray, config: PassageMatchConfig
) -> np.ndarray:
    """Stable-sort ascending ``positions`` by their hash.

    Nearby occurrences of a hash in periodic text give the same alignment, so only one is kept.
    """
    positions = positions[np.argsort(texts.hashes[positions], kind="stable")]
    text_idx = parent_indices(texts.offsets)[positions]
    position_buckets = (positions - texts.offsets[text_idx]) // (config.length // 2 + 1)
    return positions[is_run_start(texts.hashes[positions], text_idx, position_buckets)]


def _contains_sorted(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    return np.searchsorted(keys, queries) < np.searchsorted(keys, queries, "right")


def _lookup_postings(
    queries: np.ndarray, keys: np.ndarray, positions: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query hash's first index in ``keys`` and its count of positions below its limit."""
    runs = run_offsets(is_run_start(keys))
    postings = runs[:-1].repeat(np.diff(runs)) << 32 | positions
    starts = np.searchsorted(keys, queries)
    return starts, (
        np.searchsorted(postings, starts << 32 | limits) - starts
    ) * _contains_sorted(keys, queries)


def _select_anchors(
    stretches: Stretches,
    offsets: np.ndarray,
    counts: np.ndarray,
    config: PassageMatchConfig,
) -> np.ndarray:
    """Select anchor shingles such that every source of a stretch contains at least one.

    ``counts`` is the number of postings per shingle. A source must match ``needed`` shingles, so
    the ``needed - 1`` most frequent can be skipped (prefix filtering). Unless the stretch is a gap,
    a source must also match a shingle that overlaps an unresolved word. Whichever of these two sets
    has fewer postings is used.
    """
    min_matches = config.needed
    overhang = config.overhang
    hits = np.flatnonzero(
        (counts > 0)
        & (list_sums(counts > 0, offsets) >= min_matches)[parent_indices(offsets)]
    )
    runs = np.searchsorted(hits, offsets)
    stretch_idx = parent_indices(runs)
    hits = hits[np.lexsort([-counts[hits], stretch_idx])]
    is_rare = concat_ranges(0, np.diff(runs)) >= min_matches - 1
    positions = hits - offsets[stretch_idx]
    overlaps = (positions + overhang >= stretches.first[stretch_idx]) & (
        positions < stretches.stop[stretch_idx]
    )
    is_cheaper = list_sums(counts[hits] * overlaps, runs) < list_sums(
        counts[hits] * is_rare, runs
    )
    return hits[
        np.where((is_cheaper & ~stretches.is_gap)[stretch_idx], overlaps, is_rare)
    ]


def _find_matching_passages(
    queries: HashedTokens,
    candidates: HashedTokens,
    query_pos: np.ndarray,
    candidate_pos: np.ndarray,
    length: int,
    threshold: float,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Verify passages around shingle hits, yielding the stretch, region and range in each."""
    stretch_idx = np.searchsorted(queries.offsets, query_pos, "right") - 1
    region_idx = np.searchsorted(candidates.offsets, candidate_pos, "right") - 1
    alignments = candidate_pos - query_pos + queries.offsets[stretch_idx]
    tolerance = length // 2 + 1
    # Edits shift the alignment slightly, so deduplicate nearby alignments.
    order = np.lexsort([alignments, region_idx, stretch_idx])
    order = order[
        is_run_start(
            stretch_idx[order], region_idx[order], alignments[order] // tolerance
        )
    ]
    stretch_idx = stretch_idx[order]
    region_idx = region_idx[order]
    alignments = alignments[order]
    sizes = queries.lengths[stretch_idx]
    starts = np.maximum(alignments - 2 * tolerance, candidates.offsets[region_idx])
    stops = np.minimum(
        alignments + sizes + 2 * tolerance, candidates.offsets[region_idx + 1]
    )
    for chunk in slices_by_budget(sizes, SHINGLES_PER_STEP):
        query_slices = _slice_hashes(
            queries.hashes, queries.offsets[stretch_idx[chunk]], sizes[chunk]
        )
        candidate_slices = _slice_hashes(
            candidates.hashes, starts[chunk], stops[chunk] - starts[chunk]
        )
        matches = verify(
            query_slices,
            candidate_slices,
            alignments[chunk] - starts[chunk],
            length,
            threshold,
        )
        if len(pair_idx := chunk.start + matches.pair):
            slice_offsets = starts[pair_idx] - candidates.offsets[region_idx[pair_idx]]
            yield stretch_idx[pair_idx], region_idx[
                pair_idx
            ], matches.here, slice_offsets + matches.there


def _slice_hashes(
    hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> HashedTokens:
    return HashedTokens(hashes[concat_ranges(starts, sizes)], lengths_to_offsets(sizes))
