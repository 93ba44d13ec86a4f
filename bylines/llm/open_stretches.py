"""Candidate span selection for passage deduplication, based on each shingle's first document.

A passage can only be a duplicate if enough of its shingles appear in an earlier document. Words in
such a passage that are not yet marked as duplicates form an unmatched span (an "open stretch").
Likewise, a passage is only a candidate source if enough of its shingles are shared. This rules out
both short boilerplate lines and the unique text around a common passage.

A shingle's ``home`` is the id of the first document that contains it. A duplicate and its source
share shingles, and therefore home ids. All functions operate on tiles: batches of document regions
stored as hashed words.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bylines.llm.compact_windows import find_overlaps
from bylines.llm.hashing import HashIndex, mix
from bylines.llm.passages import ROUNDING, PassageMatchConfig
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
from bylines.llm.window_exchange import deserialize_windows, serialize_windows
from bylines.llm.words import HashedTokens, shingles

# Schema for a document's words starting at ``begin``. ``first`` to ``stop`` is the unmatched span,
# and is null for candidate sources. Each entry of ``homes`` gives the word range, ``low`` to
# ``high``, to compare under that home id.
EXCERPTS = (
    "doc long, row_key long, begin long, hashes array<int>, "
    "homes array<struct<home: long, low: long, high: long>>, first long, stop long, is_gap boolean"
)

_OCCURRENCE_DTYPE = np.dtype([("key", "<i8"), ("doc", "<i8")])
_PARTITION_ASSIGNMENT_DTYPE = np.dtype(
    [("key", "<i8"), ("doc", "<i8"), ("is_tied", "?")]
)


def emit_shingle_occurrences(
    regions: pa.Table, config: PassageMatchConfig, n_partitions: int
) -> pa.Table:
    """Serialize only the first two documents containing each shingle in a tile, to avoid hot keys."""
    tile = _Tile(regions, config)
    positions = tile.starts[np.argsort(tile.keys[tile.starts], kind="stable")]
    positions = positions[
        is_run_start(tile.keys[positions], tile.rows[tile.region[positions]])
    ]
    is_first = is_run_start(tile.keys[positions])
    positions = np.sort(positions[is_first | np.roll(is_first, 1)])
    occurrences = np.rec.fromarrays(
        [tile.keys[positions], tile.docs[tile.region[positions]]], _OCCURRENCE_DTYPE
    )
    return pa.table(
        serialize_windows(
            occurrences, occurrences["key"] % n_partitions, regions["batch"][0].as_py()
        )
    )


def name_homes(parcels: pa.Table) -> pa.Table:
    """Return the home id of each tile's shared shingles, flagging ties where two rows have that id."""
    occurrences, tile_ids = deserialize_windows(parcels, "batch", _OCCURRENCE_DTYPE)
    by_key = np.argsort(occurrences["key"])
    is_first = is_run_start(occurrences["key"][by_key])
    shared = by_key[~(is_first & np.append(is_first[1:], True))]
    shared = shared[
        np.lexsort([occurrences["doc"][shared], occurrences["key"][shared]])
    ]
    keys = occurrences["key"][shared]
    docs = occurrences["doc"][shared]
    first = np.searchsorted(keys, keys)
    assignments = np.rec.fromarrays(
        [keys, docs[first], docs[first] == docs[first + 1]], _PARTITION_ASSIGNMENT_DTYPE
    )
    by_home = np.argsort(assignments["doc"])
    return pa.table(
        serialize_windows(assignments[by_home], 0, tile_ids[shared[by_home]])
    )


def build_tile_excerpts(
    regions: pa.Table, annotations: pa.Table, config: PassageMatchConfig
) -> pa.Table:
    """Build a tile's ``EXCERPTS``. ``annotations`` has its serialized home ids and duplicate ranges."""
    tile = _Tile(regions, config)
    assignments, _ = deserialize_windows(
        annotations.filter(pc.is_valid(annotations["windows"])),
        "batch",
        _PARTITION_ASSIGNMENT_DTYPE,
    )
    indices = HashIndex.of(assignments["key"]).find(tile.keys[tile.starts])
    shared = tile.starts[indices >= 0]
    assignments = assignments[indices[indices >= 0]]
    home_ids, (is_shared, is_seen) = np.zeros_like(tile.keys), np.zeros(
        (2, len(tile.keys)), bool
    )
    home_ids[shared], is_shared[shared] = assignments["doc"], True
    is_seen[shared] = (
        assignments["doc"] < tile.docs[tile.region[shared]]
    ) | assignments["is_tied"]

    unmatched_excerpts = _extract_unmatched_excerpts(
        tile, is_seen, home_ids, tile.covered_by(annotations)
    )
    source_excerpts = _extract_source_excerpts(tile, is_shared, home_ids)
    return pa.concat_tables(
        [unmatched_excerpts, source_excerpts], promote_options="default"
    )


def potential_passage_mask(
    can_match: np.ndarray,
    words: np.ndarray,
    group_ids: np.ndarray,
    config: PassageMatchConfig,
    exists_in_source: Callable[[np.ndarray], np.ndarray] | None = None,
) -> np.ndarray:
    """Flag the words that would be in a passage if one source contained every matchable shingle.

    Even a source with no words between two matching runs has the shingles that span their boundary,
    unless the runs overlap in that source. If ``exists_in_source`` is false for the joined boundary,
    every source has a word in between, which adds one more shingle. A very short run may be cheaper
    to leave unmatched.
    """
    matches = np.flatnonzero(can_match)
    threshold = config.threshold
    runs = run_offsets(is_run_start(matches - np.arange(len(matches))))
    boundaries = runs[1:-1]
    run_lengths = np.diff(runs)
    left_ends = matches[boundaries - 1, None] + config.shingle_words
    right_starts = matches[boundaries, None]
    n_spanning = np.full(len(boundaries), config.overhang)
    for overlap in range(1, config.shingle_words):
        is_equal = (
            words[left_ends - overlap + range(overlap)]
            == words[right_starts + range(overlap)]
        )
        n_spanning[is_equal.all(axis=1)] = config.overhang - overlap
    if exists_in_source:
        word_offsets = np.arange(config.overhang)
        boundary_words = words[
            np.c_[
                left_ends - config.overhang + word_offsets, right_starts + word_offsets
            ]
        ]
        has_long_runs = np.minimum(run_lengths[:-1], run_lengths[1:]) > config.overhang
        n_spanning += (
            has_long_runs
            & (n_spanning == config.overhang)
            & ~exists_in_source(boundary_words)
        )
    penalties = np.zeros(len(matches))
    penalties[boundaries] = np.minimum(threshold * n_spanning, run_lengths[1:])

    # Extend each match to the last match in its group that still meets the similarity threshold.
    deficits = threshold * matches + penalties.cumsum() - np.arange(len(matches))
    deficits += len(words) * group_ids[matches]
    suffix_min = np.minimum.accumulate(deficits[::-1])[::-1]
    last_matches = matches[
        np.searchsorted(suffix_min, deficits + 1 - threshold + ROUNDING) - 1
    ]
    is_long = last_matches - matches + 1 >= config.length
    return range_mask(
        matches[is_long], last_matches[is_long] + config.shingle_words, len(words)
    )


def range_mask(begins: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any of the ranges."""
    deltas = np.bincount(begins, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return deltas.cumsum()[:size] > 0


class _Tile:
    """The concatenated ``words`` of disjoint regions. Shingle keys are indexed by their first word."""

    def __init__(self, regions: pa.Table, config: PassageMatchConfig):
        sort_cols = "doc", "row_key", "begin"
        regions = regions.sort_by([(name, "ascending") for name in sort_cols])
        self.docs, self.rows, self.begins = (
            regions[name].to_numpy() for name in sort_cols
        )
        self.words, self.offsets = from_lists(regions["hashes"])
        self.passages, self.region = config, parent_indices(self.offsets)
        region_shingles = shingles(
            HashedTokens(mix(self.words), self.offsets), config.shingle_words
        )
        self.starts = concat_ranges(self.offsets[:-1], region_shingles.lengths)
        self.keys = np.zeros(len(self.words), np.int64)
        self.keys[self.starts] = region_shingles.hashes

    def covered_by(self, ranges: pa.Table) -> np.ndarray:
        """Return a mask of the words covered by any of the ``ranges`` with the same ``row_key``."""
        row_keys, row_indices = np.unique(self.rows, return_inverse=True)
        ranges = ranges.filter(pc.is_in(ranges["row_key"], pa.array(row_keys)))
        positions = concat_ranges(
            row_indices << 32 | self.begins, np.diff(self.offsets)
        )
        row_offsets = np.searchsorted(row_keys, ranges["row_key"].to_numpy()) << 32
        begins, ends = (
            np.sort(row_offsets + ranges[name].to_numpy()) for name in ("begin", "end")
        )
        return np.searchsorted(begins, positions, "right") > np.searchsorted(
            ends, positions, "right"
        )

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end of each run of selected words within a region."""
        boundaries = run_offsets(is_run_start(self.region, mask))
        selected = np.flatnonzero(mask[boundaries[:-1]])
        return boundaries[selected], boundaries[selected + 1]

    def excerpts(
        self, low: np.ndarray, high: np.ndarray, **extra_cols: np.ndarray
    ) -> pa.Table:
        """Return the words in each ``[low, high)`` range, along with their document location."""
        region = self.region[low]
        hashes = self.words[concat_ranges(low, high - low)]
        begins = self.begins[region] + low - self.offsets[region]
        location_cols = {
            "doc": self.docs[region],
            "row_key": self.rows[region],
            "begin": begins,
        }
        return pa.table(
            {
                **location_cols,
                "hashes": to_lists(hashes, lengths_to_offsets(high - low)),
                **extra_cols,
            }
        )


def _extract_unmatched_excerpts(
    tile: _Tile, is_seen: np.ndarray, home_ids: np.ndarray, is_duplicate: np.ndarray
) -> pa.Table:
    """Extract each unmatched span, with two passage lengths of context on either side."""
    config = tile.passages
    context = 2 * tile.passages.length + tile.passages.overhang
    is_candidate = potential_passage_mask(is_seen, tile.words, tile.region, config)
    first, stop = tile.runs(is_candidate & ~is_duplicate)
    region_start = tile.offsets[tile.region[first]]
    region_end = tile.offsets[tile.region[first] + 1]
    is_gap = (first > region_start) & (stop < region_end)
    is_gap &= is_candidate[first - 1] & is_candidate.take(stop, mode="clip")
    low = np.maximum(first - context, region_start)
    high = np.minimum(stop + context, region_end)

    positions = concat_ranges(low, high - low)
    offsets = lengths_to_offsets(high - low)
    excerpt_ids = parent_indices(offsets)
    can_match = is_seen[positions] & (positions + config.overhang < high[excerpt_ids])
    in_passage = potential_passage_mask(
        can_match, tile.words[positions], excerpt_ids, config
    )
    is_unmatched = (
        in_passage & (first[excerpt_ids] <= positions) & (positions < stop[excerpt_ids])
    )

    # A source must match at least ``config.needed`` shingles, so the rarest home ids can be pruned.
    matchable = np.flatnonzero(can_match & in_passage)
    excerpt_ids, excerpt_homes, counts = _count_values_by_group(
        excerpt_ids[matchable], home_ids[positions[matchable]]
    )
    cum_counts = counts.cumsum()
    keep_mask = (
        cum_counts - (cum_counts - counts)[np.searchsorted(excerpt_ids, excerpt_ids)]
        >= config.needed
    )
    excerpt_ids = excerpt_ids[keep_mask]
    excerpt_homes = excerpt_homes[keep_mask]
    partition_lists = _build_partition_lists(
        excerpt_ids,
        len(low),
        excerpt_homes,
        np.zeros_like(excerpt_homes),
        (high - low)[excerpt_ids],
    )
    span_cols = {"first": first - low, "stop": stop - low, "is_gap": is_gap}
    return tile.excerpts(low, high, homes=partition_lists, **span_cols).filter(
        list_sums(is_unmatched, offsets) > 0
    )


def _extract_source_excerpts(
    tile: _Tile, is_shared: np.ndarray, home_ids: np.ndarray
) -> pa.Table:
    """Extract each candidate source span, with the word ranges to compare for each home id."""
    config = tile.passages
    context = 4 * tile.passages.length
    low, high = tile.runs(
        potential_passage_mask(is_shared, tile.words, tile.region, config)
    )
    lengths = high - low
    positions = concat_ranges(low, lengths)
    excerpt_ids = parent_indices(lengths_to_offsets(lengths))
    positions, excerpt_ids = (
        positions[is_shared[positions]],
        excerpt_ids[is_shared[positions]],
    )
    runs = run_offsets(is_run_start(excerpt_ids, home_ids[positions]))
    first_pos = positions[runs[:-1]]
    last_pos = positions[runs[1:] - 1]
    excerpt_ids = excerpt_ids[runs[:-1]]
    begins = np.maximum(first_pos - low[excerpt_ids] - context, 0)
    ends = np.minimum(last_pos - low[excerpt_ids] + 1 + context, lengths[excerpt_ids])
    group_keys = (
        excerpt_ids << 32 | np.unique(home_ids[first_pos], return_inverse=True)[1]
    )
    run_indices, begins, ends = find_overlaps(group_keys, begins, ends)
    partition_lists = _build_partition_lists(
        excerpt_ids[run_indices],
        len(low),
        home_ids[first_pos[run_indices]],
        begins,
        ends,
    )
    return tile.excerpts(low, high, homes=partition_lists)


def _count_values_by_group(
    groups: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each group's distinct values and their counts, in ascending order of count."""
    order = np.lexsort([values, groups])
    runs = run_offsets(is_run_start(groups[order], values[order]))
    groups = groups[order[runs[:-1]]]
    values = values[order[runs[:-1]]]
    counts = np.diff(runs)
    order = np.lexsort([counts, groups])
    return groups[order], values[order], counts[order]


def _build_partition_lists(
    excerpt_ids: np.ndarray,
    n_excerpts: int,
    home_ids: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> pa.ListArray:
    offsets = np.searchsorted(excerpt_ids, np.arange(n_excerpts + 1))
    return to_lists(to_structs(home=home_ids, low=low, high=high), offsets)
