"""Finds and verifies near-duplicate passages in arrays of shingle hashes.

Based on Peng, Wang and Deng, "Near-duplicate sequence search at scale for large language model
memorization evaluation" (SIGMOD 2023). In the Cartesian tree of a text's hashes, a node is the
minimum of every subsequence that lies in its span and contains it. One compact window represents
all those subsequences, and only about ``2 n / length`` nodes span a passage of ``length``.
"""

from typing import NamedTuple

import numpy as np

from bylines.llm.hashing import GOLDEN_GAMMA, mix, multipliers, top_bits
from bylines.llm.ragged import parent_indices, concat_ranges, run_offsets, is_run_start
from bylines.llm.words import HashedTokens

# All passages of document ``row`` that start at ``center - before``, or up to ``reach`` shingles
# later, have the shingle at ``center`` as their min-hash. ``key`` identifies that shingle and the
# hash function, and ``doc`` is the document sort key.
WINDOW = np.dtype(
    {
        "names": ["key", "doc", "row", "center", "before", "reach"],
        "formats": ["<i8", "<i8", "<i8", "<i4", "<i4", "<i4"],
    }
)

_LOW_32_MASK = 2**32 - 1
_SCRAMBLE = 0x9E3779B1
_UNSCRAMBLE = pow(_SCRAMBLE, -1, 2**32)


class Candidates(NamedTuple):
    """Shingle ranges ``[begin, end)`` of ``row`` that may match ``source`` at offset ``shift``."""

    row: np.ndarray
    source: np.ndarray
    shift: np.ndarray
    begin: np.ndarray
    end: np.ndarray


class VerifiedPassages(NamedTuple):
    """Each passage's excerpt ``pair``, target range (``here``) and source range (``there``)."""

    pair: np.ndarray
    here: np.ndarray
    there: np.ndarray
    is_verbatim: np.ndarray


def find_cartesian_nodes(
    ranks: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return rows (begin, center, end) for nodes spanning at least ``length``, sorted by center.

    The high 32 bits of a rank determine the order. The low 32 bits hold the scrambled position, so
    the minimum encodes its own location and a run of equal shingles still gives a balanced tree.
    """
    # Descending order lets ``reduceat`` skip the gaps between spans.
    begins = offsets[-2::-1]
    ends = offsets[:0:-1]
    levels = [np.empty((3, 0), np.int64)]
    text_starts, ranks = begins, np.append(ranks, 0)
    while (is_wide := ends - begins >= length).any():
        begins = begins[is_wide]
        ends = ends[is_wide]
        text_starts = text_starts[is_wide]
        minima = np.minimum.reduceat(ranks[: ends[0] + 1], np.c_[begins, ends].ravel())[
            ::2
        ]
        centers = text_starts + (minima * _UNSCRAMBLE & _LOW_32_MASK)
        levels.append(np.stack([begins, centers, ends]))
        begins = np.c_[centers + 1, begins].ravel()
        ends = np.c_[ends, centers].ravel()
        text_starts = text_starts.repeat(2)
    nodes = np.concatenate(levels, axis=1)
    return nodes[:, np.argsort(nodes[1])]


def build_compact_windows(
    texts: HashedTokens,
    docs: np.ndarray,
    rows: np.ndarray,
    length: int,
    hash_count: int,
) -> np.ndarray:
    """Build ``WINDOW`` records for all passages of ``length`` shingles, for each hash function."""
    scrambled_positions = concat_ranges(0, texts.lengths) * _SCRAMBLE & _LOW_32_MASK
    windows = []
    for multiplier in multipliers(hash_count):
        hashes = texts.hashes * multiplier
        begins, centers, ends = find_cartesian_nodes(
            hashes & ~_LOW_32_MASK | scrambled_positions, texts.offsets, length
        )
        min_starts, max_starts = np.maximum(begins, centers - length + 1), np.minimum(
            centers, ends - length
        )
        text_ids = np.searchsorted(texts.offsets, centers, "right") - 1

        # Merge adjacent windows with the same min-hash, which occur in periodic text.
        runs = run_offsets(is_run_start(text_ids, hashes[centers]))
        text_ids, centers, min_starts = (
            values[runs[:-1]] for values in (text_ids, centers, min_starts)
        )
        max_starts = max_starts[runs[1:] - 1]
        merged = np.flatnonzero(np.diff(runs) > 1)
        first_passages = hashes[min_starts[merged, None] + np.arange(length)]
        centers[merged] = min_starts[merged] + first_passages.argmin(axis=1)

        fields = [
            mix(hashes[centers]),
            docs[text_ids],
            rows[text_ids],
            centers - texts.offsets[text_ids],
        ]
        windows.append(
            np.rec.fromarrays(
                [*fields, centers - min_starts, max_starts - min_starts], dtype=WINDOW
            )
        )
    return np.concatenate(windows)


def find_first_window_by_key(windows: np.ndarray) -> np.ndarray:
    """Map each window to the index of the first with its key, ordered by document and position."""
    key_order = np.argsort(windows["key"])
    first_indices = np.arange(len(windows))
    is_new_key = is_run_start(windows["key"][key_order])
    duplicates = key_order[~(is_new_key & np.append(is_new_key[1:], True))]
    duplicates = duplicates[
        np.lexsort(
            [windows[name][duplicates] for name in ("center", "row", "doc", "key")]
        )
    ]
    runs = run_offsets(is_run_start(windows["key"][duplicates]))
    first_indices[duplicates] = duplicates[runs[:-1]].repeat(np.diff(runs))
    return first_indices


def join_intervals(
    targets: np.ndarray, sources: np.ndarray, length: int, min_votes: int
) -> Candidates:
    """Find candidate ranges where enough hash functions agree, given windows paired by key.

    A pair votes for the passage starts that both windows cover when their centers are aligned.
    Edits change the alignment slightly, so similar shifts are grouped. A start needs ``min_votes``
    of its min-hashes to occur in earlier documents, and is then paired with every source that voted
    for it. Votes may come from different sources, since some min-hashes can appear in a partial
    copy that precedes the true source.
    """
    is_cross_doc = targets["row"] != sources["row"]
    targets = targets[is_cross_doc]
    sources = sources[is_cross_doc]
    start, stop = _trim_to_coverage(
        targets["row"], *get_start_ranges(targets), min_votes
    )
    before = np.minimum(targets["before"], sources["before"])
    after = np.minimum(
        targets["reach"] - targets["before"], sources["reach"] - sources["before"]
    )
    centers = targets["center"].astype(np.int64)
    shifts = sources["center"] - centers
    begins = np.maximum(centers - before, start)
    ends = np.minimum(centers + after + 1, stop)
    order = np.lexsort([shifts, sources["row"], targets["row"]])
    order = order[(begins < ends)[order]]
    rows = targets["row"][order]
    source_rows = sources["row"][order]
    shifts = shifts[order]
    is_new_group = is_run_start(rows, source_rows) | (
        np.diff(shifts, prepend=0) > length // 2
    )

    # Verify every passage that contains a voting shingle, plus a margin for extending the match.
    begins = np.maximum(centers - length + 1, 0)
    ends = np.maximum(ends, centers + 1)
    indices, begins, ends = find_overlaps(
        is_new_group.cumsum(), begins[order], ends[order], gap=2 * length
    )
    begins = np.maximum(begins - length // 2, 0)
    ends = ends + length - 1 + length // 2
    return Candidates(
        rows[indices], source_rows[indices], shifts[indices], begins, ends
    )


def get_start_ranges(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the half-open range of passage start positions for each window."""
    begins = (windows["center"] - windows["before"]).astype(np.int64)
    return begins, begins + windows["reach"] + 1


def find_overlaps(
    groups: np.ndarray,
    begins: np.ndarray,
    ends: np.ndarray,
    min_depth: int = 1,
    gap: int = 0,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the intervals covered by at least ``min_depth`` ranges of the same group.

    Intervals at most ``gap`` apart are merged. Returns the index of the range that opens each
    interval, its begin and its end, sorted by group and begin.
    """
    bases = np.unique(groups, return_inverse=True)[1] << 32
    events = np.concatenate([bases + ends, bases + begins])
    order = np.argsort(events, kind="stable")
    covered = np.flatnonzero(np.where(order < len(bases), -1, 1).cumsum() >= min_depth)
    begins = events[order[covered]]
    ends = events[order[covered + 1]]
    runs = run_offsets(begins > np.append(-1, ends[:-1] + gap))
    opening_indices = order[covered[runs[:-1]]] - len(bases)
    return (
        opening_indices,
        begins[runs[:-1]] & _LOW_32_MASK,
        ends[runs[1:] - 1] & _LOW_32_MASK,
    )


def _trim_to_coverage(
    groups: np.ndarray, begins: np.ndarray, ends: np.ndarray, min_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Trim each range to its first and last positions covered by ``min_depth`` ranges of its group.

    A range with no such position becomes empty (begin >= end).
    """
    bases = np.unique(groups, return_inverse=True)[1] << 32
    indices, covered_begins, covered_ends = find_overlaps(
        groups, begins, ends, min_depth
    )
    covered_begins = bases[indices] + covered_begins
    covered_ends = bases[indices] + covered_ends
    start = np.append(covered_begins, 2**62)[
        np.searchsorted(covered_ends, bases + begins, "right")
    ]
    stop = np.append(0, covered_ends)[np.searchsorted(covered_begins, bases + ends)]
    return np.maximum(begins, start - bases), np.minimum(ends, stop - bases)


def verify(
    target: HashedTokens,
    source: HashedTokens,
    shifts: np.ndarray,
    length: int,
    threshold: float,
) -> VerifiedPassages:
    """Return the near-duplicate passages in each pair of excerpts.

    ``target`` and ``source`` hold the 32-bit shingle hashes of the two sides, and ``shifts`` gives
    their expected alignment. A passage is a chain of exactly matching runs in the same order on
    both sides. It is accepted if both sides are at least ``length`` long and their Jaccard
    similarity (matched shingles over the union) is at least ``threshold``.
    """
    pair = parent_indices(target.offsets)
    expected = (
        np.arange(len(pair))
        + (source.offsets[:-1] - target.offsets[:-1] + shifts)[pair]
    )
    target_pos, source_pos = _find_nearest_matches(
        target.hashes, source, pair, expected
    )
    runs = run_offsets(
        is_run_start(
            pair[target_pos],
            target_pos - np.arange(len(target_pos)),
            source_pos - target_pos,
        )
    )
    starts = target_pos[runs[:-1]]
    source_starts = source_pos[runs[:-1]]
    sizes = np.diff(runs)
    pair = pair[starts]
    ends = starts + sizes
    source_ends = source_starts + sizes
    has_next = np.append(
        (pair[1:] == pair[:-1]) & (source_starts[1:] >= source_ends[:-1]), False
    )

    chains = [np.empty((2, 0), np.int64)]
    first = np.arange(len(starts))
    last = first
    while len(first):
        size = ends[last] - starts[first]
        source_size = source_ends[last] - source_starts[first]
        match_count = runs[last + 1] - runs[first]
        is_similar = match_count / (size + source_size - match_count) >= threshold
        is_long_enough = np.minimum(size, source_size) >= length
        chains.append(np.stack([first, last])[:, is_similar & is_long_enough])
        # Stop extending a chain once it spans a full passage even without its first run.
        can_extend = has_next[last] & (ends[last] - ends[first] < 2 * length)
        first = first[can_extend]
        last = last[can_extend] + 1

    first, last = np.concatenate(chains, axis=1)
    target_pos = np.stack([starts[first], ends[last]]) - target.offsets[pair[first]]
    source_pos = (
        np.stack([source_starts[first], source_ends[last]])
        - source.offsets[pair[first]]
    )
    return VerifiedPassages(pair[first], target_pos, source_pos, first == last)


def _find_nearest_matches(
    hashes: np.ndarray, source: HashedTokens, pair: np.ndarray, expected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each matched shingle's index and its paired source position nearest ``expected``."""
    low = source.offsets[:-1][pair]
    high = source.offsets[1:][pair]
    expected = np.clip(expected, low, np.maximum(high - 1, low))
    is_aligned = (np.append(source.hashes, 0).take(expected) == hashes) & (
        expected < high
    )
    source_pos = np.where(is_aligned, expected, -1)
    unaligned = np.flatnonzero(~is_aligned)

    source_keys = np.sort(
        source.hashes.astype(np.int64) << 32 | np.arange(len(source.hashes))
    )
    probe_keys = hashes[unaligned].astype(np.int64) << 32 | expected[unaligned]
    insertion_points = np.searchsorted(source_keys, probe_keys)
    distances = np.full(len(unaligned), _LOW_32_MASK)
    for neighbour in (
        (insertion_points - 1, insertion_points) if len(source_keys) else ()
    ):
        entries = source_keys.take(neighbour, mode="clip")
        positions = entries & _LOW_32_MASK
        is_in_bounds = (low[unaligned] <= positions) & (positions < high[unaligned])
        is_match = is_in_bounds & (entries >> 32 == probe_keys >> 32)
        is_nearer = is_match & (np.abs(entries - probe_keys) < distances)
        source_pos[unaligned[is_nearer]] = positions[is_nearer]
        distances[is_nearer] = np.abs(entries - probe_keys)[is_nearer]
    matched = np.flatnonzero(source_pos >= 0)
    return matched, source_pos[matched]


def truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Reduce each hash to 32 bits, which is enough to compare two excerpts."""
    return top_bits(hashes * GOLDEN_GAMMA, 32).astype(np.int32)
