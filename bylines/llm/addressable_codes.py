"""Directly addressable codes: a compressed array of ids that supports random access.

Based on Brisaboa, Ladra and Navarro, "DACs: bringing direct access to variable-length codes"
(Information Processing and Management, 2013). Level 0 stores the lowest bits of every id and a
continuation bitmap marking the ids with more bits. The next level stores the next bits of only
those ids, and so on. An id's index in the next level is the number of set bits before its own,
which a rank directory provides in constant time.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_WORDS_PER_RANK = 4


class Level(NamedTuple):
    """Packed ``chunks`` of ``width`` bits, plus a bitmap and ranks on all but the last level.

    All arrays are little-endian 64-bit words. ``ranks[i]`` counts the set bits of ``continues``
    before word ``i * _WORDS_PER_RANK``.
    """

    width: int
    chunks: np.ndarray
    continues: np.ndarray
    ranks: np.ndarray

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the ids before each of ``indices`` that continue in the next level."""
        blocks = indices // (64 * _WORDS_PER_RANK)
        ranks = self.ranks[blocks].astype(np.int64)
        for word in blocks * _WORDS_PER_RANK + np.arange(_WORDS_PER_RANK)[:, None]:
            excluded_bits = np.clip(64 * (word + 1) - indices, 0, 64).astype(np.uint64)
            ranks += np.bitwise_count(self.continues[word] << excluded_bits)
        return ranks


def encode(ids: np.ndarray, widths: Sequence[int] | None = None) -> list[Level]:
    """Encode unsigned 32-bit ``ids`` as levels. The default widths minimize the encoded size."""
    widths = list(widths or find_optimal_widths(ids))
    if len(ids) and int(ids.max()) >> sum(widths):
        raise ValueError(f"Id {ids.max()} does not fit into chunks of {widths} bits.")
    levels = []
    for width in widths[:-1]:
        has_more_bits = ids >> width > 0
        bitmap = np.packbits(has_more_bits, bitorder="little")
        block_bytes = 8 * _WORDS_PER_RANK
        continues = np.pad(bitmap, (0, block_bytes - len(bitmap) % block_bytes)).view(
            "<u8"
        )
        set_bits = np.bitwise_count(continues).reshape(-1, _WORDS_PER_RANK).sum(axis=1)
        chunks = _pack(ids & (2**width - 1), width)
        levels.append(
            Level(
                width, chunks, continues, (set_bits.cumsum() - set_bits).astype("<u8")
            )
        )
        ids = ids.compress(has_more_bits) >> width
    empty = np.empty(0, "<u8")
    return [*levels, Level(widths[-1], _pack(ids, widths[-1]), empty, empty)]


def find_optimal_widths(ids: np.ndarray) -> list[int]:
    """Find the chunk widths that store ``ids`` in the fewest bits, using dynamic programming."""
    max_bits = max(int(ids.max(initial=0)).bit_length(), 1)
    flag_bits = 1 + 1 / _WORDS_PER_RANK
    best_by_offset = {max_bits: (0.0, [])}
    for low in reversed(range(max_bits)):
        count = np.count_nonzero(ids >= 2**low) if low else len(ids)
        best_by_offset[low] = min(
            (
                count * (high - low + flag_bits * (high < max_bits)) + bits,
                [high - low, *widths],
            )
            for high, (bits, widths) in best_by_offset.items()
        )
    return best_by_offset[0][1]


def take(levels: Sequence[Level], indices: np.ndarray) -> np.ndarray:
    """Decode the ids at ``indices``. Each costs one chunk, bit and rank lookup per level used."""
    level, *next_levels = levels
    ids = _unpack(level.chunks, level.width, indices)
    if next_levels:
        continued = np.flatnonzero(
            level.continues.view(np.uint8)[indices >> 3] >> (indices & 7) & 1
        )
        ids[continued] |= (
            take(next_levels, level.rank(indices[continued])) << level.width
        )
    return ids


def take_range(levels: Sequence[Level], start: int, stop: int) -> np.ndarray:
    """Decode the ids in ``[start, stop)``. Contiguous chunks need only one rank per level."""
    level, *next_levels = levels
    ids = _unpack(level.chunks, level.width, np.arange(start, stop))
    if next_levels:
        bitmap = level.continues.view(np.uint8)[start // 8 : stop // 8 + 1]
        bits = np.unpackbits(bitmap, bitorder="little")[start % 8 :][: stop - start]
        continued = np.flatnonzero(bits.view(bool))
        first = int(level.rank(np.array([start]))[0])
        ids[continued] |= (
            take_range(next_levels, first, first + len(continued)) << level.width
        )
    return ids


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack 64 values per ``width`` words. A padding word lets ``_unpack`` read past the end."""
    lanes = np.pad(values, (0, -len(values) % 64)).reshape(-1, 64).T
    packed = np.zeros((width + 1, lanes.shape[1]), "<u8")
    for lane_index, lane in enumerate(lanes):
        (word, shift), lane = divmod(lane_index * width, 64), lane.astype(np.uint64)
        packed[word] |= lane << shift
        packed[word + 1] |= lane >> (64 - shift)
    return np.pad(packed[:width].T.ravel(), (0, 1))


def _unpack(chunks: np.ndarray, width: int, indices: np.ndarray) -> np.ndarray:
    unaligned_words = np.ndarray(chunks.nbytes - 7, "<i8", chunks, strides=(1,))
    bit_offsets = indices * width
    return (unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7)).astype(
        np.uint32
    ) & (2**width - 1)
