"""64-bit hashing on NumPy arrays. Hashes are signed like Spark longs; products wrap on overflow."""

import numpy as np

# The odd integer closest to 2**64 divided by the golden ratio, as a signed long.
GOLDEN_GAMMA = np.int64(0x9E3779B97F4A7C15 - 2**64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to an array of longs."""
    bits = values.astype(np.int64, copy=False).view(np.uint64)
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits ^= bits >> 27
    bits *= 0x94D049BB133111EB
    bits ^= bits >> 31
    return bits.view(np.int64)


def top_bits(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Return the ``num_bits`` most significant bits of each hash as a non-negative integer."""
    return (hashes.view(np.uint64) >> (64 - num_bits)).view(np.int64)


def multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Generate odd 64-bit multipliers, each defining a pseudorandom permutation of hashes."""
    return mix(mix(np.full(count, seed)) + np.arange(1, count + 1) * GOLDEN_GAMMA) | 1


class HashIndex:
    """Vectorized hash table mapping up to ``capacity`` distinct hashes to sequential ids from 0."""

    def __init__(self, capacity: int):
        self.capacity, self.size = capacity, 0
        self._hashes = np.zeros(capacity + 1, np.int64)
        self._slots = np.full(
            2 ** max(16, (2 * capacity - 1).bit_length()), -1, np.int32
        )

    @classmethod
    def of(cls, hashes: np.ndarray) -> "HashIndex":
        """Build an index that maps each of the distinct ``hashes`` to its position."""
        index = cls(len(hashes))
        index.add(hashes)
        return index

    def add(self, hashes: np.ndarray) -> None:
        """Assign the next ids to ``hashes``, which must be distinct and not yet in the index."""
        ids = np.arange(self.size, self.size + len(hashes))
        self._hashes[ids] = hashes
        self.size += len(hashes)
        ids, slots = ids[::-1], hashes[::-1]
        while len(ids):
            slots = slots & (len(self._slots) - 1)
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = ids[is_free]
            has_collision = self._slots[slots] != ids
            ids = ids[has_collision]
            slots = slots[has_collision] + 1

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the id of each hash, or -1 if it is not in the index."""
        mask = len(self._slots) - 1
        ids = self._slots.take(hashes & mask).astype(np.int64)
        pending = np.flatnonzero((ids >= 0) & (self._hashes.take(ids) != hashes))
        probe_distance = 0
        while len(pending):
            probe_distance += 1
            queries = hashes[pending]
            ids[pending] = probed_ids = self._slots.take(
                (queries + probe_distance) & mask
            )
            pending = pending[
                (probed_ids >= 0) & (self._hashes.take(probed_ids) != queries)
            ]
        return ids
