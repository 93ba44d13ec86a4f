"""MinHash signatures and LSH banding for shingle sets."""

import math
from typing import NamedTuple

import numpy as np

from bylines.llm.hashing import mix, multipliers, top_bits
from bylines.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slices_by_budget,
)
from bylines.llm.words import HashedTokens

_EMPTY = np.iinfo(np.int64).max

# Sets of bands are stored as bitmasks, which must fit in a long.
_MAX_BANDS = 63


class Banding(NamedTuple):
    """LSH parameters. Two sets are candidates if all ``rows`` min-hashes match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that achieves ``recall`` at similarity ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must be in (0, 1], and the recall in (0, 1)."
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, min(max_hashes // rows, _MAX_BANDS) + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}."
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become candidates."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def band_hashes(self, shingle_sets: HashedTokens) -> np.ndarray:
        """Return a hash matrix with one row per non-empty set and one column per band."""
        signatures = min_hashes(shingle_sets, self.bands * self.rows)
        salted_hashes = mix(signatures + multipliers(signatures.shape[1]))
        return salted_hashes.reshape(-1, self.bands, self.rows).sum(axis=2)


def min_hashes(shingle_sets: HashedTokens, n_hashes: int) -> np.ndarray:
    """Compute a MinHash signature per non-empty set, at a cost nearly independent of ``n_hashes``.

    Uses one-permutation hashing (Li, Owen and Zhang, NIPS 2012): each shingle is assigned to one of
    ``n_hashes`` bins, and each bin keeps its minimum. An empty bin falls back to a classic min-hash
    of the whole set, so its collision probability still equals the Jaccard similarity.
    """
    signatures = np.full(len(shingle_sets.lengths) * n_hashes, _EMPTY)
    bins = top_bits(shingle_sets.hashes, 32) * n_hashes >> 32
    np.minimum.at(
        signatures,
        parent_indices(shingle_sets.offsets) * n_hashes + bins,
        shingle_sets.hashes,
    )

    empty_bins = np.flatnonzero(signatures == _EMPTY)
    bin_multipliers = multipliers(n_hashes, seed=1)
    starts = shingle_sets.offsets[empty_bins // n_hashes]
    lengths = shingle_sets.lengths[empty_bins // n_hashes]
    for chunk in slices_by_budget(lengths, 2**17):
        permuted = shingle_sets.hashes.take(
            concat_ranges(starts[chunk], lengths[chunk])
        )
        permuted *= np.repeat(
            bin_multipliers[empty_bins[chunk] % n_hashes], lengths[chunk]
        )
        signatures[empty_bins[chunk]] = np.minimum.reduceat(
            permuted, lengths_to_offsets(lengths[chunk])[:-1]
        )
    return signatures.reshape(-1, n_hashes)
