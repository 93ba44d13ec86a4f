"""Calibrates raw scores in [0, 1] to probabilities using isotonic regression on labelled scores.

Unlike a logistic curve, the fit can plateau short of 0 and 1, which noisy labels require.
"""

from typing import NamedTuple

import numpy as np

# Weight of the raw score in the calibrated score. Preserves the ranking where the curve is flat.
_TIE_BREAK = 0.01


class Curve(NamedTuple):
    """An increasing piecewise-linear map from raw scores (``votes``) to calibrated ``scores``."""

    votes: np.ndarray
    scores: np.ndarray

    @classmethod
    def fit(cls, raw_scores: np.ndarray, labels: np.ndarray) -> "Curve":
        """Fit to 0/1 ``labels``. Fewer labels mean more smoothing; with none, all scores are 0."""
        if not len(labels):
            return cls(np.zeros(1), np.zeros(1))
        knots, rates = fit_isotonic_regression(raw_scores, labels)
        floor = 1 / (len(labels) - labels.sum() + 2)
        ceiling = 1 - 1 / (labels.sum() + 2)
        knots = np.r_[0, knots, 1]
        rates = np.r_[rates[0], rates, rates[-1]]
        smoothed = floor + rates * (ceiling - floor)
        return cls(knots, smoothed + _TIE_BREAK * (knots - smoothed))

    def at(self, raw_scores: np.ndarray) -> np.ndarray:
        return np.interp(raw_scores, self.votes, self.scores)


def fit_isotonic_regression(
    raw_scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators (PAVA) and return each pool's two endpoints and positive rate."""
    unique_scores, inverse = np.unique(raw_scores, return_inverse=True)
    pools: list[tuple] = []
    for score, positives, size in zip(
        unique_scores, np.bincount(inverse, labels), np.bincount(inverse)
    ):
        min_score = score
        while pools and pools[-1][0] * size >= positives * pools[-1][1]:
            prev_positives, prev_size, min_score, _ = pools.pop()
            positives = positives + prev_positives
            size = size + prev_size
        pools.append((positives, size, min_score, score))
    positives, sizes, *endpoints = np.array(pools).T
    return np.column_stack(endpoints).ravel(), (positives / sizes).repeat(2)
