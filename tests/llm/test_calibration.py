import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from bylines.llm.calibration import Curve, fit_isotonic_regression


@given(st.lists(st.tuples(st.integers(1, 9), st.integers(0, 1)), min_size=1))
def test_isotonic_fit_matches_max_min_formula_and_scores_strictly_increase(rows):
    tenths, labels = np.array(rows).T
    votes = tenths / 10
    levels = np.unique(tenths / 10)

    def positive_rate(low: float, high: float) -> float:
        return labels[(votes >= low) & (votes <= high)].mean()

    expected = [
        max(
            min(positive_rate(low, high) for high in levels[i:])
            for low in levels[: i + 1]
        )
        for i in range(len(levels))
    ]
    assert np.interp(levels, *fit_isotonic_regression(votes, labels)) == pytest.approx(
        expected
    )
    scores = Curve.fit(votes, labels).at(np.linspace(0, 1, 21))
    assert (np.diff(np.r_[0, scores, 1]) > 0).all()


def test_scores_are_zero_without_labels():
    assert not Curve.fit(np.empty(0), np.empty(0, int)).at(np.linspace(0, 1, 5)).any()
