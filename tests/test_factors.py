"""Test pairwise column correlations against NumPy."""

import re

import numpy as np
import pyarrow as pa
import pytest

from bylines.learning.factors import compute_correlations
from tests.support.plans import plan


def test_correlates_all_pairs_without_exploding_articles_per_pair(spark):
    values = np.random.default_rng(2).integers(9, size=(40, 21))
    years = np.arange(40) % 3
    columns = [f"x{i}" for i in range(21)]
    articles_df = spark.createDataFrame(
        pa.table([years, *values.T], names=["year", *columns])
    )
    dated_df = articles_df.selectExpr(
        "*", "uuid() AS article_sid", "make_date(2000 + year, 1, 1) AS publication_date"
    )
    result_df = compute_correlations(dated_df.checkpoint(), columns[:17], columns[17:])
    assert not re.search(r"Generate explode\(slice", plan(result_df))

    ranks = (values[:, None] > values).sum(axis=1) + (values[:, None] == values).sum(
        axis=1
    ) / 2
    demeaned = values - np.array([values[years == year].mean(axis=0) for year in years])
    expected = [np.corrcoef(data.T) for data in (values, ranks, demeaned)]
    rows = result_df.collect()
    assert len({row[:2] for row in rows}) == len(rows) == 68
    for feature, target, count, *coefficients in rows:
        pair = columns.index(feature), columns.index(target)
        assert count == 40 and coefficients == pytest.approx(
            [matrix[pair] for matrix in expected]
        )
