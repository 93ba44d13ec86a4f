"""Test approximate aggregates against exact values, and predictions against held-out labels."""

import bisect
import logging
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from bylines.learning.cross_fitting import predict_out_of_fold
from bylines.learning.outcomes import build_article_features
from bylines.queries import learning, metrics, reports, staging
from bylines.sources.scratch import materialize
from tests.support.brute_force import area_under_roc
from tests.support.comparison import to_sorted_tuples


@pytest.fixture(params=["awkward", "large"])
def yardstick(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts(spark, yardstick):
    actual = to_sorted_tuples(
        reports.approx_distinct_authors(spark, yardstick.data_dir)
    )
    exact = sorted(
        tuple(row.values()) for row in yardstick.rows("exact_distinct_authors")
    )
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    for approx_row, exact_row in zip(actual, exact):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_collaborativeness_percentiles(spark, yardstick):
    actual = metrics.approx_collaborativeness_percentile(
        spark, yardstick.data_dir
    ).collect()
    exact = {
        row["author_sid"]: row for row in yardstick.rows("author_collaborativeness")
    }
    assert sorted(row.author_sid for row in actual) == sorted(exact)
    for sid, rate, percentile in actual:
        assert rate == exact[sid]["collaboration_rate"]
        assert 0 <= percentile <= 1
        assert abs(percentile - exact[sid]["rate_percentile"]) <= 0.01 + 1 / len(exact)
    rates, percentiles = zip(*sorted({row[1:] for row in actual}))
    assert len(set(rates)) == len(rates)
    assert list(percentiles) == sorted(percentiles)


def test_citation_quantiles(spark, yardstick):
    citations_by_institution = defaultdict(dict)
    for row in yardstick.rows("collaboration_flags"):
        if row["cited_count"] is not None:
            citations_by_institution[row["institution_sid"]][row["article_sid"]] = row[
                "cited_count"
            ]
    actual = reports.approx_citation_quantiles(spark, yardstick.data_dir).collect()
    assert sorted(row.institution_sid for row in actual) == sorted(
        citations_by_institution
    )
    for institution, article_count, *estimates in actual:
        counts = sorted(citations_by_institution[institution].values())
        assert article_count == len(counts)
        for quantile, value in zip((0.5, 0.9, 0.99), estimates):
            min_rank = counts.index(value) + 1
            max_rank = bisect.bisect_right(counts, value)
            tolerance = 0.005 * article_count + 1
            assert (
                min_rank - tolerance <= quantile * article_count <= max_rank + tolerance
            )


@pytest.mark.parametrize(("size", "bound"), [("sample", 1.0), ("large", 0.95)])
def test_citation_predictions_outperform_mean_baseline(
    spark, request, size, bound, caplog
):
    caplog.set_level(logging.INFO, "bylines.learning")
    dataset = request.getfixturevalue(size)
    targets = {
        row["article_sid"]: math.log1p(row["cited_count"])
        for row in dataset.rows("collaboration_flags")
        if row["publication_date"].year >= 2000 and row["cited_count"] is not None
    }
    predictions = learning.predict_citations(spark, dataset.data_dir).toPandas()
    assert len(predictions) == len(targets)
    assert dict(zip(predictions.article_sid, predictions.target)) == pytest.approx(
        targets
    )
    rmse = math.sqrt(np.mean((predictions.prediction - predictions.target) ** 2))
    assert rmse < bound * np.std(predictions.target)
    assert caplog.records[-1].args == pytest.approx((rmse, np.std(predictions.target)))


def test_continuation_predictions_rank_continuing_teams_higher(spark, sample, caplog):
    caplog.set_level(logging.INFO, "bylines.learning")
    continued_sids = {
        row["article_sid"] for row in sample.rows("collaboration_continuation")
    }
    outcomes = {
        (row["article_sid"], row["article_sid"] in continued_sids)
        for row in sample.rows("collaboration_flags")
        if row["publication_date"].year >= 2000 and not row["is_sole"]
    }
    predictions = to_sorted_tuples(
        learning.predict_continuation(spark, sample.data_dir)
    )
    assert [row[:2] for row in predictions] == sorted(outcomes)
    _, labels, probabilities = zip(*predictions)
    assert 0 <= min(probabilities) <= max(probabilities) <= 1
    assert area_under_roc(labels, probabilities) >= 0.75
    [logged_auc] = caplog.records[-1].args
    assert logged_auc == pytest.approx(area_under_roc(labels, probabilities), abs=0.005)


def test_features_do_not_leak_future_data_or_citation_counts(spark, awkward):
    authorships_df = materialize(staging.collaboration_flags(spark, awkward.data_dir))
    before_2016 = "publication_date < '2016'"
    masked_df = authorships_df.where(before_2016).withColumn("cited_count", F.lit(0))
    features_df = build_article_features(authorships_df).where(before_2016)
    assert features_df.count() > 10
    assert dict(features_df.select("article_sid", "features").collect()) == dict(
        build_article_features(masked_df).select("article_sid", "features").collect()
    )


def test_out_of_fold_prediction_is_independent_of_own_label(spark):
    def predict_first_row(label: float) -> float:
        examples_df = spark.range(200).select(
            "id",
            array_to_vector(F.array(F.col("id") / 10)).alias("features"),
            F.when(F.col("id") == 0, label).otherwise(F.sqrt("id")).alias("label"),
        )
        scored_df = predict_out_of_fold(
            examples_df, "id", LinearRegression(), F.col("prediction")
        )
        assert scored_df.count() == 200
        return scored_df.where("id = 0").first().estimate

    assert predict_first_row(0.0) == pytest.approx(predict_first_row(1e6))


def test_model_is_fitted_on_small_input_and_skipped_only_for_constant_labels(
    spark, caplog
):
    def predict(label_expr: str) -> list[float]:
        features = array_to_vector(F.array(F.col("id") / 1)).alias("features")
        examples_df = spark.range(10).select(
            "id", features, F.expr(f"double({label_expr}) AS label")
        )
        scored_df = predict_out_of_fold(
            examples_df, "id", LinearRegression(), F.col("prediction")
        )
        return [
            estimate for _, estimate in to_sorted_tuples(scored_df, "id", "estimate")
        ]

    assert predict("3 * id") == pytest.approx(range(0, 30, 3), abs=1e-6)
    assert "No model" not in caplog.text
    assert predict("7") == [7] * 10
    assert "No model" in caplog.text
