"""Predicts an article's citations, and whether its authors will publish together again."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bylines.functions.identifiers import is_member
from bylines.learning.cross_fitting import predict_out_of_fold
from bylines.metrics.experience import contributions
from bylines.metrics.spans import collaboration_spans
from bylines.operators.running import with_day_counts
from bylines.staging.authors import COLLABORATION_TYPE_FLAGS
from bylines.star.facts import FIRST_YEAR

# To avoid target leakage, all features are known at publication and none depend on citations.
FEATURES = (
    "ln(author_count)",
    "ln(institution_count)",
    "member_count",
    *COLLABORATION_TYPE_FLAGS,
    "decades",
    "decades * decades",
    "decades * decades * decades",
    "log1p(collaboration_duration)",
    "collaboration_duration > 0",
    "log1p(greatest_experience)",
    "log1p(second_experience)",
    "mean_log_experience",
    "log1p(experienced_authors)",
)

log = logging.getLogger(__name__)


def build_article_features(authorships: DataFrame) -> DataFrame:
    """Return the ``features`` vector and its inputs for each article since ``FIRST_YEAR``."""
    institutions = F.collect_set("institution_sid")
    articles = authorships.groupBy(
        "article_sid", "publication_date", "cited_count", *COLLABORATION_TYPE_FLAGS
    ).agg(
        F.size(institutions).alias("institution_count"),
        F.size(F.filter(institutions, is_member)).alias("member_count"),
    )
    prior_count = F.col("earlier")
    author_contributions = contributions(authorships)
    experience = (
        with_day_counts(
            author_contributions, ["author_sid"], "publication_date", F.col("is_hot")
        )
        .groupBy("article_sid")
        .agg(
            F.count("*").alias("author_count"),
            F.max(prior_count).alias("greatest_experience"),
            F.get(F.sort_array(F.collect_list(prior_count), False), 1).alias(
                "second_experience"
            ),
            F.avg(F.log1p(prior_count)).alias("mean_log_experience"),
            F.count_if(prior_count > 0).alias("experienced_authors"),
        )
    )
    feature_array = F.array(
        *(F.expr(f"CAST({feature} AS DOUBLE)") for feature in FEATURES)
    )
    return (
        articles.filter(F.year("publication_date") >= FIRST_YEAR)
        .join(experience, "article_sid")
        .join(collaboration_spans(authorships), "article_sid", "left")
        .fillna(
            0,
            [
                "second_experience",
                "collaboration_duration",
                "collaboration_continuation",
            ],
        )
        .withColumn(
            "decades", F.expr(f"months_between(publication_date, '{FIRST_YEAR}') / 120")
        )
        .withColumn("features", array_to_vector(feature_array))
    )


def predict_citations(features: DataFrame) -> DataFrame:
    """Return an out-of-fold ridge ``prediction`` of the ``target``, ln(1 + cited count)."""
    examples = features.filter("cited_count >= 0").selectExpr(
        "article_sid", "features", "log1p(cited_count) AS label"
    )
    estimator = LinearRegression(solver="normal", regParam=0.01)
    scored = predict_out_of_fold(
        examples, "article_sid", estimator, F.col("prediction")
    )
    rmse, stddev = scored.selectExpr(
        "sqrt(avg(pow(estimate - label, 2)))", "stddev_pop(label)"
    ).first()
    log.info(
        "Held-out root mean squared error %s; the target's deviation is %s",
        rmse,
        stddev,
    )
    return scored.toDF("article_sid", "target", "prediction")


def predict_continuation(features: DataFrame) -> DataFrame:
    """Return the out-of-fold ``probability`` that two co-authors ``continued`` to collaborate."""
    examples = features.filter("NOT is_sole").selectExpr(
        "article_sid",
        "features",
        "CAST(collaboration_continuation > 0 AS DOUBLE) AS label",
    )
    estimator = LogisticRegression(regParam=0.005, maxIter=12)
    probability = vector_to_array(F.col("probability"))[1]
    scored = predict_out_of_fold(examples, "article_sid", estimator, probability)
    if not scored.isEmpty():
        auc = BinaryClassificationEvaluator(rawPredictionCol="estimate").evaluate(
            scored
        )
        log.info("Held-out area under the ROC curve %.3f", auc)
    return scored.selectExpr(
        "article_sid", "label = 1 AS continued", "estimate AS probability"
    )
