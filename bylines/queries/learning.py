"""Collaboration success factors and out-of-sample predictions, with logged evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession

from bylines.learning import factors, outcomes
from bylines.plans import tables
from bylines.plans.run import Run


def predict_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's actual log citations and the value predicted from team composition.

    Every prediction comes from a model that was trained without that article.
    """
    return outcomes.predict_citations(_build_features(spark, data_dir))


def predict_continuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether any two authors of each co-authored article publish together again.

    Returns the actual outcome and the predicted probability. The prediction uses only data
    available on the publication date.
    """
    return outcomes.predict_continuation(_build_features(spark, data_dir))


def collaboration_success_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each feature in the article fact table with each success metric.

    If a correlation is much weaker within publication years, article age explains most of it.
    """
    return factors.compute_success_factors(
        Run(spark, data_dir).keep(tables.fact_article)
    )


def _build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.build_article_features(
        Run(spark, data_dir).keep(tables.collaboration_flags)
    )
