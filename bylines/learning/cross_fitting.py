"""Out-of-fold predictions: each row is scored by a model that was not trained on it."""

import logging
from functools import reduce

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bylines.concurrency import run_concurrently
from bylines.sources.scratch import materialize

log = logging.getLogger(__name__)


def predict_out_of_fold(
    examples: DataFrame,
    key: str,
    estimator: Estimator,
    prediction: Column,
    num_folds: int = 4,
) -> DataFrame:
    """Return the ``key``, ``label`` and out-of-fold ``estimate`` for each example.

    Examples must have ``features`` and a numeric ``label``. They are assigned to folds by hashing
    ``key``, and each fold is scored by fitting ``estimator`` on the other folds. ``prediction``
    extracts the estimate from the model's output. If the training folds have only one distinct
    label or are empty, no model can be fitted: the estimate falls back to that label (or 0 if
    empty) and a warning is logged.
    """
    with_folds = materialize(
        examples.withColumn("fold", F.pmod(F.xxhash64(key), F.lit(num_folds)))
    )
    fold_stats = with_folds.groupBy("fold").agg(F.min("label"), F.max("label"))
    label_bounds = {fold: labels for fold, *labels in fold_stats.collect()}

    def score_fold(fold: int) -> DataFrame:
        labels = {
            label
            for train_fold in label_bounds.keys() - {fold}
            for label in label_bounds[train_fold]
        }
        held_out = with_folds.filter(F.col("fold") == fold)
        if len(labels) < 2:
            log.warning(
                "No model for fold %d: the others have the labels %s",
                fold,
                list(labels),
            )
            return held_out.select(
                key, "label", F.lit(max(labels, default=0.0)).alias("estimate")
            )
        model = estimator.copy().fit(with_folds.filter(F.col("fold") != fold))
        return model.transform(held_out).select(
            key, "label", prediction.alias("estimate")
        )

    scored_folds = run_concurrently(examples.sparkSession, score_fold, range(num_folds))
    return materialize(reduce(DataFrame.union, scored_folds))
