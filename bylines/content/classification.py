"""Language and research area classifiers trained on labelled texts.

Both are naive Bayes models on hashed tokens. Training is one aggregation over the labelled texts,
and prediction needs no shuffle. The weights are broadcast in fixed-size blocks of labels, so there
is no limit on the number of labels.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bylines.functions.identifiers import UNKNOWN
from bylines.functions.text import has_letter, letter_trigrams, strip_markup, words
from bylines.sources.scratch import materialize

_WEIGHTS_PER_BLOCK = 2**23


@dataclass(frozen=True)
class TextClassifier:
    """Naive Bayes text classifier that uses ``tokens`` as its tokenizer.

    The model is multinomial by default. Setting ``by_complement`` selects complement naive Bayes,
    which scores a label by how poorly all other labels fit the text (Rennie et al., ICML 2003).
    Tokens are hashed into ``buckets``, so colliding tokens are indistinguishable. More buckets
    mean fewer labels per block, and therefore more passes over the texts.
    """

    tokens: Callable[[Column], Column]
    by_complement: bool = False
    buckets: int = 2**16

    def predict(self, labelled: DataFrame, texts: DataFrame) -> DataFrame:
        """Train on ``labelled`` and add a ``label`` to ``texts`` based on ``language_input``.

        The label is ``UNKNOWN`` if the text has no letters or there is no usable training data.
        """
        counts = materialize(
            labelled.filter(F.isnotnull("label") & has_letter("language_input"))
            .select("label", F.explode_outer(self._buckets()).alias("bucket"))
            .groupBy("label", "bucket")
            .count()
        )
        totals, num_labels = self._bucket_totals(counts)
        num_blocks = min(
            math.ceil(num_labels * self.buckets / _WEIGHTS_PER_BLOCK), num_labels
        )
        row_number = F.row_number().over(Window.orderBy("label")).alias("number")
        label_index = counts.filter(F.col("bucket") == self.buckets).select(
            "label", row_number
        )
        initial_best = F.struct(
            F.lit(math.inf).alias("cost"), F.lit(UNKNOWN).alias("label")
        )
        scored = texts.withColumns({"buckets": self._buckets(), "best": initial_best})
        for block in range(num_blocks):
            block_counts = counts.join(
                label_index.filter(F.col("number") % num_blocks == block),
                "label",
                "left_semi",
            )
            # Materialize the best label so far, so these tasks do not load earlier blocks.
            scored = materialize(scored) if block else scored
            scored = scored.withColumn(
                "best", F.least("best", self._cheapest(block_counts, totals))
            )
        label = F.when(has_letter("language_input"), F.col("best.label")).otherwise(
            UNKNOWN
        )
        return scored.select(*texts.columns, label.alias("label"))

    def _buckets(self) -> Column:
        """Return a text's distinct hash buckets, plus a bias bucket whose weight is the prior."""
        tokens = self.tokens(strip_markup("language_input"))
        buckets = F.transform(
            tokens, lambda token: F.pmod(F.hash(token), F.lit(self.buckets))
        )
        return F.concat(
            F.array_distinct(F.coalesce(buckets, F.array())), F.lit([self.buckets])
        )

    def _bucket_totals(self, counts: DataFrame) -> tuple[np.ndarray, int]:
        """Return each bucket's total count across labels, and the number of labels."""
        table = counts.groupBy("bucket").agg(F.sum("count"), F.count("*")).toArrow()
        buckets, sums, label_counts = (column.to_numpy() for column in table.columns)
        return np.bincount(buckets, sums, self.buckets + 1), int(
            label_counts.max(initial=0)
        )

    def _cheapest(self, counts: DataFrame, totals: np.ndarray) -> Column:
        """Return the lowest ``cost`` for a text's ``buckets`` and its ``label`` from ``counts``."""
        table = counts.toArrow().sort_by("label")
        labels = table["label"].combine_chunks().dictionary_encode()
        count_matrix = np.zeros((len(labels.dictionary), self.buckets + 1))
        count_matrix[labels.indices, table["bucket"]] = table["count"]
        smoothed = (totals - count_matrix if self.by_complement else count_matrix)[
            :, :-1
        ] + 1
        log_probs = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
        log_priors = np.log(count_matrix[:, -1] + 1)
        costs = (
            np.c_[log_probs, 0 * log_priors]
            if self.by_complement
            else -np.c_[log_probs, log_priors]
        )
        model = counts.sparkSession.sparkContext.broadcast((labels.dictionary, costs))

        @F.arrow_udf("cost double, label string")
        def predict_batch(batch: pa.Array) -> pa.Array:
            label_names, weights = model.value
            buckets = batch.flatten().to_numpy()
            offsets = batch.offsets.to_numpy()
            starts = offsets[:-1] - offsets[0]
            total_costs = np.array(
                [np.add.reduceat(row.take(buckets), starts) for row in weights]
            )
            best = [
                total_costs.min(axis=0),
                label_names.take(total_costs.argmin(axis=0)),
            ]
            return pa.StructArray.from_arrays(best, ["cost", "label"])

        return predict_batch("buckets")


TRIGRAM_CLASSIFIER = TextClassifier(letter_trigrams)

# With few exemplars per area, complement naive Bayes gives more stable word count estimates.
WORD_CLASSIFIER = TextClassifier(lambda text: words(text, 3), by_complement=True)


def languages(
    articles: DataFrame, external_articles: DataFrame, exemplars: DataFrame
) -> DataFrame:
    """Predict each article's ``language``.

    The model is trained on the declared languages of exemplars and external articles. An article's
    own ``declared_language`` is often wrong, so it is passed through but not used for prediction.
    """
    columns = ("language_input", "declared_language AS label")
    labelled = external_articles.selectExpr(*columns).union(
        exemplars.selectExpr(*columns)
    )
    predictions = TRIGRAM_CLASSIFIER.predict(labelled, articles)
    return predictions.selectExpr(
        "article_doi", "label AS language", "declared_language"
    )


def predict_areas_from_text(articles: DataFrame, exemplars: DataFrame) -> DataFrame:
    """Predict each article's ``area_code`` with a word-level model trained on the exemplars."""
    labelled = exemplars.selectExpr("language_input", "area_code AS label").distinct()
    predictions = WORD_CLASSIFIER.predict(labelled, articles)
    return predictions.selectExpr("article_doi", "label AS area_code")
