"""Distributed training and text scoring for the ``maxent`` language model.

Training uses iterative parameter mixing (McDonald, Hall and Mann, NAACL 2010). In each step, every
task starts from the broadcast weights and runs SGD on its own partition, and Spark averages the
updates for each feature row. Every text is used in exactly one step.

All token counts are exact. Only the most frequent tokens are broadcast; rare tokens get their
counts through a join with the vocabulary table.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bylines.llm.batches import Shared, map_texts, split_text_batches
from bylines.llm.frames import select_ids_and_texts
from bylines.llm.hashing import HashIndex
from bylines.llm.maxent import Classes, Softmaxes, run_sgd_epoch, log10_gains, tokenize
from bylines.llm.ragged import (
    coalesce_arrays,
    lengths_to_offsets,
    list_sums,
    to_lists,
    to_structs,
)
from bylines.llm.words import to_utf8
from bylines.operators.joins import lookup
from bylines.sources.scratch import materialize_parquet

_TOKENS_PER_COUNT = 3_000_000

# Each task emits a model-sized update, so it needs enough tokens to amortize that cost.
_TOKENS_PER_TASK = 3_000_000
_ROWS_PER_BLOCK = 64
_BLOCKS = "block long, visits binary, changes binary"


class CommonTokens(NamedTuple):
    """The most frequent tokens. The last entry of ``counts`` is a placeholder for all others."""

    hashes: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` has each training ``token`` and its ``count``."""

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    common: CommonTokens
    classes: Classes
    softmaxes: Softmaxes


def train_language_model(
    docs: DataFrame,
    *,
    width: int = 16,
    hash_bits: int = 15,
    common_tokens: int = 500_000,
    steps: int = 3,
    learning_rate: float = 1.0,
) -> LanguageModel:
    """Train a language model on the ``text`` column of ``docs``.

    ``width`` is the branching factor of the class tree, and each feature table has
    ``2 ** hash_bits`` weight rows. The ``common_tokens`` most frequent tokens each get their own
    output. The rest share one output, split according to their exact counts. Null texts are treated
    as empty, and duplicates are counted every time. With empty input, the model contains only the
    unknown token, with probability 1.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("text").cast("string"))
    vocabulary = materialize_parquet(
        texts.mapInArrow(_count_tokens, "token long, count long")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )
    n_tokens, vocab_size = vocabulary.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    hashes, counts = _get_most_common_tokens(vocabulary, common_tokens)
    classes = Classes.of(
        np.append(counts + 1, n_tokens + vocab_size + 1 - (counts + 1).sum()), width
    )
    common = CommonTokens(hashes, np.append(counts, 0))

    softmaxes = Softmaxes.untrained(width, hash_bits)
    broadcasts = Shared(spark, common), Shared(spark, classes)
    n_tasks = math.ceil(n_tokens / steps / _TOKENS_PER_TASK)
    for step in range(steps if n_tokens else 0):
        step_texts = texts.filter(F.pmod(F.xxhash64("text"), F.lit(steps)) == step)
        softmaxes = _train_step(
            step_texts.coalesce(n_tasks), *broadcasts, softmaxes, learning_rate
        )
    for broadcast in broadcasts:
        broadcast.release()
    return LanguageModel(vocabulary, n_tokens, vocab_size, common, classes, softmaxes)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the log10 probability of its whole ``text``.

    ``base_score`` is the log10 probability under the add-one unigram model, and ``perplexity`` is
    the per-token perplexity. ``n_known`` counts how many of the ``n_tokens`` were seen in training.
    A null or empty text is scored as one end token. Long texts, duplicate rows and null ids need no
    special handling. Extra columns are ignored, and empty input gives an empty result.
    """
    common_bc = Shared(docs.sparkSession, model.common)
    classes_bc = Shared(docs.sparkSession, model.classes)
    softmaxes_bc = Shared(docs.sparkSession, model.softmaxes)

    def score_common_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes, counts = common_bc.value
        index = HashIndex.of(hashes)
        log_counts = np.log10(counts + 1)
        for texts in batches:
            tokens, offsets = tokenize(texts)
            token_ids = index.find(tokens)
            gains = log10_gains(softmaxes_bc.value, classes_bc.value, tokens, token_ids)
            yield to_structs(
                n_tokens=np.diff(offsets),
                log_counts=list_sums(log_counts.take(token_ids), offsets, float),
                gain=list_sums(gains, offsets, float),
                rare=to_lists(
                    tokens[token_ids < 0],
                    lengths_to_offsets(list_sums(token_ids < 0, offsets)),
                ),
            )

    schema = "n_tokens long, log_counts double, gain double, rare array<long>"
    partial_scores = materialize_parquet(
        select_ids_and_texts(docs)
        .select("doc_id", map_texts("text", score_common_tokens, schema).alias("part"))
        .select("doc_id", "part.*", F.monotonically_increasing_id().alias("row"))
    )
    rare_tokens = partial_scores.select("row", F.explode("rare").alias("token"))
    rare_stats = (
        lookup(rare_tokens, model.vocabulary, ["token"], "inner")
        .groupBy("row")
        .agg(
            F.count("*").alias("known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_counts"),
        )
    )
    log_normalizer = math.log10(model.train_tokens + model.distinct_tokens + 1)
    base_score = (
        F.col("log_counts") + F.col("rare_counts") - F.col("n_tokens") * log_normalizer
    )
    return (
        partial_scores.withColumn("rare", F.size("rare"))
        .join(rare_stats, "row", "left")
        .fillna(0, ["known", "rare_counts"])
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_tokens") - F.col("rare") + F.col("known")).alias("n_known"),
            base_score.alias("base_score"),
            (base_score + F.col("gain")).alias("score"),
        )
        .withColumn("perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens")))
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    token_batches = (
        tokenize(batch["text"]).hashes for batch in split_text_batches(batches)
    )
    for tokens in coalesce_arrays(token_batches, _TOKENS_PER_COUNT):
        hashes, counts = np.unique(tokens, return_counts=True)
        yield pa.record_batch({"token": hashes, "count": counts})


def _get_most_common_tokens(
    vocabulary: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``limit`` tokens and counts, descending. Ties are kept or dropped together."""
    # A corpus of n tokens has at most sqrt(2 n) distinct counts, so the histogram is small.
    by_count = vocabulary.groupBy("count").agg(F.count("*").alias("tokens"))
    histogram = by_count.orderBy(F.desc("count")).limit(limit).toArrow()
    top_counts = histogram["count"].to_numpy()[
        histogram["tokens"].to_numpy().cumsum() <= limit
    ]
    is_common = (
        F.col("count") >= int(top_counts[-1]) if len(top_counts) else F.lit(False)
    )
    common = vocabulary.filter(is_common).toArrow()
    common = common.sort_by([("count", "descending"), ("token", "ascending")])
    return common["token"].to_numpy(), common["count"].to_numpy()


def _train_step(
    texts: DataFrame,
    common_bc: Shared[CommonTokens],
    classes_bc: Shared[Classes],
    initial_model: Softmaxes,
    learning_rate: float,
) -> Softmaxes:
    """Train each partition from ``initial_model`` and average the updates, weighted by row visits."""
    model_bc = Shared(texts.sparkSession, initial_model)
    shape = (
        -1,
        math.gcd(len(initial_model.visits), _ROWS_PER_BLOCK),
        initial_model.weights.shape[1],
    )

    def serialize_updates(
        blocks: np.ndarray, visits: np.ndarray, deltas: np.ndarray
    ) -> pa.RecordBatch:
        """Encode one record per block of feature rows. Half precision is enough for the deltas."""
        arrays = {
            "visits": visits.astype(np.int32),
            "changes": deltas.astype(np.float16),
        }
        binary_columns = {
            name: [block.tobytes() for block in array] for name, array in arrays.items()
        }
        return pa.record_batch({"block": blocks, **binary_columns})

    def deserialize_updates(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        visits = to_utf8(batch["visits"])[0].view(np.int32).reshape(shape[:2])
        deltas = to_utf8(batch["changes"])[0].view(np.float16).reshape(shape)
        return batch["block"].to_numpy(), visits, deltas

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (weights, visits), index = model_bc.value, HashIndex.of(common_bc.value.hashes)
        local_model = Softmaxes(weights.copy(), visits.copy())
        for batch in split_text_batches(batches):
            tokens = tokenize(batch["text"]).hashes
            run_sgd_epoch(
                local_model, classes_bc.value, tokens, index.find(tokens), learning_rate
            )
        deltas = (local_model.weights - weights).reshape(shape)
        yield serialize_updates(
            np.arange(len(deltas)),
            (local_model.visits - visits).reshape(shape[:2]),
            deltas,
        )

    def average_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        updates = (
            update for batch in batches for update in zip(*deserialize_updates(batch))
        )
        means = []
        for block, block_updates in itertools.groupby(
            updates, key=lambda update: update[0]
        ):
            task_counts = total_visits = weighted_sum = 0.0
            for _, visits, deltas in block_updates:
                task_counts = task_counts + (visits > 0)
                total_visits = total_visits + visits
                weighted_sum = weighted_sum + deltas * visits[:, None]
            mean_visits = np.ceil(total_visits / np.maximum(task_counts, 1))
            means.append(
                (
                    block,
                    mean_visits,
                    weighted_sum / np.maximum(total_visits, 1)[:, None],
                )
            )
        if means:
            yield serialize_updates(*map(np.array, zip(*means)))

    updates = (
        texts.mapInArrow(train_partition, _BLOCKS)
        .repartition("block")
        .sortWithinPartitions("block")
    )
    averaged_model = Softmaxes(
        initial_model.weights.copy(), initial_model.visits.copy()
    )
    for batch in updates.mapInArrow(average_updates, _BLOCKS).toArrow().to_batches():
        blocks, visits, deltas = deserialize_updates(batch)
        averaged_model.visits.reshape(shape[:2])[blocks] += visits
        averaged_model.weights.reshape(shape)[blocks] += deltas
    model_bc.release()
    return averaged_model
