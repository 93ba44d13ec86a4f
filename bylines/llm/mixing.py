"""Weighted source mixing that meets each word budget by solving a subset-sum problem.

Each source is repeated for as many full epochs as fit in its target. To fill the remainder, its
documents are counted by exact length, a bounded knapsack sets a quota for each length, and a seeded
hash (``draw``) selects the documents. Only counts and hashes are shuffled; the texts are joined
only to lookup tables with one row per source and length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bylines.llm.batches import map_texts
from bylines.llm.frames import materialize_for_join, row_key, row_struct
from bylines.llm.words import word_spans
from bylines.operators.joins import lookup
from bylines.sources.scratch import materialize

_GROUP = ["source_key", "size"]

# Words of each budget left to the knapsack solver. Its DP bitset has twice as many bits.
_KNAPSACK_WORDS = 2**17


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each ``row`` of ``docs`` to include in the mix.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``weights`` has ``source`` and ``weight``.
    The budget, ``share`` of the total word count, is allocated to sources by weight. Each
    ``target`` is capped at ``max_epochs`` times its ``source_size``, and the excess is
    redistributed by weight. The result also includes each document's ``size`` in words.

    Null is a valid source, and sources without a positive weight get no copies. A null or blank
    text has size 0 and is included once per full epoch. Duplicate rows and rows without an id
    count as separate documents. The result is deterministic for a given ``seed`` regardless of
    partitioning, and empty input gives an empty result.
    """
    sized_docs = docs.select(
        row_struct(),
        _source_key(),
        map_texts("text", _count_words, "long").alias("size"),
        F.xxhash64(row_key(), F.lit(seed)).alias("draw"),
    )
    draws = materialize(sized_docs.drop("row"))
    length_counts = materialize(
        draws.groupBy(*_GROUP).agg(F.count("*").alias("documents"))
    )
    targets = _compute_source_targets(length_counts, weights, share, max_epochs)
    quotas = materialize_for_join(
        _compute_quotas(lookup(length_counts, targets, ["source_key"]), seed)
    )
    cutoffs = materialize_for_join(_compute_cutoffs(draws, quotas))
    joined_docs = lookup(lookup(sized_docs, quotas, _GROUP), cutoffs, _GROUP)

    def build_plan(df: DataFrame, is_sampled: Column) -> DataFrame:
        copies = F.col("epochs") + is_sampled.cast("long")
        return df.select("row", "size", "source_size", "target", copies.alias("copies"))

    is_sampled = F.coalesce(F.col("draw") <= F.col("cutoff"), F.col("quota") > 0)
    if cutoffs.filter("splits_tie").isEmpty():
        return build_plan(joined_docs, is_sampled)
    # Duplicate rows have the same hash, so break ties at the cutoff by row number.
    is_tied = F.coalesce(F.expr("splits_tie AND draw = cutoff"), F.lit(False))
    tie_rank = F.row_number().over(
        Window.partitionBy(*_GROUP).orderBy(F.col("row").cast("string"))
    )
    tied_plan = build_plan(joined_docs.filter(is_tied), tie_rank <= F.col("wanted"))
    return build_plan(joined_docs.filter(~is_tied), is_sampled).union(tied_plan)


def mix_sources(docs: DataFrame, weights: DataFrame, **options: float) -> DataFrame:
    """Repeat each row of ``docs`` by its copy count from ``plan_mix``, preserving all columns."""
    plan = plan_mix(docs, weights, **options)
    repeats = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return plan.select("row", repeats).select("row.*")


def fit_budget(
    lengths: list[int], counts: list[int], budget: int, seed: int = 0
) -> list[int]:
    """Return a document quota per length so that the total word count is closest to ``budget``.

    All but the last ``_KNAPSACK_WORDS`` of the budget is allocated proportionally, which preserves
    the length distribution. Zero-length documents are never selected.
    """
    rng = np.random.default_rng(seed % 2**64)
    longest_first = sorted(np.flatnonzero(lengths).tolist(), key=lambda i: -lengths[i])
    quotas = [0] * len(lengths)
    remaining_words = sum(length * count for length, count in zip(lengths, counts))
    for i in longest_first:
        sample_rate = max(budget - _KNAPSACK_WORDS, 0) / remaining_words
        remaining_words -= lengths[i] * counts[i]
        min_quota = -((remaining_words - budget) // lengths[i])
        target_quota = max(
            int(sample_rate * counts[i] + rng.random()), min_quota if sample_rate else 0
        )
        quotas[i] = min(target_quota, counts[i], budget // lengths[i])
        budget -= quotas[i] * lengths[i]

    # Reduce to a 0/1 knapsack by binary splitting: bundles of 1, 2, 4, ... can form any count.
    bundles = []
    for i in longest_first:
        available = min(counts[i] - quotas[i], 2 * budget // lengths[i])
        bundle_size = 1
        while available:
            bundles.append((i, min(bundle_size, available)))
            available = available - bundles[-1][1]
            bundle_size = 2 * bundle_size
    rng.shuffle(bundles)
    for bundle_index in _find_closest_subset(
        [lengths[i] * count for i, count in bundles], budget
    ):
        quotas[bundles[bundle_index][0]] += bundles[bundle_index][1]
    return quotas


def _find_closest_subset(sizes: list[int], target: int) -> Iterator[int]:
    """Yield indices of the ``sizes`` that sum closest to ``target``. Ties go to the smaller sum."""
    # Bit n is set if some subset sums to n. Sums above twice the target are dropped, as 0 is closer.
    reachable = 1
    sum_mask = (2 << 2 * target) - 1
    history = []
    for index, size in enumerate(sizes):
        if reachable >> target & 1:
            break
        if (next_reachable := (reachable | reachable << size) & sum_mask) != reachable:
            history.append((index, reachable))
            reachable = next_reachable

    total = (reachable & (2 << target) - 1).bit_length() - 1
    if upper_sums := reachable >> target:
        excess = (upper_sums & -upper_sums).bit_length() - 1
        total = target + excess if excess < target - total else total
    for index, previous_reachable in reversed(history):
        if not previous_reachable >> total & 1:
            total -= sizes[index]
            yield index


def _source_key() -> Column:
    """Build a non-null string join key, so that equi-joins also match the null source."""
    return F.concat_ws("=", F.lit(""), F.col("source").cast("string")).alias(
        "source_key"
    )


def _count_words(pieces: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in pieces:
        yield pa.array(np.diff(word_spans(texts).offsets))


def _compute_source_targets(
    length_counts: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``source_size`` and weighted ``target``, capped at ``max_epochs`` epochs."""
    positive_weights = weights.filter(
        F.nanvl(F.col("weight").cast("double"), F.lit(0.0)) > 0
    )
    # Sum as decimals so that the total does not depend on row order.
    weight = F.sum(F.col("weight").cast("decimal(38, 18)")).alias("weight")
    sources = materialize(
        length_counts.groupBy("source_key")
        .agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
        .join(positive_weights.groupBy(_source_key()).agg(weight), "source_key", "left")
        .fillna(0, ["weight"])
        .withColumn("room", F.col("source_size") * max_epochs)
    )
    target = F.least("room", F.col("weight") * _solve_words_per_weight(sources, share))
    return sources.select("source_key", "source_size", target.alias("target"))


def _solve_words_per_weight(sources: DataFrame, share: float) -> float:
    """Solve for words per unit weight by water-filling, until no more sources reach their cap.

    Each iteration is one aggregation, so the sources are never collected into a single task.
    """
    level = 0.0
    while True:
        is_capped = F.col("room") <= F.col("weight") * level
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("room")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))).cast("double"),
        ).first()
        if (
            not uncapped_weight
            or (next_level := (total_words * share - capped_words) / uncapped_weight)
            <= level
        ):
            return level
        level = next_level


def _compute_quotas(length_counts: DataFrame, seed: int) -> DataFrame:
    """Add each source's full ``epochs`` and the ``quota`` of extra documents for each length.

    Groups stay small: each has one row per length, and ``n`` words allow at most ``sqrt(2 n)``
    distinct lengths.
    """

    def compute_source_quotas(source: pa.Table) -> pa.Table:
        source_size = source["source_size"][0].as_py()
        target = source["target"][0].as_py()
        epochs, remainder = divmod(round(target), max(source_size, 1))
        quotas = fit_budget(
            source["size"].to_pylist(), source["documents"].to_pylist(), remainder, seed
        )
        source = source.append_column("epochs", pa.repeat(epochs, len(source)))
        return source.append_column("quota", pa.array(quotas))

    schema = (
        length_counts.schema.toNullable().add("epochs", "long").add("quota", "long")
    )
    return length_counts.groupBy("source_key").applyInArrow(
        compute_source_quotas, schema
    )


def _compute_cutoffs(draws: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find the ``draw`` value at which each partially sampled group reaches its quota.

    A group of ``n`` documents is first narrowed to one of ``sqrt(n)`` hash-range buckets, so that
    no task has to sort a large group.
    """

    def find_quota_boundary(df: DataFrame, order_col: str) -> DataFrame:
        counts = df.groupBy(*_GROUP, "wanted", order_col).agg(
            F.count("*").alias("rows")
        )
        preceding_rows = F.sum("rows").over(
            Window.partitionBy(*_GROUP).orderBy(order_col)
        ) - F.col("rows")
        remaining_quotas = counts.withColumn("wanted", F.col("wanted") - preceding_rows)
        return remaining_quotas.filter("wanted BETWEEN 1 AND rows")

    bucketed_draws = lookup(
        draws, quotas.filter("quota > 0 AND quota < documents"), _GROUP, "inner"
    ).select(
        *_GROUP,
        "draw",
        F.col("quota").alias("wanted"),
        F.floor(F.col("draw") / 2.0**64 * F.sqrt("documents")).alias("range"),
    )
    cutoff_buckets = materialize_for_join(
        find_quota_boundary(bucketed_draws, "range").drop("rows")
    )
    candidates = lookup(
        bucketed_draws.drop("wanted"), cutoff_buckets, [*_GROUP, "range"], "inner"
    )
    return find_quota_boundary(candidates, "draw").select(
        *_GROUP,
        F.col("draw").alias("cutoff"),
        "wanted",
        (F.col("wanted") < F.col("rows")).alias("splits_tie"),
    )
