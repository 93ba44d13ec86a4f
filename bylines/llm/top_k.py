"""Exact top-k inner product search using the no-random-access (NRA) algorithm.

Based on Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware" (PODS 2001). Each
dimension has a list of the candidates, sorted by the magnitude of that component. Scanning all
lists to a given depth bounds every unread component, which gives every score a lower and an upper
bound. A query is finished when no candidate outside its top k has an upper bound that reaches the
k-th lower bound. Exact scores are then computed only for the top k.

Candidates are partitioned into shards, each with its own sorted lists, and queries into blocks. A
task searches one shard for one block, and a window function merges the per-shard results.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bylines.llm.ragged import from_lists, parent_indices, concat_ranges
from bylines.operators.joins import spread
from bylines.sources.scratch import materialize

_HITS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query", "query_id", "vec_id", "score")]
)
_MAX_BOUNDS_IN_MEMORY = 2**19


def quantize(vectors: DataFrame, scale: int, column: str = "embedding") -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of ``floor(scale * x)`` for each component ``x``.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    components = F.col(column).cast("array<double>")
    is_finite = F.forall(
        components, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    vector = F.transform(components, lambda x: F.floor(x * scale))
    return vectors.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    shard_size: int = 8_192,
    block_size: int = 8_192,
) -> DataFrame:
    """Return the top ``k`` candidates per ``query_id``: 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; extra columns are ignored. Candidates
    with the query's own id are excluded, and ties go to the smaller id. Rows with a null id,
    vector or component are dropped. Shorter vectors are zero-padded. Queries are deduplicated,
    but a duplicate candidate can occupy several ranks. Scores are clamped to the range of a long.
    If either input is empty, the result is empty.
    """

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        typed = df.select(
            F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
        )
        return typed.dropna().filter(F.forall("vector", lambda x: x.isNotNull()))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return (
            _search_shard(block, shard, k)
            if len(block) and len(shard)
            else _HITS_SCHEMA.empty_table()
        )

    query_key = F.xxhash64("vec_id", "vector")
    queries = materialize(
        select_valid_vectors(queries).distinct().withColumn("query", query_key)
    )
    candidates = materialize(
        select_valid_vectors(candidates).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    n_blocks = max(math.ceil(queries.count() / block_size), 1)
    n_shards = max(math.ceil(candidates.count() / shard_size), 1)
    blocks = queries.withColumn("block", _hash_bucket("query", n_blocks)).withColumn(
        "shard", _explode_buckets(n_shards)
    )
    shards = candidates.withColumn("shard", _hash_bucket("row", n_shards)).withColumn(
        "block", _explode_buckets(n_blocks)
    )
    group_keys = ("block", "shard")
    blocks, shards = (
        spread(df, *group_keys).groupBy(*group_keys) for df in (blocks, shards)
    )
    rank_window = Window.partitionBy("query_id", "query").orderBy(
        F.desc("score"), "vec_id"
    )
    return (
        blocks.cogroup(shards)
        .applyInArrow(search, "query long, query_id long, vec_id long, score long")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def threshold_search(
    queries: np.ndarray,
    vectors: np.ndarray,
    sorted_lists: np.ndarray,
    is_excluded: np.ndarray,
    k: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Scan the sorted lists in chunks, yielding the depth and newly final (query, vector) pairs.

    Column ``d`` of ``sorted_lists`` orders ``vectors`` by descending magnitude of component ``d``.
    Ties go to the lower vector index. ``is_excluded[q, v]`` excludes vector ``v`` for query ``q``.
    """
    n_vectors = len(vectors)
    dimensions = np.arange(vectors.shape[1])
    seen_values = np.zeros_like(vectors)
    is_unread = np.ones_like(vectors)
    pending = np.arange(len(queries))
    candidates = np.arange(n_vectors)
    depth = 0
    while len(pending):
        # Chunks grow while early termination is possible, then shrink as the bounds tighten.
        chunk = sorted_lists[
            depth : depth
            + max(min(3 * depth, (n_vectors - depth) // 2), n_vectors // 16, 1)
        ]
        seen_values[chunk, dimensions], is_unread[chunk, dimensions] = (
            vectors[chunk, dimensions],
            0,
        )
        depth += len(chunk)
        unread_bounds = (
            np.abs(vectors[sorted_lists[depth], dimensions]) if depth < n_vectors else 0
        )

        # Scale the scores so that the vector index can be subtracted as a unique tiebreaker.
        scaled_queries = queries[pending] * n_vectors
        excluded = is_excluded[pending][:, candidates]
        partial_scores = scaled_queries @ seen_values[candidates].T - candidates.astype(
            vectors.dtype
        )
        max_error = (np.abs(scaled_queries) * unread_bounds) @ is_unread[candidates].T
        lower = partial_scores - max_error
        upper = partial_scores + max_error
        lower[excluded] = lower.min()
        kth_index = max(len(candidates) - k, 0)
        is_candidate = (
            upper >= np.partition(lower, kth_index, axis=1)[:, [kth_index]]
        ) & ~excluded

        is_finished = is_candidate.sum(axis=1) <= k
        query_indices, hit_indices = np.nonzero(is_candidate[is_finished])
        yield depth, pending[is_finished][query_indices], candidates[hit_indices]
        pending = pending[~is_finished]
        candidates = candidates[is_candidate[~is_finished].any(axis=0)]


def _hash_bucket(key: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")


def _explode_buckets(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    queries, vectors = _to_matrices(block, shard)
    query_keys = block["query"].to_numpy()
    query_ids = block["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    sorted_lists = np.argsort(-np.abs(vectors), axis=0)
    hits = []
    batch_size = max(_MAX_BOUNDS_IN_MEMORY // len(vec_ids), 1)
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        is_self_match = query_ids[start : start + batch_size, None] == vec_ids
        for _, query_indices, hit_indices in threshold_search(
            batch, vectors, sorted_lists, is_self_match, k
        ):
            scores = (batch[query_indices] * vectors[hit_indices]).sum(axis=1)
            scores = np.clip(scores, -(2**63), 2**63 - 1).astype(np.int64)
            columns = [
                query_keys[start + query_indices],
                query_ids[start + query_indices],
                vec_ids[hit_indices],
                scores,
            ]
            hits.append(pa.record_batch(columns, schema=_HITS_SCHEMA))
    return pa.Table.from_batches(hits).combine_chunks()


def _to_matrices(block: pa.Table, shard: pa.Table) -> list[np.ndarray]:
    """Convert the query and candidate vectors to zero-padded matrices.

    Uses doubles if they can represent every score bound exactly, and Python integers otherwise.
    """
    ragged_arrays = [from_lists(table["vector"]) for table in (block, shard)]
    n_dims = max(np.diff(offsets).max() for _, offsets in ragged_arrays)
    max_magnitudes = [
        max(np.abs(values.astype(float)).max(initial=0), 1)
        for values, _ in ragged_arrays
    ]
    fits_double = math.prod(max_magnitudes) * n_dims * len(shard) < 2**52
    matrices = []
    for values, offsets in ragged_arrays:
        matrix = np.zeros((len(offsets) - 1, n_dims), np.int64)
        matrix[parent_indices(offsets), concat_ranges(0, np.diff(offsets))] = values
        matrices.append(matrix.astype(float if fits_double else object))
    return matrices
