"""Exact k-nearest-neighbour search by cosine similarity.

Queries have a ``vector``; candidates have a ``vector`` and a ``label``. Vectors must be finite,
non-zero and of equal dimension. Results add ``neighbours``, an array of (``cosine``, ``label``)
structs, most similar first. Cosines are rounded to nine decimals; ties go to the smaller label.
"""

import math
import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bylines.operators.joins import TILE_KEYS, spread, assign_tiles
from bylines.operators.ranking import top_per_key
from bylines.sources.scratch import materialize, materialize_with_count

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DECIMALS = 9
MAX_COSINES_IN_MEMORY = 250_000
_FULL_SORT_THRESHOLD = 64
_KMEANS_ITERATIONS = 6

# Ball centroids are fitted on the driver from a bounded, hash-based sample.
_MAX_BALLS = 2_048
_SAMPLES_PER_BALL = 25

# In radians; well above the angular error introduced by rounding a cosine.
_TOLERANCE = 1e-3


def nearest(
    queries: DataFrame,
    candidates: DataFrame,
    count: int,
    broadcast_limit: int = 100_000,
) -> DataFrame:
    """Add the ``count`` nearest ``candidates`` to each row of ``queries``, which must be distinct.

    Up to ``broadcast_limit`` candidates are broadcast, so the queries are not shuffled. Larger sets
    are clustered into balls around centroids. Searching a query's own ball gives an upper bound on
    the distance to its true neighbours, and balls beyond that bound are pruned. Pruning never loses
    a neighbour or a tie. The result is empty if there are no candidates.
    """
    return build_searcher(candidates, count, broadcast_limit)(queries)


def build_searcher(
    candidates: DataFrame, count: int, broadcast_limit: int = 100_000
) -> Callable[[DataFrame], DataFrame]:
    """Index ``candidates`` once and return a function that runs ``nearest`` on given queries."""
    head = candidates.select("label", "vector").limit(broadcast_limit + 1).toArrow()
    if head.num_rows == 0:
        null_neighbours = F.lit(None).cast(neighbours_type(candidates))
        return lambda queries: queries.limit(0).withColumn(
            "neighbours", null_neighbours
        )
    if head.num_rows > broadcast_limit:
        return _BallIndex(candidates, count).search

    index = candidates.sparkSession.sparkContext.broadcast(_index(head))

    @F.arrow_udf(neighbours_type(candidates))
    def search(vectors: pa.Array) -> pa.Array:
        return _search(vectors, *index.value, count)

    return lambda queries: queries.withColumn("neighbours", search("vector"))


def nearest_in_groups(
    queries: DataFrame,
    candidates: DataFrame,
    key: list[str],
    count: int,
    tile_size: int = 8_000,
) -> DataFrame:
    """Return the ``count`` nearest candidates for each query ``key`` across all of its groups.

    Both inputs have a ``group`` column and are read twice; a query has one row per group to
    search. Each task holds about ``tile_size`` rows per side, regardless of group size.
    """

    def search(query_tile: pa.Table, candidate_tile: pa.Table) -> pa.Table:
        active_queries = (
            query_tile if candidate_tile.num_rows else query_tile.slice(0, 0)
        )
        neighbours = _search(
            active_queries["vector"].combine_chunks(), *_index(candidate_tile), count
        )
        return active_queries.select(key).append_column("neighbours", neighbours)

    return search_tiles(queries, candidates, key, count, tile_size, search)


def search_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    key: list[str],
    count: int,
    tile_size: int,
    search: Callable[[pa.Table, pa.Table], pa.Table],
) -> DataFrame:
    """Run ``search`` on each tile and merge the top ``count`` ``neighbours`` per ``key``."""

    def negate_cosine(neighbour: Column) -> Column:
        return neighbour.withField("cosine", -neighbour["cosine"])

    tile_keys = ["group", *TILE_KEYS]
    # Both sides may come from one table; ``toDF`` gives each its own column ids, as cogroup needs.
    query_tiles, candidate_tiles = (
        spread(side.toDF(*side.columns), *tile_keys).groupBy(*tile_keys)
        for side in assign_tiles(
            queries, candidates, ["group"], tile_size, is_wide=True
        )
    )
    schema = (
        queries.select(*key).schema.toDDL()
        + f", neighbours {neighbours_type(candidates)}"
    )
    tile_results = query_tiles.cogroup(candidate_tiles).applyInArrow(search, schema)

    # Rank tiles by their best match; only the top ``count`` can contribute, so only merge those.
    tile_order = [
        F.expr("get(neighbours, 0).cosine").desc(),
        F.expr("get(neighbours, 0).label"),
    ]
    ranked = F.sort_array(
        F.transform(F.flatten(F.collect_list("neighbours")), negate_cosine)
    )
    return (
        top_per_key(tile_results, key, tile_order, count, "tile_rank")
        .groupBy(*key)
        .agg(F.transform(F.slice(ranked, 1, count), negate_cosine).alias("neighbours"))
    )


def k_means(sample: pa.Table, count: int) -> list[np.ndarray]:
    """Fit up to ``count`` spherical k-means centroids to ``vector``, seeded in ``draw`` order."""
    points = normalize_vectors(sample.sort_by("draw")["vector"].combine_chunks())
    centroids = points[:count]
    blocks = np.array_split(points, len(points) // 1_000 + 1)
    for _ in range(_KMEANS_ITERATIONS):
        # Start from a fraction of the previous centroid so an empty cluster keeps its direction.
        sums = centroids / 1e3
        for block in blocks:
            np.add.at(sums, (block @ centroids.T).argmax(axis=1), block)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return list(centroids)


class _BallIndex:
    """Candidates grouped by nearest centroid. A ball's radius is its largest angle from it."""

    def __init__(self, candidates: DataFrame, count: int):
        # Ties go to the smaller label, so only the first ``count`` copies of a vector are needed.
        eligible = top_per_key(candidates, ["vector"], ["label"], count, "copy")
        eligible, row_count = materialize_with_count(
            spread(eligible.select("label", "vector", "copy"))
        )
        num_balls = min(math.isqrt(row_count), _MAX_BALLS)
        hashed = eligible.filter("copy = 1").select(
            "vector", F.xxhash64("vector").alias("draw")
        )
        centroids = k_means(
            hashed.orderBy("draw").limit(num_balls * _SAMPLES_PER_BALL).toArrow(),
            num_balls,
        )
        centroid_table = pa.table({"label": range(len(centroids)), "vector": centroids})

        spark = candidates.sparkSession
        assigned = nearest(eligible, spark.createDataFrame(centroid_table), 1)
        ball_exprs = (
            "neighbours[0].label AS group",
            "acos(neighbours[0].cosine) AS angle",
        )
        assigned = materialize(assigned.selectExpr("label", "vector", *ball_exprs))
        radii = assigned.groupBy("group").agg(F.max("angle").alias("radius")).toArrow()
        nonempty_balls = centroid_table.take(radii["group"])
        self._candidates = assigned.drop("angle")
        self._count = count
        self._own_ball = build_searcher(spark.createDataFrame(nonempty_balls), 1)
        self._balls = spark.sparkContext.broadcast(
            nonempty_balls.append_column("radius", radii["radius"])
        )

    def search(self, queries: DataFrame) -> DataFrame:
        key = queries.columns
        count = self._count
        balls = self._balls

        @F.arrow_udf("array<long>")
        def find_balls(vectors: pa.Array, max_angles: pa.Array) -> pa.Array:
            return _balls_within(
                normalize_vectors(vectors), max_angles.to_numpy(), balls.value
            )

        assigned = self._own_ball(queries).select(
            *key, F.expr("neighbours[0].label AS group")
        )
        initial_matches = nearest_in_groups(
            materialize(assigned), self._candidates, key, count
        )
        max_angle = F.acos(
            F.coalesce(F.get("neighbours.cosine", count - 1), F.lit(-1.0))
        )
        probes = initial_matches.select(
            *key, F.explode_outer(find_balls("vector", max_angle)).alias("group")
        )
        return nearest_in_groups(materialize(probes), self._candidates, key, count)


def _balls_within(
    queries: np.ndarray, max_angles: np.ndarray, balls: pa.Table
) -> pa.Array:
    """Return the labels of the balls that overlap each query's angular search radius."""
    centroids = normalize_vectors(balls["vector"].combine_chunks())
    radii = balls["radius"].to_numpy()
    labels = balls["label"].to_numpy()
    matches = []
    block_size = MAX_COSINES_IN_MEMORY // len(balls) + 1
    for start in range(0, len(queries), block_size):
        block = slice(start, start + block_size)
        lower_bounds = np.arccos((queries[block] @ centroids.T).clip(-1, 1)) - radii
        matches += (
            labels[mask]
            for mask in lower_bounds <= max_angles[block, None] + _TOLERANCE
        )
    return pa.array(matches, pa.list_(pa.int64()))


def neighbours_type(candidates: DataFrame) -> str:
    return f"array<struct<cosine: double, label: {dict(candidates.dtypes)['label']}>>"


def _index(candidates: pa.Table) -> tuple[pa.Array, np.ndarray]:
    by_label = candidates.sort_by("label")
    return by_label["label"].combine_chunks(), normalize_vectors(
        by_label["vector"].combine_chunks()
    )


def normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """Return the vectors as a matrix with L2-normalized rows."""
    if len(vectors) == 0:
        return np.empty((0, 0))
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    # Rescale first to avoid overflow or underflow when squaring extreme values.
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _search(
    vectors: pa.Array, labels: pa.Array, candidates: np.ndarray, count: int
) -> pa.Array:
    queries = normalize_vectors(vectors)
    count = min(count, len(labels))
    indices = np.empty((len(queries), count), np.int64)
    cosines = np.empty((len(queries), count))
    block_size = MAX_COSINES_IN_MEMORY // (len(labels) + 1) + 1
    for start in range(0, len(queries), block_size):
        block = slice(start, start + block_size)
        scores = (queries[block] @ candidates.T).round(DECIMALS)
        indices[block], cosines[block] = top_k_per_row(scores, count)
    entries = pa.StructArray.from_arrays(
        [cosines.ravel(), labels.take(indices.ravel())], ["cosine", "label"]
    )
    return pa.ListArray.from_arrays(
        np.arange(len(queries) + 1, dtype=np.int32) * count, entries
    )


def top_k_per_row(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's top ``count`` scores; lower indices win ties."""
    if count >= _FULL_SORT_THRESHOLD:
        indices = np.argsort(-scores, axis=1, kind="stable")[:, :count]
        return indices, np.take_along_axis(scores, indices, axis=1)
    rows = np.arange(len(scores))
    indices = []
    values = []
    for _ in range(count):
        indices.append(scores.argmax(axis=1))
        values.append(scores[rows, indices[-1]])
        scores[rows, indices[-1]] = -np.inf
    return np.column_stack(indices), np.column_stack(values)
