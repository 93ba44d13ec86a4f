"""Approximate nearest neighbour search, across one table or within given groups.

Uses a two-level inverted file (IVF) index: k-means clusters the vectors into regions, and each
region into cells. A vector is routed once, through its nearest regions to its nearest cells. It is
indexed in the closest cell and compared only with the vectors in the probed cells. The number of
probes needed depends on the data, so it is tuned against an exact search on a sample of vectors.

The cells of a region are searched together, so a vector is shuffled once per probed region,
regardless of how many cells it probes there.
"""

import logging
import math
import sys
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bylines.operators.cell_search import build_cell_searcher, nearest_in_cells
from bylines.operators.joins import lookup, spread
from bylines.operators.key_sets import KeySet
from bylines.operators.nearest import k_means, nearest
from bylines.operators.ranking import first_per_key, top_per_key
from bylines.sources.scratch import materialize, materialize_parquet

# Pickle this module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A region with a larger sample is split into shards, each of which trains its share of the cells.
_SAMPLES_PER_TASK = 50_000

# How many cells of a group one task searches. A query is shuffled once for all of them.
_CELLS_PER_BUCKET = 64

log = logging.getLogger(__name__)


class IndexConfig(NamedTuple):
    """Index build settings. The index has no size limit and includes every vector.

    There is one cell per ``vectors_per_cell`` vectors, but at least ``min_cells``, and the region
    count is the square root of the cell count. Centroids are trained on a hash-based sample of
    ``samples_per_centre`` vectors each. The search is tuned on a hash-based sample of
    ``trial_queries`` vectors.
    """

    vectors_per_cell: int = 1_000
    min_cells: int = 16
    samples_per_centre: int = 100
    trial_queries: int = 400


def approximate_neighbours(
    vectors: DataFrame, k: int, recall: float = 0.9, shape: IndexConfig = IndexConfig()
) -> DataFrame:
    """For each ``id``, find ``k`` other ids with a similar ``vector``, as in ``nearest``.

    ``recall`` is the approximate minimum fraction of true nearest neighbours found. Every id gets
    ``k`` neighbours unless the table has too few rows.
    """
    # Ties go to the smaller id, so duplicates after the first k + 1 are never nearest neighbours.
    duplicate_ranks = top_per_key(vectors, ["vector"], ["id"], k + 1, "copy").select(
        "id", "copy"
    )
    vectors = materialize(
        spread(vectors.select("id", "vector").join(duplicate_ranks, "id", "left"))
    )
    candidates = vectors.dropna(subset="copy").selectExpr("id AS label", "vector")
    if (candidate_count := candidates.count()) == 0:
        return nearest(vectors, candidates, k).select("id", "neighbours")

    regions, cells = _train_centroids(candidates, candidate_count, shape)
    query_sample = vectors.orderBy(F.xxhash64("id")).limit(shape.trial_queries)
    probes = _probes_for_recall(query_sample, candidates, regions, cells, k, recall)
    log.info("Searching %d regions and %d cells for each vector", *probes)
    routes = materialize_parquet(_route_to_cells(vectors, regions, cells, *probes))
    index = _assign_nearest_cell(
        routes.dropna(subset="copy").selectExpr("id AS label", "vector", "neighbours")
    )
    results = nearest_in_cells(
        _explode_probe_groups(routes.drop("copy")), index, ["id"], k + 1
    )
    results = materialize_parquet(results)

    # Fall back to exact search for the rare vectors whose cells have too few candidates.
    is_complete = F.size("neighbours") == min(k + 1, candidate_count)
    if (incomplete_ids := KeySet.of(results.filter(~is_complete).select("id"))).count:
        exact = nearest(incomplete_ids.keep(vectors), candidates, k + 1).select(
            "id", "neighbours"
        )
        results = results.filter(is_complete).union(exact)
    without_self = F.filter(
        "neighbours", lambda neighbour: neighbour["label"] != F.col("id")
    )
    return results.withColumn("neighbours", F.slice(without_self, 1, k))


def approximate_neighbours_in_groups(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    recall: float = 0.97,
    shape: IndexConfig = IndexConfig(),
) -> DataFrame:
    """For each query ``id`` and ``group``, find ``k`` approximate neighbours in that group.

    Each group is clustered into its own cells, since a query may be far from all of its vectors.
    ``recall`` is the approximate minimum fraction of true neighbours found. Candidates that share
    any of a query's ``items`` are excluded, and fewer than ``k`` are returned only if the group has
    no other eligible candidates. Extra query columns are passed through and must be non-null. Both
    inputs are read multiple times.
    """
    queries, candidates = (
        df.withColumnRenamed("group", "whole") for df in (queries, candidates)
    )
    key = [column for column in queries.columns if column not in ("vector", "items")]

    def search_exact(df: DataFrame, key_columns: list[str]) -> DataFrame:
        query_df = df.selectExpr("*", "whole AS group", "array(0) AS cells")
        candidate_df = candidates.withColumnRenamed("whole", "group").withColumn(
            "cell", F.lit(0)
        )
        return nearest_in_cells(query_df, candidate_df, key_columns, k)

    max_group_size = (
        candidates.groupBy("whole").count().agg(F.max("count")).first()[0] or 0
    )
    cell_size = max(shape.vectors_per_cell, math.isqrt(max_group_size))
    if max_group_size <= cell_size:
        return search_exact(queries, key).withColumnRenamed("whole", "group")

    hashed = candidates.selectExpr(
        "whole AS group", "xxhash64(label) AS draw", "vector"
    )
    sample = hashed.filter(F.pmod("draw", F.lit(cell_size)) < shape.samples_per_centre)
    sample = sample.union(first_per_key(hashed, ["group"], ["draw"])).distinct()
    cells = _train_cell_centroids(
        materialize(sample), max(1 / shape.samples_per_centre, 1 / cell_size)
    )
    router = _build_router(cells, together="xxhash64(group, bundle)")

    def route(df: DataFrame, probes: int) -> DataFrame:
        return router(df.withColumn("cells", F.array("whole")), probes).drop("cells")

    index = materialize(_assign_nearest_cell(route(candidates, 1)).drop("whole"))
    query_sample = materialize(
        queries.orderBy(F.xxhash64("id", "whole")).limit(shape.trial_queries)
    )
    ground_truth = search_exact(query_sample, [*key, "vector"]).withColumn(
        "label", F.explode("neighbours.label")
    )
    ground_truth = materialize(
        ground_truth.drop("neighbours").join(index.select("label", "cell"), "label")
    )

    # Split the allowed recall loss evenly between the probe limit and the cosine margin.
    step_recall = (1 + recall) / 2
    probes = _probes_needed(
        lambda n: route(ground_truth, n), "cell", step_recall, "label.cell"
    )
    margin = _margin_needed(route(ground_truth, probes), step_recall)
    log.info("Searching up to %d cells of a group for each vector", probes)
    in_margin = F.filter(
        "neighbours", lambda x: F.expr("neighbours[0].cosine") - x["cosine"] <= margin
    )
    probe_groups = _explode_probe_groups(
        route(queries, probes).withColumn("neighbours", in_margin)
    )
    results = materialize_parquet(nearest_in_cells(probe_groups, index, key, k))

    # Fall back to searching the whole group for the rare queries with too few candidates.
    is_complete = F.size("neighbours") == k
    if (incomplete_keys := KeySet.of(results.filter(~is_complete).select(*key))).count:
        results = results.filter(is_complete).union(
            search_exact(incomplete_keys.keep(queries), key)
        )
    return results.withColumnRenamed("whole", "group")


def _build_router(
    cells: DataFrame, together: str
) -> Callable[[DataFrame, int], DataFrame]:
    """Build a function that finds the nearest cell centroids in given groups.

    Each label is a struct of the ``cell`` and the ``group`` it is searched in, set by ``together``.
    """
    label = f"struct(label AS cell, {together} AS group) AS label"
    return build_cell_searcher(cells.selectExpr(label, "vector", "group AS cell"))


def _assign_nearest_cell(routed: DataFrame) -> DataFrame:
    """Assign each row its nearest ``cell`` and that cell's ``group``."""
    assigned = routed.withColumn("neighbours", F.expr("neighbours[0].label"))
    return assigned.select("*", "neighbours.*").drop("neighbours")


def _explode_probe_groups(routed: DataFrame) -> DataFrame:
    """Explode each row into one per probed ``group``, with the ``cells`` to probe in it."""
    exploded = routed.withColumn(
        "group", F.explode_outer(F.array_distinct("neighbours.label.group"))
    )
    group_labels = F.filter(
        "neighbours.label", lambda label: label["group"] == F.col("group")
    )
    return exploded.withColumn("cells", group_labels["cell"]).drop("neighbours")


def _train_centroids(
    vectors: DataFrame, vector_count: int, shape: IndexConfig
) -> tuple[DataFrame, DataFrame]:
    """Train the region centroids, and the cell centroids with their region as ``group``."""
    cell_count = max(vector_count // shape.vectors_per_cell, shape.min_cells)
    samples_per_centroid = shape.samples_per_centre

    def sample(centroid_count: int) -> DataFrame:
        hashed = vectors.select(F.xxhash64("label").alias("draw"), "vector")
        return hashed.filter(
            F.pmod("draw", F.lit(vector_count)) < centroid_count * samples_per_centroid
        )

    centroids = k_means(
        sample(math.isqrt(cell_count)).toArrow(), math.isqrt(cell_count)
    )
    table = pa.table({"label": range(len(centroids)), "vector": centroids})
    regions = vectors.sparkSession.createDataFrame(table)
    assigned = nearest(sample(cell_count), regions, 1)
    assigned = materialize(
        assigned.selectExpr("neighbours[0].label AS group", "draw", "vector")
    )
    cells = _train_cell_centroids(
        assigned, max(1 / samples_per_centroid, cell_count / vector_count)
    )
    return (
        materialize(regions.join(cells.selectExpr("group AS label"), "label", "semi")),
        cells,
    )


def _train_cell_centroids(sample: DataFrame, cells_per_row: float) -> DataFrame:
    """Train centroids on the ``sample`` of each ``group``, each with a globally unique ``label``.

    Nearby centroids of the same group share a bucket (the ``bundle`` column).
    """

    def fit_cells(shard: pa.Table) -> pa.Table:
        centroids = k_means(shard, math.ceil(len(shard) * cells_per_row))
        centroid_table = pa.table({"draw": range(len(centroids)), "vector": centroids})
        bucket_centroids = k_means(
            centroid_table, math.ceil(len(centroids) / _CELLS_PER_BUCKET)
        )
        assignments = (np.array(centroids) @ np.array(bucket_centroids).T).argmax(
            axis=1
        )
        buckets = shard["lot"][0].as_py() * _SAMPLES_PER_TASK + assignments
        return pa.table(
            {
                "group": shard["group"][: len(assignments)],
                "vector": centroids,
                "bundle": buckets,
            }
        )

    schema = f"group {dict(sample.dtypes)['group']}, vector array<double>, bundle long"
    shard_counts = sample.groupBy("group").agg(
        F.ceil(F.count("*") / _SAMPLES_PER_TASK).alias("lots")
    )
    return materialize(
        lookup(sample, shard_counts, ["group"])
        .withColumn("lot", F.pmod(F.xxhash64("draw"), "lots"))
        .groupBy("group", "lot")
        .applyInArrow(fit_cells, schema)
        .withColumn("label", F.monotonically_increasing_id())
    )


def _route_to_cells(
    vectors: DataFrame,
    regions: DataFrame,
    cells: DataFrame,
    region_probes: int,
    cell_probes: int,
) -> DataFrame:
    """Add a ``neighbours`` column with each vector's nearest cells within its nearest regions."""
    nearest_regions = nearest(vectors, regions, region_probes)
    queries = nearest_regions.select(
        *vectors.columns, F.col("neighbours.label").alias("cells")
    )
    return _build_router(cells, together="group")(queries, cell_probes).drop("cells")


def _probes_for_recall(
    query_sample: DataFrame,
    candidates: DataFrame,
    regions: DataFrame,
    cells: DataFrame,
    k: int,
    recall: float,
) -> tuple[int, int]:
    """Estimate how many regions and cells must be probed to reach the target ``recall``.

    The allowed recall loss is split evenly between the two levels.
    """
    ground_truth = nearest(query_sample.select("id", "vector"), candidates, k + 1)
    pairs = ground_truth.selectExpr(
        "id", "vector AS query", "explode(neighbours.label) AS label"
    )
    true_cells = (
        nearest(
            materialize(pairs.filter("label != id").join(candidates, "label")), cells, 1
        )
        .selectExpr(
            "id", "label AS neighbour", "query AS vector", "neighbours[0].label AS cell"
        )
        .join(cells.selectExpr("label AS cell", "group AS region"), "cell")
    )
    true_cells, level_recall = materialize(true_cells), (1 + recall) / 2
    return (
        _probes_needed(
            lambda n: nearest(true_cells, regions, n), "region", level_recall
        ),
        _probes_needed(lambda n: nearest(true_cells, cells, n), "cell", level_recall),
    )


def _probes_needed(
    route: Callable[[int], DataFrame],
    target_col: str,
    recall: float,
    field: str = "label",
    limit: int = 64,
) -> int:
    """Return the probes needed for a ``recall`` fraction of rows to reach their ``target_col``."""
    rank = f"coalesce(nullif(array_position(neighbours.{field}, {target_col}), 0), {limit + 1})"
    probes = (
        route(limit).agg(F.ceil(F.percentile(F.expr(rank), recall))).first()[0] or 1
    )
    return (
        probes
        if probes <= limit
        else _probes_needed(route, target_col, recall, field, 8 * limit)
    )


def _margin_needed(routed: DataFrame, recall: float) -> float:
    """Return the ``recall`` quantile of the cosine gap between a row's nearest cell and ``cell``.

    Rows whose ``cell`` was not probed are ignored.
    """
    cosine = "get(filter(neighbours, centre -> centre.label.cell = cell), 0).cosine"
    return (
        routed.agg(
            F.percentile(F.expr(f"neighbours[0].cosine - {cosine}"), recall)
        ).first()[0]
        or 0
    )
