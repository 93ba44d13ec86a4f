"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). In each
iteration, every node picks the locally reachable node with the smallest hash as its leader. Nodes
with the same leader are merged, shrinking the graph by a constant factor on average. Here the
search extends beyond direct neighbours to nodes reachable within a partition. High-degree nodes
need no skew handling, because no step collects all the edges of a node.
"""

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bylines.operators.joins import lookup
from bylines.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_BATCHES_IN_MEMORY = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (smallest node ID) and the component's ``size``.

    ``edges`` must have two non-null columns of the same type. Edge direction and duplicates are
    ignored, and a self-loop adds its node to the graph.
    """
    remaining_edges = materialize(edges.toDF("left", "right"))
    leader_mappings = []
    while not leader_mappings or not remaining_edges.isEmpty():
        leader_mappings.append(
            materialize(_choose_leaders(remaining_edges, seed=len(leader_mappings)))
        )
        remaining_edges = materialize(
            _contract_edges(remaining_edges, leader_mappings[-1])
        )

    roots = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        resolved = lookup(leaders, roots.toDF("leader", "root"), ["leader"])
        roots = resolved.select("node", F.coalesce("root", "leader").alias("leader"))
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("node").alias("size")
    )
    return lookup(roots, components, ["leader"], "inner").select(
        "node", "component", "size"
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_priority(column: str) -> Column:
        return F.xxhash64(column, F.lit(seed)).alias(f"{column}_priority")

    return (
        edges.select("left", "right", hash_priority("left"), hash_priority("right"))
        .mapInArrow(_local_leaders, edges.toDF("node", "leader").schema.toNullable())
        .groupBy("node")
        .agg(F.min_by("leader", hash_priority("leader")).alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("left", "right"):
        edges = lookup(
            edges, leaders.toDF(endpoint, f"{endpoint}_leader"), [endpoint], "inner"
        )
    leader_columns = ("left_leader", "right_leader")
    contracted = edges.select(
        F.least(*leader_columns).alias("left"),
        F.greatest(*leader_columns).alias("right"),
    )
    return contracted.filter("left != right").distinct()


def _local_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-hash node reachable within each bounded chunk of edges."""
    while chunk := list(itertools.islice(batches, _MAX_BATCHES_IN_MEMORY)):
        endpoints, endpoint_priorities = (
            pa.concat_arrays([batch[column] for column in columns for batch in chunk])
            for columns in (("left", "right"), ("left_priority", "right_priority"))
        )
        encoded = endpoints.dictionary_encode()
        codes = encoded.indices.to_numpy()
        node_priorities = np.empty(len(encoded.dictionary), np.int64)
        node_priorities[codes] = endpoint_priorities.to_numpy()
        priority_order = np.argsort(node_priorities)
        left, right = np.split(np.argsort(priority_order)[codes], 2)
        nodes = encoded.dictionary.take(priority_order)
        leaders = nodes.take(smallest_reachable(left, right, len(nodes)))
        yield pa.record_batch({"node": nodes, "leader": leaders})


def smallest_reachable(
    left: np.ndarray, right: np.ndarray, node_count: int
) -> np.ndarray:
    """Label each node of a 0-indexed in-memory graph with the smallest node in its component."""
    labels = np.arange(node_count)
    while not np.array_equal(labels[left], labels[right]):
        endpoint_labels = labels[left], labels[right]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while not np.array_equal(labels[labels], labels):
            labels = labels[labels]
    return labels
