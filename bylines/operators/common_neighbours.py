"""Exact top-k link prediction by the number of common neighbours.

Counting common neighbours requires enumerating two-hop walks, and a node of degree ``d`` lies on
``d * d`` of them. Walks through the highest-degree nodes (*hubs*) are therefore skipped. Instead,
each node stores a bitmask of its adjacent hubs, and the number of hubs two nodes share is the bit
count of the AND of their masks.

Candidates that share only hubs with a node are handled separately. They rank identically for all
nodes with the same mask, so one ranking is built per mask. Each node reads only enough entries to
fill its top k after excluding itself and its neighbours. Later entries cannot reach the top k.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bylines.functions.arrays import constant_array
from bylines.operators.joins import broadcast_if_small, fan_out_join, lookup, tiled_join
from bylines.operators.pairs import symmetrize_pairs
from bylines.operators.ranking import top_per_key
from bylines.operators.running import with_prefix_sums
from bylines.sources.scratch import materialize

_MASK_BITS = 62
_PAGE_SIZE = 256


def top_common_neighbours(
    edges: DataFrame, nodes: DataFrame, k: int, hub_degree: int = 1_000
) -> DataFrame:
    """Find the ``k`` non-adjacent nodes with the most common neighbours for each query node.

    Args:
        edges: One row per undirected edge, as two distinct non-negative integers.
        nodes: One row per ``node``, with its ``weight`` as a common neighbour, an ``is_seeker``
            flag marking query nodes, and a ``clique`` ID that only mutually adjacent nodes may
            share. Walks within a clique are dropped before the shuffle.
        k: The number of candidates per query node. Ties go to the smaller candidate ID.
        hub_degree: The degree above which a node can be a hub. Only affects performance.

    Returns:
        ``node``, ``candidate``, ``shared`` (total weight of common neighbours) and 1-based ``rank``.
    """
    directed_edges = symmetrize_pairs(materialize(edges), "node", "via")
    weights = nodes.selectExpr("node AS via", "weight")
    high_degree_nodes = (
        directed_edges.groupBy("via")
        .count()
        .filter(F.col("count") > hub_degree)
        .join(weights, "via")
        .orderBy(F.desc("count"), "via")
        .take(_MASK_BITS + 1)
    )
    hubs = constant_array(
        [row["via"] for row in high_degree_nodes[:_MASK_BITS]], "bigint"
    )
    directed_edges = directed_edges.withColumn(
        "hub", F.array_position(hubs, F.col("via")).cast("int")
    )

    non_hub_edges = lookup(directed_edges.filter("hub = 0"), nodes, ["node"], "inner")
    query_edges = non_hub_edges.filter("is_seeker").select("via", "node", "clique")
    query_edges = lookup(query_edges, weights, ["via"], "inner")
    candidate_edges = non_hub_edges.selectExpr(
        "via", "node AS candidate", "clique AS candidate_clique"
    )
    if len(high_degree_nodes) > _MASK_BITS:
        walks = _walks_via_high_degree_nodes(query_edges, candidate_edges, nodes)
    else:
        walks = fan_out_join(query_edges, candidate_edges, ["via"])
    walks = walks.filter("clique != candidate_clique")
    contributions = walks.selectExpr(
        "node", "candidate", "weight", "false AS is_linked"
    ).union(directed_edges.selectExpr("node", "via", "0", "true"))
    if high_degree_nodes:
        hub_weights = [row["weight"] for row in high_degree_nodes[:_MASK_BITS]]
        scores = _score_with_hubs(
            contributions, directed_edges, nodes.filter("is_seeker"), k, hub_weights
        )
    else:
        scores = _count_walks(contributions)
    return top_per_key(scores, ["node"], [F.desc("shared"), "candidate"], k, "rank")


def _walks_via_high_degree_nodes(
    query_edges: DataFrame, candidate_edges: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Enumerate walks with a tiled join when there are more high-degree nodes than mask bits.

    Such nodes mostly form one large clique. A walk that starts inside its intermediate node's clique
    is only joined to candidates outside it, avoiding a cubic number of walks within the clique.
    """
    via_cliques = nodes.selectExpr("node AS via", "clique AS via_clique")
    first_hops = lookup(query_edges, via_cliques, ["via"]).selectExpr(
        *query_edges.columns, "clique = via_clique AS from_inside"
    )
    allowed_origins = (
        "IF(candidate_clique = via_clique, array(false), array(false, true))"
    )
    second_hops = lookup(candidate_edges, via_cliques, ["via"]).selectExpr(
        *candidate_edges.columns, f"explode({allowed_origins}) AS from_inside"
    )
    return tiled_join(first_hops, second_hops, ["via", "from_inside"])


def _count_walks(contributions: DataFrame) -> DataFrame:
    return (
        contributions.filter("node != candidate")
        .groupBy("node", "candidate")
        .agg(F.sum("weight").alias("shared"), F.bool_or("is_linked").alias("is_linked"))
        .filter("NOT is_linked")
        .drop("is_linked")
    )


def _score_with_hubs(
    contributions: DataFrame,
    directed_edges: DataFrame,
    query_nodes: DataFrame,
    k: int,
    hub_weights: list[int],
) -> DataFrame:
    """Include the top candidates ranked by hubs alone, then add shared hub weight to all scores."""
    masks = materialize(
        directed_edges.groupBy("node")
        .agg(
            F.expr("bit_or(IF(hub > 0, shiftleft(1L, hub), 0)) AS mask"),
            F.expr(f"count(*) + 1 + {k} AS depth"),
        )
        .filter("mask != 0")
    )
    hub_candidates = _top_candidates_by_hubs(
        masks, masks.join(query_nodes, "node", "left_semi"), hub_weights
    )
    scores = _count_walks(
        contributions.union(
            hub_candidates.selectExpr("node", "candidate", "0", "false")
        )
    )
    masks = broadcast_if_small(masks, masks.count())
    for endpoint in ("node", "candidate"):
        scores = lookup(
            scores,
            masks.selectExpr(f"node AS {endpoint}", f"mask AS {endpoint}_mask"),
            [endpoint],
        )
    shared_hub_weight = _hub_weight_sql(
        "coalesce(node_mask & candidate_mask, 0)", hub_weights
    )
    return scores.selectExpr(
        "node", "candidate", f"shared + {shared_hub_weight} AS shared"
    )


def _hub_weight_sql(mask_expr: str, hub_weights: list[int]) -> str:
    """Build SQL that sums the hub weights in a mask, with one ``bit_count`` per distinct weight."""
    masks_by_weight = Counter()
    for bit, weight in enumerate(hub_weights, 1):
        masks_by_weight[weight] |= 1 << bit
    terms = (
        f"{weight}L * bit_count({mask_expr} & {bits}L)"
        for weight, bits in masks_by_weight.items()
    )
    return f"({' + '.join(terms)})"


def _top_candidates_by_hubs(
    masks: DataFrame, query_nodes: DataFrame, hub_weights: list[int]
) -> DataFrame:
    """Return the top ``depth`` candidates for each query node, ranked by shared hub weight."""
    id_range = F.shiftright("candidate", 16).alias("id_range")
    candidates = masks.selectExpr("node AS candidate", "mask AS other")
    candidates_by_mask = with_prefix_sums(
        candidates, ["other"], ["candidate"], id_range
    )

    query_masks = query_nodes.groupBy("mask").agg(F.max("depth").alias("depth"))
    candidate_masks = candidates.select("other").distinct()
    overlaps = (
        tiled_join(
            _explode_mask_bits(query_masks, "mask"),
            _explode_mask_bits(candidate_masks, "other"),
            ["bit"],
        )
        .filter("mask & other & (shiftleft(1L, bit) - 1) = 0")
        .drop("bit")
    )
    scored_candidates = materialize(
        _join_top_entries(overlaps, candidates_by_mask, "other").selectExpr(
            "mask",
            "candidate",
            f"-{_hub_weight_sql('mask & other', hub_weights)} AS handicap",
        )
    )
    order = ["handicap", "candidate"]
    rankings = with_prefix_sums(
        scored_candidates, ["mask"], order, F.struct("handicap", id_range)
    )
    return _join_top_entries(query_nodes, rankings, "mask")


def _explode_mask_bits(df: DataFrame, mask_column: str) -> DataFrame:
    def is_set(bit: Column) -> Column:
        return F.getbit(mask_column, bit) == 1

    bits = F.filter(F.sequence(F.lit(1), F.lit(_MASK_BITS)), is_set)
    return materialize(df.withColumn("bit", F.explode(bits)))


def _join_top_entries(
    queries: DataFrame, rankings: DataFrame, join_key: str
) -> DataFrame:
    """Join each query to the ranked entries with ``preceding < depth``, on key and page number."""
    pages = F.expr(f"explode(sequence(0L, (depth - 1) DIV {_PAGE_SIZE}))")
    paged_rankings = rankings.withColumn("page", F.expr(f"preceding DIV {_PAGE_SIZE}"))
    joined = lookup(
        queries.withColumn("page", pages), paged_rankings, [join_key, "page"], "inner"
    )
    return joined.filter("preceding < depth")
