"""PageRank with a fixed number of iterations.

Each iteration is ``x' = d P x + c``, where the teleport term ``c`` uniformly redistributes the mass
not propagated along edges. Iterating directly requires a global sum, and thus a materialization, at
every step. Unrolled, ``x`` is a weighted sum of the power series terms ``(d P)^k 1``. These terms
need no global sum, vanish along dead-end paths, and their totals alone determine the weights.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bylines.functions.arrays import constant_array
from bylines.sources.scratch import materialize

_ITERATIONS_PER_CHECKPOINT = 4


def page_rank(
    graph: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the ``score`` of each ``node``, starting from uniform scores. Scores sum to 1.

    ``graph`` has one row per ``node`` with an array of its distinct ``targets``, and is read many
    times. A dangling node (one with no targets) distributes its score to all nodes.
    """
    adjacency = graph.filter(F.size("targets") > 0)
    term = graph.select("node", F.lit(1.0).alias("mass"), F.lit(0).alias("step"))
    checkpoints = [term]
    for start in range(1, iterations + 1, _ITERATIONS_PER_CHECKPOINT):
        steps = range(start, min(start + _ITERATIONS_PER_CHECKPOINT, iterations + 1))
        terms = [
            term := _propagate_mass(term, adjacency, damping, step) for step in steps
        ]
        checkpoints.append(materialize(reduce(DataFrame.union, terms)))
        term = checkpoints[-1].filter(F.col("step") == steps[-1])
        if term.isEmpty():
            break

    all_terms = reduce(DataFrame.union, checkpoints)
    totals = dict(all_terms.groupBy("step").sum("mass").collect())
    weight = F.get(
        constant_array(_iteration_weights(totals, iterations), "double"), "step"
    )
    return all_terms.groupBy("node").agg(F.sum(F.col("mass") * weight).alias("score"))


def _propagate_mass(
    term: DataFrame, adjacency: DataFrame, damping: float, step: int
) -> DataFrame:
    return (
        adjacency.join(term, "node")
        .selectExpr(
            "explode(targets) AS node", f"mass * {damping}D / size(targets) AS share"
        )
        .groupBy("node")
        .agg(F.expr("sum(share) AS mass"), F.expr(f"{step} AS step"))
    )


def _iteration_weights(totals: dict[int, float], iterations: int) -> list[float]:
    """Return the weight of each term ``k``: the teleport constant from ``k`` iterations ago."""
    weights: list[float] = []
    for _ in range(iterations + 1):
        propagated = sum(
            weight * totals.get(step, 0.0) for step, weight in enumerate(weights, 1)
        )
        weights.insert(0, (1 - propagated) / totals.get(0, 1.0))
    return weights
