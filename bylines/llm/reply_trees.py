"""Find the highest-scoring root-to-leaf paths in message reply trees.

Uses pointer jumping: each round self-joins the messages, doubling the distance to each message's
known ancestor and summing the scores in between. A tree of depth ``d`` takes ``log2(d)`` rounds,
and a message drops out once it reaches its root. After the leaves are ranked, the same jumps are
replayed, longest first, to reconstruct only the selected paths.

Only ids and scores are joined. No tree is collected into one task, and no row stores a full path.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bylines.operators.joins import broadcast_if_small, lookup
from bylines.operators.ranking import top_per_key
from bylines.sources.scratch import materialize_parquet

PATH_COLUMNS = ("tree_id", "rank", "leaf_id", "score")

# Round mean scores to this precision so that floating-point summation order cannot break ties.
_DECIMALS = 9
_SUM_COLUMNS = ("length", "rated", "total")


def message_key(id_col: str = "message_id") -> Column:
    """Build a join key that is unique across trees. Unlike its fields, the struct is null-safe."""
    return F.struct("tree_id", F.col(id_col).alias("message_id")).alias("node")


def select_best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return one row per message on each of the top ``branches`` paths of each tree.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id`` (the message replied to) and
    ``score``. The result has ``PATH_COLUMNS``, ``message_id`` and ``position`` (0 at the root).
    A path's score is the mean of its finite scores, or null if there are none. ``rank`` orders by
    descending score, nulls last; ties go to the longer path, then to the smaller leaf id.

    A message whose parent is null or missing from its tree is a root; a tree may have several.
    Messages in or below a cycle have no root and are excluded. Rows are deduplicated by tree and
    message id, keeping the smallest parent id and highest score. Null tree and message ids are
    treated as regular ids. Extra columns are ignored, and empty input gives an empty result.
    """
    rounds = _run_pointer_jumping(_initial_segments(messages))
    tables = [table for table, _ in rounds]
    rooted = reduce(DataFrame.union, tables).filter("above IS NULL")
    leaves = rooted.join(_parent_nodes(tables[0]), "node", "anti").select(
        "node",
        "node.tree_id",
        F.col("node.message_id").alias("leaf_id"),
        F.round(F.try_divide("total", "rated"), _DECIMALS).alias("score"),
        (F.col("length") - 1).alias("position"),
    )
    order = [F.desc("score"), F.desc("position"), F.asc_nulls_last("leaf_id")]
    path_nodes = top_per_key(leaves, ["tree_id"], order, branches, "rank")

    # Each distance from the leaf has a unique binary representation, so it is reached exactly once.
    for exponent, (table, active_count) in reversed(list(enumerate(rounds[:-1]))):
        jumps = table.filter("above IS NOT NULL").select("node", "above")
        stack_expr = f"stack(2, node, position, above, position - {2**exponent}) AS (node, position)"
        with_ancestors = lookup(
            path_nodes, broadcast_if_small(jumps, active_count), ["node"]
        )
        path_nodes = with_ancestors.selectExpr(*PATH_COLUMNS, stack_expr).filter(
            "position >= 0"
        )
    return path_nodes.select(*PATH_COLUMNS, "position", "node.message_id")


def _initial_segments(messages: DataFrame) -> DataFrame:
    """Build a path segment of ``length`` 1 per message, with ``above`` pointing to its parent."""
    score = F.col("score").cast("double")
    id_type = messages.schema["message_id"].dataType
    return (
        messages.groupBy("tree_id", "message_id")
        .agg(
            F.min(F.col("parent_id").cast(id_type)).alias("parent_id"),
            F.max(F.when(F.abs(score) < float("inf"), score)).alias("score"),
        )
        .select(
            message_key(),
            F.when(F.isnotnull("parent_id"), message_key("parent_id")).alias("above"),
            F.lit(1).cast("long").alias("length"),
            F.isnotnull("score").cast("long").alias("rated"),
            F.coalesce("score", F.lit(0.0)).alias("total"),
        )
    )


def _run_pointer_jumping(segments: DataFrame) -> list[tuple[DataFrame, int]]:
    """Repeatedly double the segments, returning each round's table and count not yet at a root."""
    rounds: list[tuple[DataFrame, int]] = []
    while True:
        current = materialize_parquet(segments)
        active = current.filter("above IS NOT NULL")
        active_count = active.count()
        # Every unfinished tree resolves a segment each round, so no progress means only cycles remain.
        converged = active_count == 0 or bool(rounds) and active_count == rounds[-1][1]
        rounds.append((current, active_count))
        if converged:
            return rounds
        ancestors = current.select("node", F.struct("above", *_SUM_COLUMNS)).toDF(
            "above", "next"
        )
        sums = (f"{name} + coalesce(next.{name}, 0) AS {name}" for name in _SUM_COLUMNS)
        doubled = lookup(active, ancestors, ["above"]).selectExpr(
            "node", "next.above", *sums
        )
        segments = doubled.union(
            current.filter("above IS NULL").join(_parent_nodes(current), "node", "semi")
        )


def _parent_nodes(segments: DataFrame) -> DataFrame:
    """Return the distinct parent nodes of the segments."""
    return segments.filter("above IS NOT NULL").selectExpr("above AS node").distinct()
