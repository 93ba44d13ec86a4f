"""Array column expressions."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal, sending ``values`` to the JVM in one call, not one per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it.

    Spark's common subexpression elimination does not apply inside higher-order function lambdas.
    """
    return F.get(F.transform(F.array(value), body), 0)


def majority_vote(ranked_labels: Column | str) -> Column:
    """Return an array's most frequent ``label`` and its ``votes``. Ties go to the earliest."""

    def count_votes(label: Column, position: Column) -> Column:
        votes = F.size(F.filter(ranked_labels, lambda x: x == label))
        return F.struct(
            votes.alias("votes"), (-position).alias("priority"), label.alias("label")
        )

    return F.array_max(F.transform(ranked_labels, count_votes))


def run_length_encode(array_col: str) -> Column:
    """Return the ``value`` and ``count`` of each run of equal elements in ``array_col``."""

    def mark_run_end(value: Column, position: Column) -> Column:
        return F.when(~value.eqNullSafe(F.get(array_col, position + 1)), position)

    def encode_runs(run_ends: Column) -> Column:
        def encode_run(end: Column, index: Column) -> Column:
            count = end - F.coalesce(F.get(run_ends, index - 1), F.lit(-1))
            return F.struct(F.get(array_col, end).alias("value"), count.alias("count"))

        return F.transform(run_ends, encode_run)

    return let(F.array_compact(F.transform(array_col, mark_run_end)), encode_runs)


def is_valid_vector(vector: Column | str, dimensions: int) -> Column:
    """Check that ``vector`` has exactly ``dimensions`` finite elements that are not all zero."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (
        (F.array_size(vector) == dimensions)
        & is_finite
        & F.exists(vector, lambda x: x != 0)
    )
