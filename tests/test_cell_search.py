"""Test nearest-neighbour search within given index cells against a brute-force baseline."""

import numpy as np
import pyarrow as pa
import pytest

from bylines.operators.cell_search import build_cell_searcher, nearest_in_cells
from bylines.operators.vector_index import IndexConfig, approximate_neighbours
from tests.support.brute_force import normalize_rows
from tests.support.plans import count_shuffled_rows, stored_results

SIZE, COUNT = 60, 4


@pytest.fixture(scope="module")
def points() -> pa.Table:
    """Return points where a third of the vectors are identical and cell 6 is empty."""
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(SIZE, 8))
    vectors[::3] = vectors[0]
    return pa.table(
        {
            "label": range(SIZE),
            "vector": list(vectors),
            "cell": rng.integers(6, size=SIZE),
            "cells": [[6], *(rng.permutation(7)[:2].tolist() for _ in range(SIZE - 1))],
            "items": [rng.permutation(9)[: i % 4].tolist() for i in range(SIZE)],
        }
    )


def brute_force(points: pa.Table) -> dict[int, list[int]]:
    rows = points.to_pylist()
    unit_vectors = normalize_rows(points["vector"].to_pylist())
    neighbours = {}
    for row, cosines in zip(rows, (unit_vectors @ unit_vectors.T).round(9)):
        candidates = (other for other in rows if other["cell"] in row["cells"])
        eligible = [
            x["label"]
            for x in candidates
            if not {*x.get("items", ())} & {*row.get("items", ())}
        ]
        neighbours[row["label"]] = [
            label for _, label in sorted(zip(-cosines[eligible], eligible))[:COUNT]
        ]
    return neighbours


def test_tiled_search_excludes_neighbours_with_shared_items(spark, points):
    df = spark.createDataFrame(points).selectExpr("*", "0 AS group")
    queries = df.drop("cell").withColumnRenamed("label", "id")
    actual = nearest_in_cells(queries, df.drop("cells"), ["id"], COUNT, tile_size=25)
    assert dict(actual.select("id", "neighbours.label").collect()) == brute_force(
        points
    )


@pytest.mark.parametrize("broadcast_limit", [1, SIZE])
def test_broadcast_and_shuffle_searches_match_brute_force(
    spark, points, broadcast_limit
):
    points = points.drop_columns("items")
    df = spark.createDataFrame(points)
    search = build_cell_searcher(df, broadcast_limit)
    actual = search(df.selectExpr("label AS id", "vector", "cells"), COUNT)
    assert dict(actual.select("id", "neighbours.label").collect()) == brute_force(
        points
    )


def test_vectors_are_not_shuffled_once_per_probed_cell(spark):
    """Unclustered random vectors must probe most of the 48 cells, which span six regions."""
    vectors = np.random.default_rng(0).normal(size=(4_800, 32))
    df = spark.createDataFrame(
        pa.table({"id": range(len(vectors)), "vector": list(vectors)})
    )
    with stored_results(spark) as steps:
        actual = approximate_neighbours(df, 5, shape=IndexConfig(vectors_per_cell=100))
    assert actual.filter("size(neighbours) = 5").count() == len(vectors)
    [search_df] = (step for step in steps if step.columns == ["id", "neighbours"])
    search_df.collect()
    assert len(vectors) < count_shuffled_rows([search_df]) <= (2 * 6 + 1) * len(vectors)
