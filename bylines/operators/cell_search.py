"""Exact nearest neighbour search restricted to the cells that each query probes.

In addition to the columns required by ``nearest``, candidates need a ``cell`` and queries need a
``cells`` array. If both have a numeric ``items`` array, candidates that share an item with the
query are excluded. Each query and its neighbour list are shuffled once per group of co-located
cells.
"""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bylines.operators.nearest import (
    MAX_COSINES_IN_MEMORY,
    DECIMALS,
    top_k_per_row,
    neighbours_type,
    search_tiles,
    normalize_vectors,
)
from bylines.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def nearest_in_cells(
    queries: DataFrame,
    candidates: DataFrame,
    key_columns: list[str],
    k: int,
    tile_size: int = 128_000,
) -> DataFrame:
    """Find the ``k`` nearest candidates for each query key across the cells it probes.

    Cells are co-located by ``group``, and a query has one row per group containing any of its cells.
    The neighbour list is short or empty if those cells have too few candidates. Both inputs are
    read twice.
    """

    def search(query_tile: pa.Table, candidate_tile: pa.Table) -> pa.Table:
        neighbours = _search(query_tile, *_index(candidate_tile), k)
        return query_tile.select(key_columns).append_column("neighbours", neighbours)

    return search_tiles(queries, candidates, key_columns, k, tile_size, search)


def build_cell_searcher(
    candidates: DataFrame, broadcast_limit: int = 100_000
) -> Callable[[DataFrame, int], DataFrame]:
    """Return a function that adds the ``k`` nearest ``neighbours`` to each query.

    Queries must be distinct and have no ``group`` column. Up to ``broadcast_limit`` candidates are
    broadcast to avoid a shuffle. Above that limit, each query is shuffled to every cell it probes.
    """
    collected = (
        candidates.select("label", "vector", "cell")
        .limit(broadcast_limit + 1)
        .toArrow()
    )

    def search_with_shuffle(queries: DataFrame, k: int) -> DataFrame:
        probes = materialize(queries).withColumn("group", F.explode("cells"))
        grouped_candidates = candidates.selectExpr(
            "label", "vector", "cell", "cell AS group"
        )
        return nearest_in_cells(probes, grouped_candidates, queries.columns, k)

    if collected.num_rows > broadcast_limit:
        return search_with_shuffle
    broadcast_index = candidates.sparkSession.sparkContext.broadcast(_index(collected))

    def search_with_broadcast(queries: DataFrame, k: int) -> DataFrame:
        @F.arrow_udf(neighbours_type(candidates))
        def search(vectors: pa.Array, cells: pa.Array) -> pa.Array:
            return _search(
                pa.table({"vector": vectors, "cells": cells}), *broadcast_index.value, k
            )

        return queries.withColumn("neighbours", search("vector", "cells"))

    return search_with_broadcast


def _index(candidates: pa.Table) -> tuple[pa.Array, dict]:
    """Return the sorted labels and each cell's label indices, vectors and inverted item index."""
    sorted_candidates = candidates.sort_by("label")
    vectors = normalize_vectors(sorted_candidates["vector"].combine_chunks())
    items = _get_items(sorted_candidates)
    cells = {
        cell: (
            indices,
            vectors[indices],
            None if items is None else _build_inverted_index(items.take(indices)),
        )
        for cell, indices in _indices_by_value(
            sorted_candidates["cell"].combine_chunks()
        ).items()
    }
    return sorted_candidates["label"].combine_chunks(), cells


def _search(queries: pa.Table, labels: pa.Array, cells: dict, k: int) -> pa.Array:
    vectors = normalize_vectors(queries["vector"].combine_chunks())
    items = _get_items(queries)
    query_cells = queries["cells"].combine_chunks()
    query_indices = query_cells.value_parent_indices().to_numpy()
    label_indices = np.zeros((len(queries), k), np.int64)
    cosines = np.full((len(queries), k), -np.inf)
    for cell, probes in _indices_by_value(query_cells.flatten()).items():
        if cell not in cells:
            continue
        candidate_indices, candidate_vectors, item_index = cells[cell]
        block_size = MAX_COSINES_IN_MEMORY // (len(candidate_indices) + k) + 1
        for start in range(0, len(probes), block_size):
            rows = query_indices[probes[start : start + block_size]]
            scores = vectors[rows] @ candidate_vectors.T
            if items is not None and item_index is not None:
                _mask_excluded_scores(
                    scores, *_build_inverted_index(items.take(rows)), *item_index
                )
            may_enter_top_k = scores.max(axis=1).round(DECIMALS) >= cosines[rows, -1]
            rows = rows[may_enter_top_k]
            scores = scores[may_enter_top_k].round(DECIMALS)
            top_indices, top_scores = top_k_per_row(
                scores, min(k, len(candidate_indices))
            )
            merged = np.hstack(
                [label_indices[rows], candidate_indices[top_indices]]
            ), np.hstack([cosines[rows], top_scores])
            order = np.lexsort((merged[0], -merged[1]))[:, :k]
            label_indices[rows], cosines[rows] = (
                np.take_along_axis(array, order, 1) for array in merged
            )
    is_found = cosines > -np.inf
    entries = pa.StructArray.from_arrays(
        [cosines[is_found], labels.take(label_indices[is_found])], ["cosine", "label"]
    )
    offsets = np.append(0, is_found.sum(axis=1).cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, entries)


def _mask_excluded_scores(
    scores: np.ndarray,
    query_items: np.ndarray,
    rows: np.ndarray,
    candidate_items: np.ndarray,
    columns: np.ndarray,
) -> None:
    """Set scores to ``-inf`` in place where the query (row) and candidate (column) share an item."""
    starts = np.searchsorted(candidate_items, query_items)
    lengths = np.searchsorted(candidate_items, query_items, "right") - starts
    matched = np.flatnonzero(lengths)
    batch_size = MAX_COSINES_IN_MEMORY // lengths.max(initial=1) + 1
    for offset in range(0, len(matched), batch_size):
        batch = matched[offset : offset + batch_size]
        sizes = lengths[batch]
        positions = np.repeat(
            starts[batch] + sizes - sizes.cumsum(), sizes
        ) + np.arange(sizes.sum())
        scores[np.repeat(rows[batch], sizes), columns[positions]] = -np.inf


def _get_items(table: pa.Table) -> pa.Array | None:
    return table["items"].combine_chunks() if "items" in table.column_names else None


def _build_inverted_index(item_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened items in sorted order and the index of each item's parent list."""
    items = item_lists.flatten().to_numpy()
    order = np.argsort(items)
    return items[order], item_lists.value_parent_indices().to_numpy()[order]


def _indices_by_value(values: pa.Array) -> dict:
    """Map each distinct value to the indices where it occurs, in ascending order."""
    encoded = values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    index_groups = np.split(
        np.argsort(codes, kind="stable"), np.bincount(codes).cumsum()[:-1]
    )
    return dict(zip(encoded.dictionary.to_pylist(), index_groups))
