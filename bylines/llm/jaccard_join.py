"""Self-joins a corpus on the Jaccard similarity of word n-grams, using MinHash LSH banding.

1. Documents are deduplicated by n-gram set, so each distinct set is processed once.
2. The sets' band hashes are shuffled. Sets that share a hash form a candidate bucket.
3. Overlapping buckets share a partition (``home``), so a text is shuffled about once, not per band.
4. In a large partition, the sets close to its most representative set (the pivot) form a core. By
   the triangle inequality they are all linked, so these near-duplicates skip pairwise comparison.
5. All remaining candidates are verified on their full sets, in tiles of bounded size.
6. Each tile returns one row per set, with its link count and one edge that preserves the tile's
   connected components. Pairs are never materialized as rows.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bylines.llm.batches import map_texts, sanitize_texts, split_text_batches
from bylines.llm.frames import (
    select_ids_and_texts,
    materialize_for_join,
    row_key,
    row_struct,
    deduplicate_rows,
)
from bylines.llm.hashing import mix
from bylines.llm.minhash import Banding
from bylines.llm.ragged import (
    parent_indices,
    is_run_start,
    list_sums,
    to_lists,
    to_structs,
)
from bylines.llm.words import HashedTokens, distinct, pad_tokens, shingles, words
from bylines.operators.components import connected_components, smallest_reachable
from bylines.operators.joins import lookup, spread
from bylines.sources.scratch import materialize, materialize_parquet

_SETS_PER_BLOCK = 1024
_EDGES_PER_TASK = 500_000


class Similarity(NamedTuple):
    """Match criteria and recall settings for the similarity join.

    Two documents are linked if their sets of lower-cased ``ngram_words``-word n-grams have a Jaccard
    similarity of at least ``threshold``. A pair exactly at the threshold is found with probability
    ``recall``, and more similar pairs with higher probability. Pairs below it are never linked. Each
    task compares two blocks of about ``block_ngrams`` n-grams at a time.
    """

    threshold: float = 0.8
    ngram_words: int = 5
    recall: float = 0.9999
    max_hashes: int = 128
    block_ngrams: int = 2**19

    @property
    def banding(self) -> Banding:
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)

    def sets(self, texts: pa.Array) -> HashedTokens:
        tokens = pad_tokens(words(pc.utf8_lower(texts)), self.ngram_words)
        return distinct(shingles(tokens, self.ngram_words))


def cluster_by_jaccard(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for each row of ``docs``.

    A cluster is a connected component of linked documents, and ``class_id`` is its smallest id.
    ``n_links`` counts the other rows directly linked to the document. A text shorter than one n-gram
    is treated as a single n-gram, so all null and blank texts are duplicates of each other. Repeated
    rows also count as duplicates. Null ids are clustered but never identify a cluster. Extra columns
    are ignored, and empty input produces an empty result.
    """
    # Triangle inequality: two sets within half the maximum distance of a pivot are always linked.
    core_threshold = (1 + similarity.threshold) / 2
    sketches, clusters = _cluster_sets(
        select_ids_and_texts(docs), similarity, core_threshold
    )
    return lookup(sketches.select("doc_id", "set_id"), clusters, ["set_id"]).select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate ``docs`` to the row with the smallest id in each cluster, keeping all columns."""
    # Link counts are not needed here, so any set linked to a pivot can join its core.
    sketches, clusters = _cluster_sets(
        select_ids_and_texts(docs), similarity, similarity.threshold
    )
    clustered = lookup(
        sketches.select("row_key", "set_id"), clusters, ["set_id"], "inner"
    )
    duplicate_keys = materialize_for_join(
        clustered.filter("row_key != keeper").select("row_key").distinct()
    )
    retained_docs = lookup(
        docs.select(row_struct(), row_key()), duplicate_keys, ["row_key"], "anti"
    )
    return deduplicate_rows(retained_docs, clustered.filter("row_key = keeper")).select(
        "row.*"
    )


def _cluster_sets(
    docs: DataFrame, similarity: Similarity, core_threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``set_id`` and the cluster of every set with a duplicate or a link."""
    sketches = _compute_sketches(docs, similarity)
    # This struct sorts by ascending id, with nulls last.
    sort_key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row_key")
    sets = materialize_parquet(
        sketches.groupBy("set_id", "size", "bands").agg(
            F.count("*").alias("copies"), F.min(sort_key).alias("first")
        )
    )
    set_metadata = sets.select("set_id", "size", "copies", "first.row_key")
    assignments = materialize_for_join(
        lookup(
            set_metadata,
            materialize_for_join(_assign_partitions(sets)),
            ["set_id"],
            "inner",
        )
    )
    texts = deduplicate_rows(docs.select(row_key(), "text"), sketches)
    links = materialize(_compute_links(assignments, texts, similarity, core_threshold))

    # With a few large partitions, the first connected-components pass resolves nearly everything.
    edges = links.select("set_id", "anchor").coalesce(
        links.count() // _EDGES_PER_TASK + 1
    )
    components = connected_components(edges).select(
        F.col("node").alias("set_id"), "component"
    )
    link_counts = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    members = materialize(
        lookup(
            sets.drop("size", "bands"),
            materialize_for_join(link_counts.join(components, "set_id")),
            ["set_id"],
        )
        .filter("copies > 1 OR links IS NOT NULL")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    representatives = members.groupBy("component").agg(
        F.min("first").alias("head"), F.sum("copies").alias("class_size")
    )
    clusters = lookup(
        members, materialize_for_join(representatives), ["component"]
    ).select(
        "set_id",
        F.col("head.doc_id").alias("class_id"),
        F.col("head.row_key").alias("keeper"),
        "class_size",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    return sketches, materialize_for_join(clusters)


def _compute_sketches(docs: DataFrame, similarity: Similarity) -> DataFrame:
    banding = similarity.banding

    def sketch_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sets in map(similarity.sets, batches):
            bands = banding.band_hashes(sets).ravel()
            yield to_structs(
                set_id=list_sums(mix(sets.hashes), sets.offsets),
                size=sets.lengths,
                bands=to_lists(bands, np.arange(len(sets.offsets)) * banding.bands),
            )

    sketch_col = map_texts(
        "text", sketch_batches, "set_id long, size long, bands array<long>"
    )
    return materialize_parquet(
        docs.select("doc_id", row_key(), sketch_col.alias("set")).select(
            "doc_id", "row_key", "set.*"
        )
    )


def _assign_partitions(sets: DataFrame) -> DataFrame:
    """Assign sets to partitions (``home``), with a bitmask ``homed`` of the bands compared in each.

    Each set points to the smallest set id it shares a bucket with, and a bucket's partition is the
    smallest pointer among its sets. ``company`` is the total size of the set's buckets there.
    """
    members = sets.select("set_id", F.posexplode("bands").alias("band", "bucket"))
    buckets = members.groupBy("bucket").agg(
        F.expr("min(set_id) leader"), F.expr("count(*) n")
    )
    candidates = materialize(
        lookup(
            members, materialize_for_join(buckets.filter("n > 1")), ["bucket"], "inner"
        )
    )
    pointers = materialize_for_join(
        candidates.groupBy("set_id").agg(F.min("leader").alias("pointer"))
    )
    with_pointers = lookup(candidates, pointers, ["set_id"])
    bucket_partitions = with_pointers.groupBy("bucket").agg(
        F.min("pointer").alias("home")
    )
    return (
        lookup(candidates, materialize_for_join(bucket_partitions), ["bucket"])
        .groupBy("home", "set_id")
        .agg(
            F.expr("bit_or(shiftleft(1L, band))").alias("homed"),
            F.sum("n").alias("company"),
        )
    )


def _compute_links(
    visits: DataFrame, texts: DataFrame, similarity: Similarity, core_threshold: float
) -> DataFrame:
    """Return partial ``links`` counts per ``set_id``, each with an ``anchor`` in the same cluster."""
    candidates = lookup(texts, visits, ["row_key"], "inner")
    pivot = F.max(F.struct("company", "set_id"))["set_id"].alias("set_id")
    partitions = visits.groupBy("home").agg(
        pivot, _blocks(similarity, F.lit(True)).alias("blocks")
    )
    pivots = materialize_for_join(partitions.filter("blocks > 1").drop("blocks"))
    if pivots.isEmpty():
        single_block_cols = {
            "core": F.lit(None).cast("long"),
            "outer": F.lit(1),
            "inner": F.lit(0),
        }
        return _compute_tile_links(
            candidates.withColumns(single_block_cols), similarity
        )

    candidates = materialize_parquet(candidates)
    cores = materialize_for_join(_cores(candidates, pivots, similarity, core_threshold))
    core_totals = cores.groupBy("core").agg(
        F.expr("sum(copies) total"), F.expr("min(set_id) anchor")
    )
    core_links = lookup(cores, core_totals, ["core"]).selectExpr(
        "set_id", "total - copies", "anchor"
    )

    candidates = lookup(candidates, cores.drop("copies"), ["set_id"])
    filters = {"outer": F.expr("NOT core <=> home"), "inner": F.expr("core <=> home")}
    block_counts = candidates.groupBy("home").agg(
        *(_blocks(similarity, filters[name]).alias(name) for name in filters)
    )
    return _compute_tile_links(
        lookup(candidates, materialize_for_join(block_counts), ["home"]), similarity
    ).union(core_links)


def _blocks(similarity: Similarity, counts: Column) -> Column:
    """Return an aggregate for the number of blocks needed by the sets where ``counts`` is true."""
    effective_size = F.greatest(
        "size", F.lit(similarity.block_ngrams // _SETS_PER_BLOCK)
    )
    num_blocks = F.ceil(
        F.sum(F.when(counts, effective_size).otherwise(0)) / similarity.block_ngrams
    )
    return F.least(num_blocks, F.count_if(counts))


def _cores(
    candidates: DataFrame,
    pivots: DataFrame,
    similarity: Similarity,
    core_threshold: float,
) -> DataFrame:
    """Return sets that meet ``core_threshold`` against a pivot, with one such partition as ``core``."""

    def filter_by_pivot_similarity(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            for partition_id in batch["home"].unique():
                rows = batch.filter(pc.equal(batch["home"], partition_id))
                sets = similarity.sets(rows["text"])
                pivot = similarity.sets(sanitize_texts(rows["pivot"][:1])).hashes
                nearest = pivot.take(np.searchsorted(pivot, sets.hashes), mode="clip")
                overlap = list_sums(nearest == sets.hashes, sets.offsets)
                is_core = (
                    overlap / (sets.lengths + len(pivot) - overlap) >= core_threshold
                )
                yield rows.select(["set_id", "copies", "home"]).filter(is_core)

    pivot_texts = lookup(candidates, pivots, ["home", "set_id"], "semi").selectExpr(
        "home", "text pivot"
    )
    return (
        lookup(candidates, pivot_texts.hint("merge"), ["home"], "inner")
        .mapInArrow(filter_by_pivot_similarity, "set_id long, copies long, home long")
        .groupBy("set_id", "copies")
        .agg(F.min("home").alias("core"))
    )


def _compute_tile_links(candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """Compare each ``outer`` block with every block in its partition. Core blocks are numbered last."""
    banding = similarity.banding

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, similarity, banding)

    block_pairs = candidates.filter("outer > 0").selectExpr(
        "*",
        "IF(core = home, outer + pmod(set_id, inner), pmod(set_id, outer)) AS block",
        "explode(sequence(0, IF(core = home, outer, outer + inner) - 1)) AS other",
    )
    tiles = block_pairs.selectExpr(
        *("home", "set_id", "copies", "homed", "core", "text"),
        *("least(block, other) AS low", "greatest(block, other) AS high"),
        *("block <= other AS is_left", "block >= other AS is_right"),
    )
    grouped = spread(tiles, "home", "low", "high").groupBy("home", "low", "high")
    return grouped.applyInArrow(verify, "set_id long, links long, anchor long")


def _verify_tile(tile: pa.Table, similarity: Similarity, banding: Banding) -> pa.Table:
    """Find links between a tile's left and right blocks, which may be the same block."""
    sets = similarity.sets(sanitize_texts(tile["text"].combine_chunks()))
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    is_candidate = _select_owned_pairs(
        banding.band_hashes(sets), tile["homed"].to_numpy(), left, right
    )
    cores = tile["core"].fill_null(0).to_numpy()
    has_core = tile["core"].is_valid().to_numpy()
    is_candidate &= ~(
        (cores[left, None] == cores[right]) & has_core[left, None] & has_core[right]
    )
    overlap = _intersection_sizes(sets, left, right)
    jaccard = overlap / (sets.lengths[left, None] + sets.lengths[right] - overlap)
    is_link = is_candidate & (jaccard >= similarity.threshold)
    if tile["low"][0] == tile["high"][0]:
        is_link = np.triu(is_link, 1)

    ids = tile["set_id"].to_numpy()
    doc_counts = tile["copies"].to_numpy()
    link_counts = np.zeros(len(ids), np.int64)
    endpoints = np.nonzero(is_link)
    link_counts[left] += is_link @ doc_counts[right]
    link_counts[right] += doc_counts[left] @ is_link
    anchors = ids[smallest_reachable(left[endpoints[0]], right[endpoints[1]], len(ids))]
    return pa.table({"set_id": ids, "links": link_counts, "anchor": anchors}).filter(
        link_counts > 0
    )


def _select_owned_pairs(
    bands: np.ndarray, band_masks: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Flag pairs whose first shared bucket is in this partition, so no pair is counted twice."""
    is_owned = np.zeros((len(left), len(right)), bool)
    chunk_size = max(2**20 // (bands.shape[1] * max(len(right), 1)), 1)
    for start in range(0, len(left), chunk_size):
        left_chunk = left[start : start + chunk_size]
        band_matches = bands[left_chunk, None] == bands[right]
        owns_first_match = (
            band_masks[left_chunk, None] >> band_matches.argmax(axis=2) & 1
        )
        is_owned[start : start + chunk_size] = (
            band_matches.any(axis=2) & owns_first_match
        )
    return is_owned


def _intersection_sizes(
    sets: HashedTokens, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes by multiplying incidence matrices with a column per shared n-gram."""
    order = np.argsort(sets.hashes, kind="stable")
    is_first = is_run_start(sets.hashes[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = parent_indices(sets.offsets)[order[is_shared]]
    columns = is_first[is_shared].cumsum() - 1

    sizes = np.zeros((len(left), len(right)))
    num_sets = len(sets.lengths)
    num_columns = columns.max(initial=-1) + 1
    chunk_size = math.ceil(2**21 / num_sets)
    for start in range(0, num_columns, chunk_size):
        entries = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (num_sets, min(chunk_size, num_columns - start)), np.float32
        )
        incidence[rows[entries], columns[entries] - start] = 1
        sizes += incidence[left] @ incidence[right].T
    return sizes
