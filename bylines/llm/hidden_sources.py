"""Finds sources that are missed because a passage's min-hashes first occur in partial copies.

For regions with enough shared windows, each shingle is first assigned a partition key (``home``).
This narrows the search to a few unresolved spans (open stretches) and their candidate sources; see
``open_stretches``. The two sides are joined on ``home``. A skewed key is split into blocks of
stretches and strips of candidates. Each round searches twice as many strips as the previous one,
and only for the stretches that are still unresolved.

Every step depends only on the data, so the same candidates are checked under any partitioning.
"""

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from bylines.llm.frames import explode_range, materialize_for_join, hash_bucket
from bylines.llm.holder_search import Stretches, search_holders
from bylines.llm.open_stretches import (
    EXCERPTS,
    emit_shingle_occurrences,
    name_homes,
    build_tile_excerpts,
)
from bylines.llm.passages import REPEATS, PassageMatchConfig, with_excerpt_hashes
from bylines.llm.window_exchange import SHUFFLE_BLOCK_SCHEMA
from bylines.operators.joins import lookup, spread
from bylines.sources.scratch import materialize, materialize_parquet

_WORDS_PER_TILE = 2**18
_WORDS_PER_SIDE = 2**18

# Most ``home`` keys have only one or two stretches, so batch them into buckets of about this size.
_WORDS_PER_BUCKET = 2**14


def with_hidden_repeats(
    docs: DataFrame, regions: DataFrame, repeats: DataFrame, config: PassageMatchConfig
) -> DataFrame:
    """Extend ``repeats`` with matches whose min-hashes all first occur outside their source."""
    ranges = regions.selectExpr(
        "doc", "row_key", "begin", f"end + {config.overhang} AS end"
    )
    regions = _deduplicate_excerpts(with_excerpt_hashes(docs, ranges, config.words))
    excerpts = _select_candidate_excerpts(
        regions, repeats.filter("kind = 'copy'"), config
    )
    stretches = _explode_by_partition(excerpts.filter("stop IS NOT NULL"))
    if not (num_buckets := stretches.agg(_chunk_count(_WORDS_PER_BUCKET)).first()[0]):
        return repeats

    candidates = _explode_by_partition(
        _deduplicate_excerpts(excerpts.filter("stop IS NULL"))
    )
    candidates = lookup(
        candidates,
        materialize_for_join(stretches.select("home").distinct()),
        ["home"],
        "semi",
    )
    join_sides = (
        df.withColumn("bucket", hash_bucket(num_buckets, "home"))
        for df in (stretches, candidates)
    )
    return reduce(DataFrame.union, _search_in_rounds(*join_sides, config), repeats)


def _select_candidate_excerpts(
    regions: DataFrame, copies: DataFrame, config: PassageMatchConfig
) -> DataFrame:
    """Build the ``EXCERPTS`` rows for all regions, given the word ranges of known ``copies``."""

    def emit_occurrences(tile: pa.Table) -> pa.Table:
        return emit_shingle_occurrences(tile, config, num_tiles)

    def build_excerpts(tile: pa.Table, annotations: pa.Table) -> pa.Table:
        return build_tile_excerpts(tile, annotations, config)

    num_tiles = regions.agg(_chunk_count(_WORDS_PER_TILE)).first()[0] or 1
    tile_id = hash_bucket(num_tiles, "row_key").cast("long")
    regions_by_tile = _repartition_and_group(
        regions.withColumn("batch", tile_id), "batch"
    )
    occurrences = _repartition_and_group(
        regions_by_tile.applyInArrow(emit_occurrences, SHUFFLE_BLOCK_SCHEMA), "part"
    )
    partition_keys = occurrences.applyInArrow(name_homes, SHUFFLE_BLOCK_SCHEMA)
    annotations = partition_keys.unionByName(
        copies.withColumn("batch", tile_id), allowMissingColumns=True
    )
    cogrouped = regions_by_tile.cogroup(_repartition_and_group(annotations, "batch"))
    return materialize_parquet(cogrouped.applyInArrow(build_excerpts, EXCERPTS))


def _search_in_rounds(
    stretches: DataFrame, candidates: DataFrame, config: PassageMatchConfig
) -> Iterator[DataFrame]:
    """Match stretches to candidates within each bucket, yielding each round's ``REPEATS`` rows."""

    def search(block: pa.Table, strip: pa.Table) -> pa.Table:
        return pa.Table.from_batches(search_holders(Stretches.of(block), strip, config))

    def assign_chunk(count_col: str) -> Column:
        return F.pmod(F.xxhash64("row_key", "begin"), F.col(count_col)).cast("int")

    num_chunks = _chunk_count(_WORDS_PER_SIDE)
    num_searched = 0
    strip_counts = materialize(
        candidates.groupBy("bucket").agg(num_chunks.alias("strips"))
    )
    max_strips = strip_counts.agg(F.max("strips")).first()[0] or 0
    while num_searched < max_strips:
        block_counts = stretches.groupBy("bucket").agg(num_chunks.alias("blocks"))
        grid_sizes = materialize_for_join(
            block_counts.join(
                strip_counts.filter(F.col("strips") > num_searched), "bucket"
            )
        )
        round_strips = F.explode(
            F.sequence(
                F.lit(num_searched),
                F.least(F.col("strips") - 1, F.lit(2 * num_searched)),
            )
        )
        query_df, candidate_df = (
            lookup(df, grid_sizes, ["bucket"], "inner")
            for df in (stretches, candidates)
        )
        query_df = query_df.withColumns(
            {"block": assign_chunk("blocks"), "strip": round_strips}
        )
        candidate_df = candidate_df.withColumns(
            {"block": explode_range(F.col("blocks")), "strip": assign_chunk("strips")}
        )
        candidate_df = candidate_df.filter(
            F.col("strip").between(num_searched, 2 * num_searched)
        )
        query_df, candidate_df = (
            _repartition_and_group(df, "bucket", "block", "strip")
            for df in (query_df, candidate_df)
        )
        results = materialize(
            query_df.cogroup(candidate_df).applyInArrow(search, REPEATS)
        )
        yield results.filter("kind != 'settled'")

        resolved = results.filter("kind = 'settled'").selectExpr(
            "row_key", "begin AS opening"
        )
        stretches = stretches.withColumn("opening", F.expr("begin + first"))
        stretches = lookup(
            stretches,
            materialize_for_join(resolved.distinct()),
            ["row_key", "opening"],
            "anti",
        )
        num_searched += num_searched + 1


def _deduplicate_excerpts(excerpts: DataFrame) -> DataFrame:
    """Drop excerpts that exactly duplicate an excerpt from an earlier document."""
    doc_key = F.struct("doc", "row_key")
    content_hash = F.xxhash64("hashes").alias("content")
    keys = materialize(excerpts.select("doc", "row_key", "begin", content_hash))
    earliest = keys.groupBy("content").agg(F.min(doc_key)["row_key"].alias("earliest"))
    duplicates = lookup(keys, earliest, ["content"]).filter("row_key != earliest")
    join_keys = ["row_key", "begin"]
    return lookup(
        excerpts, materialize_for_join(duplicates.select(join_keys)), join_keys, "anti"
    )


def _explode_by_partition(excerpts: DataFrame) -> DataFrame:
    """Explode excerpts into one row per ``home``, with the slice to compare in that partition."""
    hash_slice = F.expr("slice(hashes, int(low + 1), int(high - low))")
    exploded = excerpts.select("*", F.inline("homes"))
    sliced = exploded.withColumns(
        {"begin": F.expr("begin + low"), "hashes": hash_slice}
    )
    return sliced.drop("homes", "low", "high")


def _chunk_count(size: int) -> Column:
    """Count the chunks of ``size`` needed to hold all excerpt hashes. Null if there are no rows."""
    return F.ceil(F.sum(F.size("hashes")) / size).cast("int")


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    # toDF assigns fresh attribute ids, since Spark cannot cogroup two views of the same columns.
    return spread(df.toDF(*df.columns), *keys).groupBy(*keys)
