"""For each dated item, the maximum earlier and later co-occurrence counts over its member pairs.

Members are bucketed into blocks by MinHash, so those with similar item sets are colocated. Each
task scans the items of two blocks in date order and counts pairs in a fixed-size matrix. Only the
members' indices within their blocks are shuffled; member pairs are never exploded into rows.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bylines.operators.joins import lookup, spread
from bylines.operators.pairs import explode_pairs
from bylines.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def max_pair_counts(memberships: DataFrame, block_size: int = 256) -> DataFrame:
    """Return partial ``earlier`` and ``later`` counts; callers take the maximum per ``item``.

    ``memberships`` has one row per ``member`` and ``item``, with the item's ``day``. It is read
    twice. Items on the same day do not count towards each other.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, prior_counts = np.zeros((2, block_size, block_size), np.int64)
        current_key = None, None
        for batch in batches:
            max_counts = []
            for tile, time, rows, columns in zip(
                *batch.drop_columns(passthrough).to_pydict().values()
            ):
                if tile != current_key[0]:
                    counts[:] = 0
                if (tile, time) != current_key:
                    prior_counts[:], current_key = counts, (tile, time)
                cells = np.ix_(rows, columns or rows)
                max_counts.append(prior_counts[cells].max())
                counts[cells] += 1
                if not columns:
                    np.fill_diagonal(counts, 0)
            yield batch.select(passthrough).append_column(
                "tally", pa.array(max_counts, pa.int64())
            )

    # Two members share a MinHash with probability equal to the Jaccard similarity of their items.
    min_hashes = memberships.groupBy("member").agg(
        F.min(F.xxhash64("item")).alias("home")
    )
    member_index = F.row_number().over(Window.partitionBy("home").orderBy("member")) - 1
    block = F.concat_ws(":", "home", F.floor(member_index / block_size)).alias("block")
    member_slots = min_hashes.select(
        "member", block, (member_index % block_size).alias("slot")
    )
    item_blocks = materialize(
        lookup(memberships, member_slots, ["member"], "inner")
        .groupBy("item", "day", "block")
        .agg(F.collect_list("slot").alias("slots"))
    )
    blocks = F.sort_array(F.collect_list(F.struct("block", "slots"))).alias("blocks")
    cross_block = explode_pairs(
        item_blocks.groupBy("item", "day").agg(blocks), "blocks", tile_size=8
    )
    same_block = item_blocks.filter("size(slots) > 1").selectExpr(
        "item", "day", "(block, slots)", "NULL"
    )
    # A negative sign reverses the date order, so the same scan counts later items.
    passthrough = ["item", "sign"]
    block_pairs = (
        cross_block.union(same_block)
        .withColumn("sign", F.explode(F.lit([1, -1])))
        .selectExpr(
            *passthrough,
            "concat_ws(' ', sign, low.block, high.block) AS tile",
            "sign * unix_date(day) AS time",
            "low.slots AS rows",
            "high.slots AS columns",
        )
    )
    schema = (
        f"{block_pairs.select(*passthrough).schema.toNullable().toDDL()}, tally long"
    )
    tile_counts = (
        spread(block_pairs, "tile")
        .sortWithinPartitions("tile", "time")
        .mapInArrow(count_pairs, schema)
    )
    count_exprs = "IF(sign > 0, tally, 0) AS earlier", "IF(sign < 0, tally, 0) AS later"
    return tile_counts.selectExpr("item", *count_exprs)
