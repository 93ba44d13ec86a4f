"""Operations on pairs of members of the same item, such as the co-authors of an article."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bylines.operators.joins import broadcast_if_small, lookup, spread
from bylines.sources.scratch import materialize_with_count


def explode_pairs(df: DataFrame, array_column: str, tile_size: int = 64) -> DataFrame:
    """Explode ``array_column`` into one row per pair of its elements.

    ``low`` is the element that comes first in the array and ``high`` the other. No join is needed,
    and pairs never span rows. Long arrays are first split into tiles distributed across tasks, so
    no input row makes one task produce more than ``tile_size`` squared rows at a time.
    """
    passthrough = [column for column in df.columns if column != array_column]
    length = F.size(array_column)
    step = F.lit(tile_size)
    tiles = (
        df.filter(length > 1)
        .withColumn("_row", F.explode(F.sequence(F.lit(1), length, step)))
        .withColumn("_column", F.explode(F.sequence("_row", length, step)))
        .select(
            *passthrough,
            F.slice(array_column, "_row", step).alias("_lows"),
            F.when(
                F.expr("_column > _row"), F.slice(array_column, "_column", step)
            ).alias("_highs"),
        )
    )
    remaining_lows = F.slice("_lows", F.col("_position") + 2, step)
    return (
        spread(tiles)
        .select("*", F.posexplode("_lows").alias("_position", "low"))
        .select(
            *passthrough,
            "low",
            F.explode(F.coalesce("_highs", remaining_lows)).alias("high"),
        )
    )


def symmetrize_pairs(pairs: DataFrame, source: str, target: str) -> DataFrame:
    """Return the two-column ``pairs`` in both directions, as ``source`` and ``target``."""
    first, second = pairs.columns
    return pairs.selectExpr(
        f"stack(2, {first}, {second}, {second}, {first}) AS ({source}, {target})"
    )


def shared_items(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return each distinct row of ``pairs`` once per item shared by its ``low`` and ``high``.

    ``memberships`` has one row per ``member`` and ``item``, and is read several times; its other
    columns are item attributes and are passed through. Only the member with fewer items is expanded
    for each pair, so members with very many items stay cheap.
    """
    item_counts = broadcast_if_small(
        *materialize_with_count(memberships.groupBy("member").count())
    )
    with_counts = pairs
    for side in ("low", "high"):
        with_counts = lookup(
            with_counts, item_counts.toDF(side, f"_{side}_size"), [side], "inner"
        )
    by_size = F.expr("IF(_low_size <= _high_size, array(low, high), array(high, low))")
    ordered = with_counts.select(
        *pairs.columns, by_size[0].alias("member"), by_size[1].alias("_other")
    )
    candidate_items = lookup(memberships, ordered.distinct(), ["member"], "inner").drop(
        "member"
    )
    other_items = memberships.selectExpr("member AS _other", "item")
    return candidate_items.join(other_items, ["_other", "item"], "semi").drop("_other")


def item_signatures(memberships: DataFrame) -> DataFrame:
    """Return a 128-bit ``signature`` per ``member``, equal for members with the same item set."""
    digests = (F.bit_xor(F.xxhash64(F.lit(salt), "item")) for salt in range(2))
    return memberships.groupBy("member").agg(F.array(*digests).alias("signature"))
