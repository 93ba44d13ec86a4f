"""An exact edit-distance join within groups of any size.

Groups of bounded size are compared pairwise, after a cheap bit-count prefilter. Larger groups use
a segment index, following Li, Deng, Wang and Feng, "Pass-Join" (VLDB 2011): if a text is split into
``d + 1`` segments, ``d`` edits leave at least one intact and near its original position. Only texts
that share such a segment are compared, and a tiled join handles the skew from frequent segments.

Groups are often near duplicates, such as the co-authors of each member of one large team. Groups
with the same MinHash share a bucket (the ``bundle`` column). Texts are compared once per bucket,
and the similar pairs are joined back to their groups. Small groups skip bucketing, because the
extra join is not worth it for them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bylines.functions.arrays import constant_array
from bylines.operators.joins import (
    broadcast_if_small,
    fan_out_join,
    lookup,
    spread,
    tiled_join,
)
from bylines.sources.scratch import materialize, materialize_with_count


def similar_in_groups(
    memberships: DataFrame,
    texts: DataFrame,
    max_distance: int,
    low_filter: Column | None = None,
    high_filter: Column | None = None,
    direct_limit: int = 2_000,
    bundle_above: int = 100,
) -> DataFrame:
    """Find the members of each group whose texts differ by at most ``max_distance`` edits.

    Args:
        memberships: Distinct rows of ``group`` and ``id``.
        texts: Distinct rows of ``id`` and ``text``; an id may have several texts.
        max_distance: The maximum Levenshtein distance that counts as similar.
        low_filter: Selects the memberships that can be the lower id of a pair; all by default.
        high_filter: Selects the memberships that can be the higher id of a pair; all by default.
        direct_limit: The text count above which a bucket is indexed. Only affects performance.
        bundle_above: The text count above which a group is bucketed. Only affects performance.

    Returns:
        Distinct rows of ``group``, ``low_id < high_id``, ``low_text``, ``high_text`` and
        ``distance``.
    """
    entries = materialize(
        lookup(memberships, _with_character_sets(texts), ["id"], "inner")
    )
    large_groups, large_count = materialize_with_count(
        entries.groupBy("group")
        .agg(F.count("*").alias("size"), F.min(F.xxhash64("id")).alias("bundle"))
        .filter(F.col("size") > min(bundle_above, direct_limit))
        .drop("size")
    )

    def split_sides(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return _select_join_side(df, "low", low_filter), _select_join_side(
            df, "high", high_filter
        )

    if large_count == 0:
        return _compare_directly(*split_sides(entries), "group", max_distance)
    bucketed = lookup(entries, broadcast_if_small(large_groups, large_count), ["group"])
    small = bucketed.filter("bundle IS NULL")
    large = bucketed.filter("bundle IS NOT NULL")
    small_pairs = _compare_directly(*split_sides(small), "group", max_distance)
    size = F.approx_count_distinct(F.xxhash64("id", "text")).alias("size")
    oversized = materialize(
        large.groupBy("bundle").agg(size).filter(F.col("size") > direct_limit)
    )
    return small_pairs.unionByName(
        _compare_in_buckets(*split_sides(large), oversized, max_distance)
    )


def _select_join_side(
    entries: DataFrame, side: str, condition: Column | None
) -> DataFrame:
    filtered = entries if condition is None else entries.filter(condition)
    side_columns = ("id", "text", "length", "once", "twice")
    return filtered.withColumnsRenamed(
        {name: f"{side}_{name}" for name in side_columns}
    )


def _compare_directly(
    low_df: DataFrame, high_df: DataFrame, key: str, max_distance: int
) -> DataFrame:
    return _verify_candidates(fan_out_join(low_df, high_df, [key]), key, max_distance)


def _compare_in_buckets(
    low_df: DataFrame, high_df: DataFrame, oversized: DataFrame, max_distance: int
) -> DataFrame:
    sides = [df.drop("group").distinct() for df in (low_df, high_df)]
    if oversized.isEmpty():
        pairs = _compare_directly(*sides, "bundle", max_distance)
    else:
        direct = [lookup(df, oversized, ["bundle"], "anti") for df in sides]
        indexed = [
            materialize(spread(lookup(df, oversized, ["bundle"], "semi")))
            for df in sides
        ]
        pairs = _compare_directly(*direct, "bundle", max_distance)
        pairs = pairs.union(_compare_by_segments(*indexed, max_distance))
    low_memberships = low_df.select("bundle", "low_id", "group").distinct()
    group_pairs = lookup(pairs, low_memberships, ["bundle", "low_id"], "inner")
    return group_pairs.join(high_df, ["group", "high_id"], "left_semi").drop("bundle")


def _compare_by_segments(
    low_df: DataFrame, high_df: DataFrame, max_distance: int
) -> DataFrame:
    candidates = tiled_join(
        low_df.withColumn(
            "segment",
            _explode_segment_hashes(
                "low_text", max_distance, _index_segment_specs(max_distance)
            ),
        ),
        high_df.withColumn(
            "segment",
            _explode_segment_hashes(
                "high_text", max_distance, _probe_segment_specs(max_distance)
            ),
        ),
        ["bundle", "segment"],
    )
    return _verify_candidates(candidates, "bundle", max_distance).distinct()


def _with_character_sets(texts: DataFrame) -> DataFrame:
    """Add ``length`` and 64-bit masks of the characters seen at least ``once`` and ``twice``."""
    bits = "transform(regexp_extract_all(text, '(?s).', 0), c -> shiftleft(1L, ascii(c) % 64))"
    initial = "named_struct('once', 0L, 'twice', 0L)"
    merge = (
        "named_struct('once', seen.once | bit, 'twice', seen.twice | seen.once & bit)"
    )
    masks = f"aggregate({bits}, {initial}, (seen, bit) -> {merge})"
    return texts.selectExpr(
        "id", "text", "length(text) AS length", f"inline(array({masks}))"
    )


def _verify_candidates(candidates: DataFrame, key: str, max_distance: int) -> DataFrame:
    def distance_lower_bound(source: str, target: str) -> Column:
        """Count a replacement or deletion per surplus character, plus insertions for added length."""
        return F.expr(
            f"bit_count({source}_once & ~{target}_once) "
            f"+ bit_count({source}_twice & ~{target}_twice) "
            f"+ greatest({target}_length - {source}_length, 0)"
        )

    return (
        candidates.filter(distance_lower_bound("low", "high") <= max_distance)
        .filter(distance_lower_bound("high", "low") <= max_distance)
        .filter("low_id < high_id")
        .withColumn("distance", F.levenshtein("low_text", "high_text", max_distance))
        .filter("distance >= 0")
        .select(key, "low_id", "high_id", "low_text", "high_text", "distance")
    )


def _index_segment_specs(max_distance: int) -> list[dict[str, int]]:
    return [
        {"excess": 0, "number": number, "shift": 0}
        for number in range(max_distance + 1)
    ]


def _probe_segment_specs(max_distance: int) -> list[dict[str, int]]:
    """List the offsets to probe for each segment of a text that is ``excess`` characters shorter.

    At least one intact segment has no more edits on either side than it has segments on that side.
    """
    return [
        {"excess": excess, "number": number, "shift": shift}
        for excess in range(-max_distance, max_distance + 1)
        for number in range(max_distance + 1)
        for shift in range(-number, number + 1)
        if abs(excess - shift) <= max_distance - number
    ]


def _explode_segment_hashes(
    text_col: str, max_distance: int, specs: list[dict[str, int]]
) -> Column:
    """Emit one row per distinct hash of indexed text length, segment number and segment content."""

    def hash_segment(spec: Column) -> Column:
        length = F.length(text_col) - spec["excess"]
        start, end = (
            (length * number / (max_distance + 1)).cast("int")
            for number in (spec["number"], spec["number"] + 1)
        )
        content = F.substr(text_col, start + spec["shift"] + 1, end - start)
        return F.xxhash64(length, spec["number"], content)

    spec_array = constant_array(specs, "struct<excess: int, number: int, shift: int>")
    return F.explode(F.array_distinct(F.transform(spec_array, hash_segment)))
