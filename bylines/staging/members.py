"""Match the alliance's member institutions in free text.

A text matches a member if it contains the member's official or pretty name, ignoring case. The
strategy depends on the size of the member table. A small table is compiled into column expressions,
which avoids a join and a shuffle. A large one stays a DataFrame and is joined to the distinct texts.
"""

import itertools
import os
import zlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bylines.functions.arrays import constant_array
from bylines.operators.containment import substring_join, edit_distance_join
from bylines.operators.joins import broadcast_if_small, lookup
from bylines.sources.scratch import materialize, materialize_with_count

# Maps a text column to the smallest matching member ID, or null if there is no match.
Matcher = Callable[[Column], Column]

# Maximum total length of IDs and names to inline in a query plan (a few thousand members).
MAX_COMPILED_CHARACTERS = 250_000


class Members:
    """Match texts against ``institutions``. The join-based strategy scans its input twice.

    Attributes:
        digest: Checksum that changes whenever a member ID or name changes.
        sids: Sorted member IDs, or None if there are too many members to compile.
    """

    def __init__(self, institutions: DataFrame):
        names = F.array(F.lower("institution_name"), F.lower("pretty_name"))
        patterns = institutions.select("institution_sid", F.explode(names)).toDF(
            "sid", "pattern"
        )
        digest = F.sum(F.xxhash64("sid", "pattern").cast("decimal(19)")).cast("string")
        total_length = F.coalesce(
            F.sum(F.length("sid") + F.length("pattern")), F.lit(0)
        )
        char_count, self.digest = patterns.agg(total_length, digest).first()
        self._names = patterns.groupBy("pattern").agg(F.min("sid").alias("sid"))
        self._compiled = self.sids = None
        if char_count <= MAX_COMPILED_CHARACTERS:
            pattern_rows = sorted(patterns.collect())
            self._compiled = _CompiledNames(pattern_rows)
            self.sids = list(dict(pattern_rows))

    def with_member(self, df: DataFrame, text: Column | str) -> DataFrame:
        """Add ``member_sid``: the smallest member ID matching ``text``, or null if none match."""
        if self._compiled:
            return df.withColumn("member_sid", self._compiled.named_in(text))
        matches = substring_join(df.select(F.lower(text).alias("text")), self._names)
        by_text = lookup(matches, self._names, ["pattern"]).groupBy(
            F.md5("text").alias("_text")
        )
        sids_with_count = materialize_with_count(
            by_text.agg(F.min("sid").alias("member_sid"))
        )
        return _join_lookup(
            df, F.md5(F.lower(text)), broadcast_if_small(*sids_with_count)
        )

    def with_matches(
        self,
        df: DataFrame,
        name: str,
        texts: Column | str,
        builder: Callable[[Matcher], Column],
    ) -> DataFrame:
        """Set column ``name`` by calling ``builder`` with a matcher for the ``texts`` array."""
        if self._compiled:
            return df.withColumn(name, builder(self._compiled.named_in))
        key = F.md5(F.to_json(texts))
        entries = df.select(
            key.alias("_list"), F.explode_outer(texts).alias("entry")
        ).distinct()
        matched = self.with_member(materialize(entries), "entry").dropna()
        matched, count = materialize_with_count(matched)
        sid_map = F.map_from_entries(F.collect_list(F.struct("entry", "member_sid")))
        by_list = broadcast_if_small(
            matched.groupBy("_list").agg(sid_map.alias("_matches")), count
        )
        column = builder(lambda text: F.try_element_at("_matches", text))
        return _join_lookup(df, key, by_list).withColumn(name, column).drop("_matches")

    def with_near_member(
        self, df: DataFrame, text: str, max_distance: int
    ) -> DataFrame:
        """Return rows where a segment of ``text`` is within ``max_distance`` edits of a name.

        Segments are split on commas and semicolons and compared in full. Adds the minimum edit
        ``distance`` and the matching ``member_sid``, breaking ties by smallest ID.
        """
        segments = F.transform(
            F.split(F.lower(text), "[,;]"), lambda segment: F.trim(segment)
        )
        if self._compiled:
            sorted_matches = self._compiled.near(segments, max_distance)
            return df.select("*", F.inline(F.slice(sorted_matches, 1, 1)))
        entries = materialize(
            df.select(text, F.explode(segments)).toDF("whole", "text")
        )
        matches = lookup(
            edit_distance_join(entries, self._names, max_distance),
            self._names,
            ["pattern"],
        )
        best_match = F.min(
            F.struct("distance", F.col("sid").alias("member_sid"))
        ).alias("closest")
        by_text = (
            lookup(entries, matches, ["text"], "inner").groupBy("whole").agg(best_match)
        )
        return lookup(
            df, by_text.selectExpr(f"whole AS {text}", "closest.*"), [text], "inner"
        )


class _CompiledNames:
    """Sorted (ID, name) pairs compiled into a trie, so match time barely grows with their count."""

    def __init__(self, named: list[tuple[str, str]]):
        name_variants = [{"sid": sid, "name": name} for sid, name in named]
        self._spellings = constant_array(
            name_variants, "struct<sid: string, name: string>"
        )

        # Only the longest name matches at each position, so use the smallest ID among its prefixes.
        sid_by_name = {name: sid for sid, name in reversed(named)}
        buckets: list[dict[str, str]] = [{} for _ in range(len(sid_by_name) + 1)]
        for name, sid in sid_by_name.items():
            min_sid = min(
                sid_by_name.get(name[:end], sid) for end in range(len(name) + 1)
            )
            buckets[zlib.crc32(name.encode()) % len(buckets)][name] = min_sid
        self._buckets = constant_array(buckets, "map<string, string>")
        self._pattern = f"(?=({_build_trie_regex(sorted(sid_by_name))}))"

    def named_in(self, text: Column | str) -> Column:
        def lookup_sid(name: Column) -> Column:
            return F.get(
                self._buckets, (F.crc32(name) % F.size(self._buckets)).cast("int")
            )[name]

        names = F.regexp_extract_all(F.lower(text), F.lit(self._pattern))
        return F.array_min(F.transform(names, lookup_sid))

    def near(self, segments: Column, max_distance: int) -> Column:
        """Return the ``distance`` and ``member_sid`` of all fuzzy matches, closest first."""

        def score_candidates(segment: Column) -> Column:
            def has_similar_length(member: Column) -> Column:
                return (
                    F.abs(F.length(segment) - F.length(member["name"])) <= max_distance
                )

            def score_member(member: Column) -> Column:
                distance = F.levenshtein(segment, member["name"])
                return F.struct(
                    distance.alias("distance"), member["sid"].alias("member_sid")
                )

            return F.transform(
                F.filter(self._spellings, has_similar_length), score_member
            )

        candidates = F.flatten(F.transform(segments, score_candidates))
        return F.sort_array(
            F.filter(candidates, lambda match: match["distance"] <= max_distance)
        )


def _join_lookup(df: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Join ``lookup_df`` where its first column equals ``key``, then drop the join key."""
    key_name = lookup_df.columns[0]
    return lookup(df.withColumn(key_name, key), lookup_df, [key_name]).drop(key_name)


def _build_trie_regex(names: list[str]) -> str:
    """Build a longest-match regex for ``names``, which must be sorted and distinct."""
    prefix = os.path.commonprefix(names)
    suffixes = [name.removeprefix(prefix) for name in names if name != prefix]
    branches = [
        _build_trie_regex(list(group))
        for _, group in itertools.groupby(suffixes, lambda s: s[0])
    ]
    literal = "".join(c if c.isalnum() else f"\\x{{{ord(c):x}}}" for c in prefix)
    return (
        f"{literal}(?:{'|'.join(branches)}){'?' * (prefix in names)}"
        if branches
        else literal
    )
