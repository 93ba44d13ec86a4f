"""Scalable substring and edit-distance joins between texts and patterns.

A text that contains a pattern also contains all of the pattern's character n-grams. Each pattern is
therefore indexed by its n-gram with the lowest document frequency, that n-gram is used as the join
key, and the resulting candidate pairs are verified. A single edit affects at most one of a set of
non-overlapping n-grams, so a pattern that allows k edits is indexed by k + 1 such n-grams.

Inputs are read from the ``text`` and ``pattern`` columns. Both may contain duplicates or nulls.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bylines.operators.joins import lookup, spread, tiled_join
from bylines.operators.key_sets import KeySet
from bylines.operators.ranking import top_per_key
from bylines.sources.scratch import materialize


def substring_join(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the distinct pairs where ``pattern`` is a literal substring of ``text``."""
    return ngram_candidates(texts, patterns, edits=0, longest=8).filter(
        F.contains("text", "pattern")
    )


def edit_distance_join(
    texts: DataFrame, patterns: DataFrame, max_distance: int
) -> DataFrame:
    """Return distinct pairs whose full ``text`` is within ``max_distance`` edits of ``pattern``."""
    candidates = ngram_candidates(texts, patterns, max_distance, longest=4)
    distance = F.levenshtein("text", "pattern", max_distance)
    return (
        candidates.withColumn("distance", distance).filter("distance >= 0").distinct()
    )


def ngram_candidates(
    texts: DataFrame, patterns: DataFrame, edits: int, longest: int
) -> DataFrame:
    """Return candidate pairs where the text contains one of the pattern's rarest n-grams.

    N-grams are at most ``longest`` characters long.
    """
    texts = materialize(spread(texts.select("text").dropna().distinct(), "text"))
    width = F.least(F.expr(f"int(length(pattern) DIV {edits + 1})"), F.lit(longest))
    patterns = materialize(
        patterns.select("pattern", width.alias("width")).dropna().distinct()
    )
    widths = [width for (width,) in patterns.select("width").distinct().collect()] or [
        longest
    ]
    distinct_ngrams = F.array_distinct(F.concat(*map(_text_ngrams, widths)))
    text_ngrams = texts.select("text", F.explode_outer(distinct_ngrams).alias("gram"))

    step = "greatest(width, 1)" if edits else "1"
    start_positions = F.explode(
        F.expr(f"sequence(1, length(pattern) - width + 1, {step})")
    )
    ngram = F.substr("pattern", "start", "width")
    pattern_ngrams = patterns.withColumn("start", start_positions).withColumn(
        "gram", ngram
    )
    doc_freqs = (
        KeySet.of(pattern_ngrams.select("gram"))
        .narrow(text_ngrams.select("gram"))
        .groupBy("gram")
        .count()
    )
    ngrams_with_freq = lookup(pattern_ngrams, doc_freqs, ["gram"]).fillna({"count": 0})
    rarest_ngrams = top_per_key(
        ngrams_with_freq, ["pattern"], ["count", "start"], edits + 1, "rank"
    )
    pattern_index = materialize(
        rarest_ngrams.filter("count > 0").select("gram", "pattern")
    )

    probe_ngrams = materialize(
        KeySet.of(pattern_index.select("gram")).narrow(text_ngrams)
    )
    return tiled_join(probe_ngrams, pattern_index, ["gram"]).select("text", "pattern")


def _text_ngrams(width: int) -> Column:
    return F.regexp_extract_all("text", F.lit(f"(?s)(?=(.{{{width}}}))"))
