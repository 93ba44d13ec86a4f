"""Keyword frequency trends in the years before an article's publication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bylines.content.keywords import MIN_WORD_LENGTH, extract_top_keywords
from bylines.functions.text import words
from bylines.operators.joins import broadcast_if_small, lookup
from bylines.operators.key_sets import KeySet
from bylines.sources.scratch import materialize, materialize_with_count

SPAN_YEARS = 3


def compute_keyword_trends(texts: DataFrame, span_years: int = SPAN_YEARS) -> DataFrame:
    """Compute each article's mean ``keyword_trend`` over its ``trend_count`` non-null trends.

    ``texts`` has ``article_doi``, ``year`` and ``embedding_input``, and is read several times. A
    word's share is the fraction of a span's articles that contain it. Its trend is
    ``(recent - earlier) / (recent + earlier)``, using its shares in the ``span_years`` before the
    article's year and in the span before that. The trend is null if either span has no articles or
    neither contains the word. ``rising_keywords`` lists those with a positive trend, by TF-IDF rank.
    """
    top_keywords = extract_top_keywords(texts, texts).join(
        texts.select("article_doi", "year"), "article_doi"
    )
    ranked_word = F.posexplode_outer("keywords").alias("rank", "word")
    keywords = materialize(top_keywords.select("article_doi", "year", ranked_word))
    word = F.explode(F.array_distinct(words("embedding_input", MIN_WORD_LENGTH))).alias(
        "word"
    )
    occurrences = KeySet.of(keywords.select("word")).narrow(texts.select("year", word))
    totals, num_years = materialize_with_count(
        _count_by_span(texts.select("year"), span_years)
    )
    totals = broadcast_if_small(
        totals.toDF("year", "all_recent", "all_earlier"), num_years
    )
    with_counts = lookup(
        keywords, _count_by_span(occurrences, span_years), ["year", "word"]
    )
    with_counts = lookup(with_counts, totals, ["year"])

    # Cross-multiply to compare the shares as integers, so the sign of the trend is exact.
    recent = F.col("recent").cast("decimal(18)") * F.col("all_earlier")
    earlier = F.col("earlier").cast("decimal(18)") * F.col("all_recent")
    trend = F.try_divide(
        (recent - earlier).cast("double"), (recent + earlier).cast("double")
    )
    rising = F.collect_list(F.when(trend > 0, F.struct("rank", "word")))
    return with_counts.groupBy(F.md5("article_doi").alias("article_sid")).agg(
        F.count(trend).cast("int").alias("trend_count"),
        F.avg(trend).alias("keyword_trend"),
        F.sort_array(rising)["word"].alias("rising_keywords"),
    )


def _count_by_span(df: DataFrame, span_years: int) -> DataFrame:
    """Count rows per key in the ``recent`` and ``earlier`` spans preceding each ``year``."""
    is_recent = F.col("age") <= span_years
    count = F.col("count")
    return (
        df.groupBy(*df.columns)
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(1), F.lit(2 * span_years))))
        .withColumn("year", F.col("year") + F.col("age"))
        .groupBy(*df.columns)
        .agg(
            F.sum(F.when(is_recent, count).otherwise(0)).alias("recent"),
            F.sum(F.when(is_recent, 0).otherwise(count)).alias("earlier"),
        )
    )
