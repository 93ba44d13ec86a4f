"""Cross-institution collaboration rates of authors with at least ``MIN_AUTHORSHIPS`` authorships."""

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bylines.functions.arrays import constant_array
from bylines.operators.joins import lookup
from bylines.sources.scratch import materialize

MIN_AUTHORSHIPS = 10
MIN_RATE, MAX_RATE = 0.01, 0.99

_RATE_BUCKETS = 1_000
_NUM_QUANTILES = 400


def collaboration_rates(authorships: DataFrame) -> DataFrame:
    """Return each eligible author's external articles per authorship, clamped to the rate bounds."""
    external_article = F.when(F.col("is_external"), F.col("article_sid"))
    rate = F.col("external_count") / F.col("publication_count")
    return (
        authorships.groupBy("author_sid")
        .agg(
            F.count("*").alias("publication_count"),
            F.count_distinct(external_article).alias("external_count"),
        )
        .filter(F.col("publication_count") >= MIN_AUTHORSHIPS)
        .withColumn(
            "collaboration_rate",
            F.least(F.greatest(rate, F.lit(MIN_RATE)), F.lit(MAX_RATE)),
        )
    )


def ranked_rates(authorships: DataFrame) -> DataFrame:
    """Return ``collaboration_rates`` with exact percentiles. Equal rates get the same percentile.

    Rates are binned into a fixed number of buckets. A histogram gives the number of authors in
    lower buckets, so only the distinct rates within each bucket have to be sorted.
    """
    author_rates = materialize(collaboration_rates(authorships))
    bucket = (F.col("collaboration_rate") * _RATE_BUCKETS).cast("int")
    histogram = dict(author_rates.groupBy(bucket).count().collect())
    *bucket_offsets, total = accumulate(
        (histogram.get(b, 0) for b in range(_RATE_BUCKETS)), initial=0
    )

    bucket_window = Window.partitionBy(bucket).orderBy("collaboration_rate")
    rank_in_bucket = F.sum("count").over(bucket_window) - F.col("count")
    global_rank = (
        F.get(constant_array(bucket_offsets, "bigint"), bucket) + rank_in_bucket
    )
    percentiles = (
        author_rates.groupBy("collaboration_rate")
        .count()
        .withColumn("rate_percentile", (global_rank + 1) / total)
    )
    return lookup(
        author_rates, percentiles, ["collaboration_rate"], "inner"
    ).selectExpr(
        *author_rates.columns,
        "rate_percentile",
        "rate_percentile >= 0.5 AS is_more_collaborative",
    )


def approx_rate_percentiles(authorships: DataFrame) -> DataFrame:
    """Return collaboration rates with approximate percentiles, using a quantile sketch to avoid a join."""
    author_rates = materialize(
        collaboration_rates(authorships).select("author_sid", "collaboration_rate")
    )
    midpoints = [(step + 0.5) / _NUM_QUANTILES for step in range(_NUM_QUANTILES)]
    quantiles = author_rates.approxQuantile(
        "collaboration_rate", midpoints, 1 / _NUM_QUANTILES
    )
    lower_quantiles = F.filter(
        constant_array(quantiles, "double"), lambda q: q < F.col("collaboration_rate")
    )
    return author_rates.withColumn(
        "approx_percentile", F.size(lower_quantiles) / _NUM_QUANTILES
    )
