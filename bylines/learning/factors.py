"""Correlations between collaboration features and success metrics.

All columns are ranked together in long format. Only each column's distinct values are sorted, using
range partitioning, so no task holds an entire column or all rows of its most frequent value.
Moments are computed from one wide row per article and transformation, which avoids exploding value
pairs into rows.
"""

import itertools
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bylines.operators.joins import broadcast_if_small, lookup
from bylines.operators.running import with_prefix_sums
from bylines.sources.inline import inline_table
from bylines.sources.scratch import materialize, materialize_with_count

TARGETS = (
    "article_citations",
    "normalized_article_citations",
    "cited_member_count",
    "collaboration_continuation",
)
_NON_FEATURE_COLUMNS = ("article_sid", "publication_date", "pk_article", *TARGETS)

# Round to this precision so that floating-point error cannot break rank ties.
_DECIMALS = 9

# Maps each correlation column to its input: raw values, ranks or year-centered values.
_CORRELATION_INPUTS = {
    "correlation": "value",
    "rank_correlation": "rank",
    "within_year_correlation": "excess",
}


def compute_success_factors(article_fact: DataFrame) -> DataFrame:
    """Correlate every feature in the article fact table with each of the ``TARGETS``."""
    features = [
        column for column in article_fact.columns if column not in _NON_FEATURE_COLUMNS
    ]
    return compute_correlations(article_fact, features, TARGETS)


def compute_correlations(
    articles: DataFrame, features: Sequence[str], targets: Sequence[str]
) -> DataFrame:
    """Compute correlations per ``feature_name`` and ``target_name``, even if ``articles`` is empty.

    ``correlation`` is Pearson's and ``rank_correlation`` is Spearman's, using mean ranks for ties.
    ``within_year_correlation`` first subtracts the publication year's mean from each value, since
    older articles have had more time to accumulate impact. Each is null if the feature or target
    has zero variance. The input columns must not contain nulls.
    """
    input_cols = [*features, *targets]

    def to_double(name: str) -> Column:
        is_double = dict(articles.dtypes)[name] == "double"
        return F.round(name, _DECIMALS) if is_double else F.col(name).cast("double")

    columns = [f"measure{i}" for i in range(len(input_cols))]
    wide_df = articles.select(
        F.monotonically_increasing_id(),
        F.year("publication_date"),
        *map(to_double, input_cols),
    )
    wide_df = materialize(wide_df.toDF("article", "year", *columns))
    inputs = {
        "value": wide_df,
        "rank": _rank_columns(wide_df, columns),
        "excess": _center_by_year(wide_df, columns),
    }
    tagged_dfs = (
        df.select(F.lit(form).alias("form"), *columns) for form, df in inputs.items()
    )

    pairs = list(itertools.product(columns[: len(features)], columns[len(features) :]))
    stddevs = (
        F.expr(f"IF(min({x}) < max({x}), stddev_pop({x}), NULL) AS {x}")
        for x in columns
    )
    covariances = (F.expr(f"covar_pop({x}, {y}) AS {x}_{y}") for x, y in pairs)
    corr_sql = ", ".join(f"try_divide({x}_{y}, {x} * {y})" for x, y in pairs)
    pivot_exprs = (
        F.expr(f"max(IF(form = '{form}', ratio, NULL)) {alias}")
        for alias, form in _CORRELATION_INPUTS.items()
    )
    correlations = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("form")
        .agg(F.count("*").alias("size"), *stddevs, *covariances)
        .selectExpr("form", "size", f"posexplode(array({corr_sql})) AS (pair, ratio)")
        .groupBy("pair")
        .agg(F.max("size").alias("article_count"), *pivot_exprs)
    )
    pair_rows = [
        (i, *names) for i, names in enumerate(itertools.product(features, targets))
    ]
    schema = "pair int, feature_name string, target_name string"
    all_pairs = inline_table(articles.sparkSession, pair_rows, schema).join(
        correlations, "pair", "left"
    )
    return all_pairs.drop("pair").fillna({"article_count": 0})


def _rank_columns(wide_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each ``article`` with its rank in each of ``columns``, using mean ranks for ties."""
    long_df = wide_df.select(
        "article", F.posexplode(F.array(*columns)).alias("measure", "value")
    )
    ranked = lookup(
        long_df, _compute_mean_ranks(long_df), ["measure", "value"], "inner"
    )
    pivot_exprs = (
        F.expr(f"max(IF(measure = {i}, rank, NULL)) AS {x}")
        for i, x in enumerate(columns)
    )
    return ranked.repartition("article").groupBy("article").agg(*pivot_exprs)


def _compute_mean_ranks(long_df: DataFrame) -> DataFrame:
    value_counts = (
        long_df.groupBy("measure", "value")
        .count()
        .repartitionByRange("measure", "value")
    )
    partitioned = materialize(value_counts.withColumn("range", F.spark_partition_id()))
    cumulative = with_prefix_sums(
        partitioned, ["measure"], ["value"], F.col("range"), below=F.col("count")
    )
    ranks = cumulative.selectExpr("measure", "value", "below + (count + 1) / 2 AS rank")
    return broadcast_if_small(ranks, partitioned.count())


def _center_by_year(wide_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Subtract the yearly mean from each value, giving exactly 0 if a year's values are all equal."""
    means = (
        F.expr(f"IF(min({x}) < max({x}), avg({x}), min({x})) AS mean_{x}")
        for x in columns
    )
    yearly_means = broadcast_if_small(
        *materialize_with_count(wide_df.groupBy("year").agg(*means))
    )
    return lookup(wide_df, yearly_means, ["year"]).selectExpr(
        *(f"{x} - mean_{x} AS {x}" for x in columns)
    )
