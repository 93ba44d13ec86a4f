"""Counts each author's publications prior to an article, overall and in its research area."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bylines.operators.joins import lookup, spread
from bylines.operators.running import (
    HOT_KEY_THRESHOLD,
    flag_hot_keys,
    with_day_counts,
    with_prefix_sums,
)
from bylines.staging.authors import filter_named_authors

# Authors whose experience is more than this many standard deviations below their team's mean are
# flagged as topic seeking.
TOPIC_SEEKING_STDDEVS = 2


def contributions(
    authorships: DataFrame, hot_rows: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return one row per author and article, with the date and an ``is_hot`` flag for hot authors.

    The result is partitioned by article, so joining on that key needs no further shuffle.
    """
    author_articles = authorships.select(
        "author_sid", "article_sid", "publication_date"
    )
    flagged = flag_hot_keys(
        author_articles, author_articles.select("author_sid"), hot_rows
    )
    return spread(flagged, "article_sid").distinct()


def author_experience(
    authorships: DataFrame,
    names: DataFrame,
    claims: DataFrame,
    hot_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Count each author's member articles and ORCID works prior to each article.

    Both are unioned into one timeline. Member articles on the same day are ordered by id.
    A claimed work has an empty id and sorts first on the day after its publication date.
    """
    author_orcids = (
        filter_named_authors(names).select("author_sid", "orcid_id").dropna().distinct()
    )
    claimed_works = lookup(claims.dropna(), author_orcids, ["orcid_id"], "inner")
    empty_id_expr = (
        f"CAST('' AS {authorships.schema['article_sid'].dataType.simpleString()})"
    )
    timeline = (
        authorships.selectExpr(
            "author_sid", "publication_date AS day", "article_sid", "0 AS works"
        )
        .union(
            claimed_works.selectExpr(
                "author_sid", "date_add(publication_date, 1)", empty_id_expr, "1"
            )
        )
        .groupBy("author_sid", "day", "article_sid")
        .agg(F.sum("works").alias("works"))
    )
    is_article = F.col("article_sid") != ""
    # Many articles are dated only by year, so split skewed days into buckets by id prefix.
    bucket = F.when(F.col("is_hot"), F.struct("day", F.substring("article_sid", 1, 2)))
    counts = {
        "previous_member_count": is_article.cast("int"),
        "previous_article_count": F.col("works"),
    }
    flagged = flag_hot_keys(timeline, authorships.select("author_sid"), hot_rows)
    running_totals = with_prefix_sums(
        flagged, ["author_sid"], ["day", "article_sid"], bucket, **counts
    )
    return running_totals.filter(is_article).select(
        "author_sid", "article_sid", *counts
    )


def topic_seeking(
    authorships: DataFrame, areas: DataFrame, hot_rows: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Compare each author's prior co-authored article count in an article's area with the team mean."""
    area_contributions = contributions(
        authorships.filter("NOT is_sole"), hot_rows
    ).join(areas, "article_sid")
    partition_keys = ["author_sid", "research_area_sid"]
    running_counts = with_day_counts(
        area_contributions, partition_keys, "publication_date", F.col("is_hot")
    )

    # The outlier test is rearranged to use integer arithmetic, so rounding errors cannot affect ties.
    team_window = Window.partitionBy("article_sid")
    experience = F.col("earlier").cast("decimal(19, 0)")
    team_size = F.count("*").over(team_window)
    team_total = F.sum(experience).over(team_window)
    scaled_deviation = team_total - team_size * experience
    scaled_variance = (
        team_size * F.sum(experience * experience).over(team_window)
        - team_total * team_total
    )
    is_outlier = (
        scaled_deviation * scaled_deviation * (team_size - 1)
        > TOPIC_SEEKING_STDDEVS**2 * team_size * scaled_variance
    )
    return running_counts.select(
        "article_sid",
        "author_sid",
        F.col("earlier").alias("topic_experience"),
        F.avg("earlier").over(team_window).alias("avg_experience"),
        F.stddev_samp("earlier").over(team_window).alias("std_experience"),
        F.when(team_size > 1, (scaled_deviation > 0) & is_outlier).alias("is_seeking"),
    )
