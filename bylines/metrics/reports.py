"""Aggregate reports by institution, week, research area and publisher.

All reports are plain aggregations, so partial aggregation reduces skewed institution and publisher
keys before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bylines.functions.dates import UNKNOWN_DAY
from bylines.functions.identifiers import is_member, unknown_if_null, null_if_unknown
from bylines.metrics.novelty import TeamHistory
from bylines.operators.joins import broadcast_if_small, lookup
from bylines.sources.scratch import materialize
from bylines.staging.authors import COLLABORATION_TYPE_FLAGS, with_collaboration_type
from bylines.star.dimensions import FIRST_DAY, LAST_DAY, dim_date

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 sketch entries: counts below that are exact, and the standard error above is 0.8%.
_SKETCH_BITS = 14


def institution_years(articles: DataFrame) -> DataFrame:
    """Count articles, authors, collaboration types and citations per institution and year."""
    affiliated_authors = F.filter(
        "authors",
        lambda a: F.array_contains(a["institution_sids"], F.col("institution_sid")),
    )
    article_institutions = with_collaboration_type(articles).withColumn(
        "institution_sid", F.explode_outer("institution_sids")
    )
    type_counts = (
        F.count_if(_once_per_article(F.col(flag))).alias(
            f"{flag.removeprefix('is_')}_count"
        )
        for flag in COLLABORATION_TYPE_FLAGS
    )
    return (
        _explode_authors(article_institutions, affiliated_authors["author_sid"])
        .groupBy(
            "institution_sid", F.year("publication_date").alias("publication_year")
        )
        .agg(*_article_and_author_counts(), *type_counts, _citations())
    )


def publication_calendar(articles: DataFrame) -> DataFrame:
    """Count articles per week by collaboration type, including weeks with no articles.

    Covers the range of the date dimension, extended by whole years to include the earliest and
    latest articles. Any undated articles are grouped into an extra ``UNKNOWN`` row.
    """
    count_exprs = {"article_count": F.count("*")}
    count_exprs |= {
        f"{flag.removeprefix('is_')}_count": F.count_if(flag)
        for flag in COLLABORATION_TYPE_FLAGS
    }
    daily_counts = materialize(
        with_collaboration_type(articles)
        .groupBy(
            F.expr(f"nullif(publication_date, {UNKNOWN_DAY})").alias("calendar_date")
        )
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    date_bounds = daily_counts.agg(
        F.min("calendar_date"), F.max("calendar_date")
    ).first()
    years = [day.year for day in (FIRST_DAY, LAST_DAY, *date_bounds) if day]
    date_range = FIRST_DAY.replace(year=min(years)), LAST_DAY.replace(year=max(years))
    return (
        dim_date(articles.sparkSession, *date_range)
        .join(daily_counts, "calendar_date", "full")
        .groupBy(unknown_if_null("year_week_name").alias("year_week_name"))
        .agg(
            F.min("calendar_date").alias("first_day"),
            *(F.sum(c).alias(c) for c in count_exprs),
        )
        .fillna(0)
    )


def area_totals(
    articles: DataFrame, classifications: DataFrame, research_areas: DataFrame
) -> DataFrame:
    """Roll up articles, authors, external share and citations over the research area hierarchy."""
    hierarchy = broadcast_if_small(research_areas, research_areas.count())
    article_areas = lookup(classifications, hierarchy, ["area_code"], "inner")
    rollup_levels = F.expr(
        "stack(4, 'area', area_code, 'subbranch', subbranch_code, 'branch', branch_code, "
        "'all', 'all') AS (tree_level, node_code)"
    )
    article_nodes = (
        with_collaboration_type(articles)
        .join(article_areas, "article_doi")
        .select("*", rollup_levels)
    )
    external_share = F.avg(
        _once_per_article(F.col("is_external").cast("double"))
    ).alias("external_share")
    return (
        _explode_authors(article_nodes, F.col("author_sids"))
        .groupBy("tree_level", "node_code")
        .agg(*_article_and_author_counts(), external_share, _citations())
    )


def member_partnerships(authorships: DataFrame) -> DataFrame:
    """Compute joint article counts and average novelty per pair of member institutions and year."""
    history = TeamHistory.of(authorships)
    institution = F.col("institution_sid")
    collaborator = F.col("collaborator_institution_sid")
    article_years = authorships.select(
        "article_sid", F.year("publication_date").alias("publication_year")
    )
    cumulative_window = Window.partitionBy(institution, collaborator).orderBy(
        "publication_year"
    )
    return (
        history.institution_pairs()
        .filter(
            is_member(institution)
            & is_member(collaborator)
            & (institution < collaborator)
        )
        .join(history.novelty_index(), "article_sid")
        .join(article_years.distinct(), "article_sid")
        .groupBy(institution, collaborator, "publication_year")
        .agg(
            F.count("*").alias("article_count"),
            F.count_if(F.col("prior_count") == 0).alias("new_article_count"),
            F.avg("novelty_index").alias("avg_novelty"),
        )
        .withColumn("articles_to_date", F.sum("article_count").over(cumulative_window))
    )


def open_access_by_publisher(records: DataFrame, oa_responses: DataFrame) -> DataFrame:
    """Compute the open access share of each publisher's checked articles.

    An article is open access if any response for its DOI reports it as such.
    """
    oa_status = oa_responses.groupBy(F.lower("doi").alias("article_doi")).agg(
        F.bool_or("is_oa").alias("is_open")
    )
    return (
        records.select("publisher_id", "article_doi")
        .dropna()
        .distinct()
        .join(oa_status, "article_doi", "left")
        .groupBy("publisher_id")
        .agg(
            F.count("*").alias("article_count"),
            F.count("is_open").alias("checked_count"),
            F.count_if("is_open").alias("open_count"),
        )
        .withColumn("open_share", F.try_divide("open_count", "checked_count"))
    )


def publisher_sizes(versions: DataFrame) -> DataFrame:
    """Compute exact record counts and approximate distinct articles and authors per publisher.

    Uses theta sketches, whose estimates are unaffected by row order and duplicates.
    """

    def approx_distinct(value: Column) -> Column:
        return F.theta_sketch_estimate(F.theta_sketch_agg(value, _SKETCH_BITS))

    with_publisher = versions.filter(F.isnotnull("publisher_id"))
    return (
        _explode_authors(with_publisher, F.col("authors.author_sid"))
        .groupBy("publisher_id")
        .agg(
            F.count_if("is_first_row").alias("record_count"),
            approx_distinct(_once_per_article(F.col("article_sid"))).alias(
                "approx_articles"
            ),
            approx_distinct(null_if_unknown("author_sid")).alias("approx_authors"),
        )
    )


def citation_quantiles(articles: DataFrame) -> DataFrame:
    """Compute approximate ``QUANTILES`` of non-null article citation counts per institution."""
    quantiles = F.percentile_approx("cited_count", list(QUANTILES.values()))
    return (
        with_collaboration_type(articles)
        .filter(F.isnotnull("cited_count"))
        .withColumn("institution_sid", F.explode_outer("institution_sids"))
        .groupBy("institution_sid")
        .agg(
            F.count("*").alias("article_count"),
            *(
                quantiles[position].alias(name)
                for position, name in enumerate(QUANTILES)
            ),
        )
    )


def _explode_authors(articles: DataFrame, author_sids: Column) -> DataFrame:
    """Explode to one row per author and flag the first row of each article.

    This lets a single aggregation count both authors and, via ``_once_per_article``, articles.
    """
    exploded = articles.select(
        "*", F.posexplode_outer(author_sids).alias("position", "author_sid")
    )
    return exploded.withColumn("is_first_row", F.expr("coalesce(position, 0) = 0"))


def _once_per_article(value: Column) -> Column:
    return F.when(F.col("is_first_row"), value)


def _article_and_author_counts() -> list[Column]:
    return [
        F.count_if("is_first_row").alias("article_count"),
        F.count_distinct(null_if_unknown("author_sid")).alias("author_count"),
    ]


def _citations() -> Column:
    return F.coalesce(F.sum(_once_per_article(F.col("cited_count"))), F.lit(0)).alias(
        "citations"
    )
