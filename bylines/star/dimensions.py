"""Dimension tables for articles, authors, institutions, research areas and dates."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bylines.functions.identifiers import OTHER, UNKNOWN, is_member, unknown_if_null
from bylines.sources.inline import inline_table
from bylines.staging.articles import BYLINE_FIELDS, DESCRIPTION_FIELDS
from bylines.staging.authors import COLLABORATION_TYPE_FLAGS, with_collaboration_type

FIRST_DAY = datetime.date(1970, 1, 1)
LAST_DAY = datetime.date(2034, 12, 31)

ENGLISH = "en"
OTHER_NAME = "Other Institutions"

DIM_ARTICLE_FIELDS = {
    **BYLINE_FIELDS,
    **{
        name: DESCRIPTION_FIELDS[name]
        for name in ("url", "title", "abstract", "reference_count")
    },
}


def dim_article(
    articles: DataFrame, languages: DataFrame, embeddings: DataFrame
) -> DataFrame:
    """Build the article dimension, including language and collaboration type.

    An article is *relevant* if it is in English and has an abstract or references.
    """
    embedding_flags = embeddings.selectExpr(
        "lower(doi) AS article_doi", "true AS has_embedding"
    ).distinct()
    is_english = F.col("language") == ENGLISH
    has_abstract = F.col("has_abstract")
    has_references = F.col("has_references")
    enriched = with_collaboration_type(articles).withColumns(
        {
            "has_abstract": F.isnotnull("abstract"),
            "has_references": F.isnotnull("reference_count"),
        }
    )
    return (
        enriched.join(
            languages.select("article_doi", "language"), "article_doi", "left"
        )
        .join(embedding_flags, "article_doi", "left")
        .fillna({"title": UNKNOWN, "language": UNKNOWN, "has_embedding": False})
        .select(
            "article_sid",
            "article_doi",
            "url",
            "title",
            "publication_date",
            "language",
            is_english.alias("is_english"),
            has_abstract,
            has_references,
            (has_abstract | has_references).alias("has_sufficient_text"),
            "has_embedding",
            *COLLABORATION_TYPE_FLAGS,
            (is_english & (has_abstract | has_references)).alias("is_relevant"),
        )
    )


def dim_author(
    authors: DataFrame, collaborations: DataFrame, rates: DataFrame
) -> DataFrame:
    """Build the dimension of resolved authors, with member affiliation and collaboration flags."""
    member_flags = collaborations.groupBy("author_sid").agg(
        F.bool_or(is_member(F.col("institution_sid"))).alias("is_member_author")
    )
    return (
        authors.join(member_flags, "author_sid", "left")
        .join(rates, "author_sid", "left")
        .select(
            "author_sid",
            unknown_if_null("orcid_id").alias("orcid_id"),
            unknown_if_null(F.nullif("author_full_name", F.lit(""))).alias(
                "author_full_name"
            ),
            "is_member_author",
            "is_more_collaborative",
        )
        .fillna(False)
    )


def dim_institution(institutions: DataFrame) -> DataFrame:
    """Build the institution dimension: members plus unknown and non-member placeholder rows."""
    other_row = {
        "institution_sid": OTHER,
        "institution_name": OTHER_NAME,
        "pretty_name": OTHER_NAME,
    }
    return _with_placeholders(institutions, {}, other_row)


def dim_research_area(research_areas: DataFrame) -> DataFrame:
    """Build the research area dimension, with hierarchy levels and a row for unknown areas."""
    levels = ("branch", "subbranch", "area")
    areas = research_areas.select(
        F.md5("area_code").alias("research_area_sid"),
        *(f"{level}_{suffix}" for level in levels for suffix in ("code", "name")),
    )
    return _with_placeholders(areas, {})


def dim_date(
    spark: SparkSession,
    first: datetime.date = FIRST_DAY,
    last: datetime.date = LAST_DAY,
) -> DataFrame:
    """Build the date dimension: one row per day, with month and week labels and sequence numbers.

    Weeks start on Sunday. Days before the first Sunday of the year fall in week 0.
    """
    offsets = spark.range(0, (last - first).days + 1, numPartitions=1)
    dates = offsets.select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("calendar_date")
    )
    year = F.year("calendar_date")
    month = F.month("calendar_date")
    week = ((F.dayofyear("calendar_date") + 7 - F.dayofweek("calendar_date")) / 7).cast(
        "int"
    )
    return dates.withColumns(
        {
            "calendar_year": year,
            "year_month": F.date_format("calendar_date", "yyyy MMMM"),
            "year_month_name": F.date_format("calendar_date", "yyyy MMMM"),
            "year_month_no": F.date_format("calendar_date", "yyyy MM"),
            "year_month_number": year * 12 + month - 1,
            "year_week_name": F.format_string("%d W%d", year, week),
            "year_week": F.format_string("%d %d", year, week),
            "year_week_number": year * 52 + week - 1,
        }
    )


def with_usage_count(
    dimension: DataFrame, references: DataFrame, name: str
) -> DataFrame:
    """Add column ``name`` with the number of times each dimension key appears in ``references``.

    The key must be the first column of ``dimension`` and the only column of ``references``.
    """
    key = dimension.columns[0]
    usage_counts = references.toDF(key).groupBy(key).agg(F.count("*").alias(name))
    return dimension.join(usage_counts, key, "left").fillna({name: 0})


def _with_placeholders(
    dimension: DataFrame, *placeholders: dict[str, str]
) -> DataFrame:
    """Append one row per placeholder, defaulting unspecified columns to ``UNKNOWN``."""
    rows = [
        [values.get(c, UNKNOWN) for c in dimension.columns] for values in placeholders
    ]
    schema = ", ".join(f"{column} string" for column in dimension.columns)
    return dimension.union(inline_table(dimension.sparkSession, rows, schema))
