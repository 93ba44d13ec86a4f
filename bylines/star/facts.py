"""Fact tables built from the resolved collaborations.

Inputs are joined on ``article_sid`` only, so tables bucketed by that key avoid a shuffle.
Input IDs may be ``packed``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bylines.functions.identifiers import (
    UNKNOWN,
    unknown_if_null,
    surrogate_id,
    null_if_unknown,
)
from bylines.metrics.citations import (
    CITATION_COLUMNS,
    NORMALIZED_COLUMNS,
    with_citations,
    with_normalized_citations,
)
from bylines.metrics.novelty import NEW_COLLABORATION_FLAGS
from bylines.operators.joins import lookup
from bylines.operators.packing import packed, unpacked
from bylines.staging.authors import AUTHORSHIP_KEY, COLLABORATION_TYPE_FLAGS
from bylines.star.bands import authorship_bands

# Earlier articles count towards history, but their coverage is too sparse to analyse directly.
FIRST_YEAR = 2000


def authorship_measures(authorships: DataFrame, areas: DataFrame) -> DataFrame:
    """Add the measures shared by the collaboration and article fact tables.

    ``authorships`` must include experience columns and ``NEW_COLLABORATION_FLAGS``. The flags are
    set to false if the author or institution is unknown, since novelty cannot be determined.
    """
    is_known = (F.col("author_sid") != UNKNOWN) & (F.col("institution_sid") != UNKNOWN)
    masked = authorships.withColumns(
        {flag: F.col(flag) & is_known for flag in NEW_COLLABORATION_FLAGS}
    )
    measures = with_normalized_citations(with_citations(masked), areas)
    return measures.fillna(0, CITATION_COLUMNS + NORMALIZED_COLUMNS)


def group_seekers_by_article(seeking_flags: DataFrame) -> DataFrame:
    """Collect experience-seeking authors into ``seeker_sids`` for each article that has any."""
    seeker_sids = F.collect_list("author_sid").alias("seeker_sids")
    return seeking_flags.filter("is_seeking").groupBy("article_sid").agg(seeker_sids)


def fact_collaboration(
    measures: DataFrame, seekers: DataFrame, durations: DataFrame, articles: DataFrame
) -> DataFrame:
    """Build one row per article, author and institution, with bands, citations and flags."""
    return (
        measures.join(seekers, "article_sid", "left")
        .withColumn("is_seeking", F.array_contains("seeker_sids", F.col("author_sid")))
        .join(durations, "article_sid", "left")
        .join(articles.select("article_sid", "is_relevant"), "article_sid", "left")
        .fillna(False, ["is_seeking", "is_relevant"])
        .transform(unpacked)
        .select(
            *AUTHORSHIP_KEY,
            unknown_if_null("research_area_sid").alias("research_area_sid"),
            *authorship_bands(),
            "publication_date",
            "article_citations",
            "author_citations",
            "institution_citations",
            "normalized_article_citations",
            "normalized_author_citations",
            "normalized_institution_citations",
            *COLLABORATION_TYPE_FLAGS,
            "is_new_author_collaboration",
            _mask_flag("is_new_institution_collaboration", F.col("is_external")),
            "is_relevant",
            _mask_flag("is_first_author", F.col("author_sid") != UNKNOWN),
            "is_seeking",
            surrogate_id(*AUTHORSHIP_KEY).alias("pk_collaboration"),
        )
    )


def fact_article(
    measures: DataFrame,
    novelty: DataFrame,
    durations: DataFrame,
    rates: DataFrame,
    cited_counts: DataFrame,
) -> DataFrame:
    """Build one row per article since ``FIRST_YEAR``, with team features and outcome metrics."""
    team_measures = _aggregate_team_measures(
        measures.filter(F.year("publication_date") >= FIRST_YEAR)
    )
    joined = (
        team_measures.join(novelty, "article_sid", "left")
        .join(durations, "article_sid", "left")
        .join(cited_counts, "article_sid", "left")
        .withColumn("author_sid", F.col("lead.author_sid"))
    )
    features = lookup(packed(joined), packed(rates), ["author_sid"]).selectExpr(
        "article_sid",
        "publication_date",
        "novelty_index",
        "collaboration_duration",
        "collaboration_rate AS lead_collaboration_rate",
        "lead.previous_article_count AS lead_previous_article_count",
        "lead.previous_member_count AS lead_previous_member_count",
        "avg_previous_article_count",
        "avg_previous_member_count",
        "avg_author_citations",
        "avg_normalized_author_citations",
        *NEW_COLLABORATION_FLAGS,
        "author_count",
        "institution_count",
        *COLLABORATION_TYPE_FLAGS,
        "article_citations",
        "normalized_article_citations",
        "cited_member_count",
        "collaboration_continuation",
    )
    return (
        unpacked(features)
        .fillna(0)
        .withColumn("pk_article", surrogate_id("article_sid"))
    )


def fact_collaboration_novelty(
    collaborations: DataFrame, novelty: DataFrame
) -> DataFrame:
    """Build one row per article and institution, for articles with a non-null novelty index."""
    key_columns = ("article_sid", "institution_sid")
    return (
        packed(collaborations)
        .select(*key_columns, "publication_date")
        .distinct()
        .join(packed(novelty).filter("novelty_index IS NOT NULL"), "article_sid")
        .transform(unpacked)
        .select(*key_columns, "novelty_index", "publication_date")
        .withColumn("pk_collaboration_novelty", surrogate_id(*key_columns))
    )


def fact_author_collaborativeness(ranked_rates: DataFrame) -> DataFrame:
    """Return each productive author's collaboration rate and percentile, with a surrogate key."""
    return ranked_rates.withColumn(
        "pk_author_collaborativeness", surrogate_id("author_sid")
    )


def _mask_flag(flag: str, condition: Column) -> Column:
    return (F.col(flag) & condition).alias(flag)


def _aggregate_team_measures(measures: DataFrame) -> DataFrame:
    """Aggregate measures per article, grouping by author first to avoid double counting."""
    article_columns = ("article_sid", "publication_date", *COLLABORATION_TYPE_FLAGS)
    experience_columns = ("previous_article_count", "previous_member_count")
    article_measures = ("article_citations", "normalized_article_citations")
    author_measures = ("author_citations", "normalized_author_citations")
    flag_aggs = [F.bool_or(flag).alias(flag) for flag in NEW_COLLABORATION_FLAGS]
    institutions = F.array_distinct(F.flatten(F.collect_list("institutions")))
    return (
        measures.groupBy(*article_columns, "author_sid", *experience_columns)
        .agg(
            *flag_aggs,
            *(
                F.sum(column).alias(column)
                for column in article_measures + author_measures
            ),
            F.bool_or("is_first_author").alias("is_lead"),
            F.collect_list(null_if_unknown("institution_sid")).alias("institutions"),
        )
        .groupBy(*article_columns)
        .agg(
            *flag_aggs,
            *(F.sum(column).alias(column) for column in article_measures),
            # Divide the mean by the author count again to get a per-author share.
            *(
                (F.avg(column) / F.count("*")).alias(f"avg_{column}")
                for column in author_measures
            ),
            *(F.avg(column).alias(f"avg_{column}") for column in experience_columns),
            F.min(
                F.when(F.col("is_lead"), F.struct("author_sid", *experience_columns))
            ).alias("lead"),
            F.count(null_if_unknown("author_sid")).alias("author_count"),
            F.size(institutions).cast("bigint").alias("institution_count"),
        )
    )
