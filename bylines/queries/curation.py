"""Data quality reports for curators of affiliations and author identities."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from bylines.curation import coverage, identities
from bylines.identity.shared_work import join_claims_to_names
from bylines.plans import tables
from bylines.plans.run import DEFAULT_AS_OF, Run
from bylines.staging.articles import FACT_FIELDS


def near_miss_affiliations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find affiliation strings at an edit distance of one or two from a member's name.

    Their articles are not credited to that member. Use ``article_count`` to prioritize fixes.
    """
    run = Run(spark, data_dir)
    return coverage.find_near_matches(
        run.plan(tables.match_affiliations), run.keep(tables.members)
    )


def overlooked_member_articles(
    spark: SparkSession, data_dir: str, as_of: datetime.date = DEFAULT_AS_OF
) -> DataFrame:
    """Find non-member articles claimed by someone employed at a member in the publication month."""
    run = Run(spark, data_dir, as_of)
    spans = run.plan(tables.affiliation_spans)
    non_member_df = run.keep(tables.current_articles).outside(FACT_FIELDS)
    return coverage.find_articles_claimed_by_staff(
        non_member_df, run.keep(tables.researcher_claims), spans
    )


def duplicate_researcher_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registry ids that are likely duplicates because they share a name and a claimed article.

    These ids tie during matching, so the researcher is counted once per id.
    """
    run = Run(spark, data_dir)
    claims = run.plan(tables.researcher_claims)
    profiles = run.plan(tables.researcher_profiles)
    return identities.find_duplicate_ids(join_claims_to_names(claims, profiles))


def shared_work_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shared-work match precision against the id in the byline, by edit distance."""
    return identities.compute_match_precision(
        tables.match_by_shared_work(Run(spark, data_dir))
    )


def resolution_effect(
    spark: SparkSession, data_dir: str, as_of: datetime.date = DEFAULT_AS_OF
) -> DataFrame:
    """Measure how author and employer resolution change each institution's articles and authors."""
    run = Run(spark, data_dir, as_of)
    tables.parse_people(run)
    resolved = run.plan(tables.resolved_collaborations)
    return identities.measure_resolution_effect(
        run.plan(tables.collaboration_flags), resolved
    )
