"""Member publications missed by exact affiliation matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bylines.identity.employment import with_employers
from bylines.operators.joins import lookup
from bylines.staging.members import Members

# Allows a typo and a missing accent. At about four edits, other universities start to match.
MAX_TYPOS = 2


def find_near_matches(matches: DataFrame, matcher: Members) -> DataFrame:
    """Find unmatched affiliations that fuzzy-match a member within ``MAX_TYPOS`` edits.

    ``matches`` has one row per distinct affiliation, so repeated values are compared only once.
    """
    unmatched = matches.filter("NOT is_member").select(
        "affiliation_name", "article_count"
    )
    near_matches = matcher.with_near_member(unmatched, "affiliation_name", MAX_TYPOS)
    return near_matches.select(
        "affiliation_name", "distance", "member_sid", "article_count"
    )


def find_articles_claimed_by_staff(
    external_articles: DataFrame, claims: DataFrame, spans: DataFrame
) -> DataFrame:
    """Find external articles claimed by researchers affiliated with a member at publication.

    Return one row per article and member, with the number of claimants in ``researcher_count``.
    """
    claimants = claims.select(F.md5("orcid_id").alias("author_sid"), "article_doi")
    dates = external_articles.select("article_doi", "publication_date")
    return (
        with_employers(lookup(claimants, dates, ["article_doi"], "inner"), spans)
        .filter(F.isnotnull("employer_sid"))
        .groupBy(
            "article_doi",
            F.col("employer_sid").alias("institution_sid"),
            "publication_date",
        )
        .agg(F.count("*").alias("researcher_count"))
    )
