"""Authorships, author names and affiliations of member articles.

A member article always has authors, so the array is exploded with the ``_outer`` generators. For
non-outer generators, Spark infers a filter on the array size, which evaluates the array twice.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bylines.functions.identifiers import UNKNOWN, is_member
from bylines.operators.joins import lookup
from bylines.operators.packing import packed, unpacked
from bylines.operators.pairs import explode_pairs
from bylines.staging.members import Members

AUTHORSHIP_KEY = ("article_sid", "author_sid", "institution_sid")
COLLABORATION_TYPE_FLAGS = (
    "is_sole",
    "is_internal",
    "is_external",
    "is_member_collaboration",
)


def author_affiliations(articles: DataFrame, matcher: Members) -> DataFrame:
    """Return one row per author entry and distinct affiliation name (null if there is none)."""
    author_entries = articles.select(
        "*", F.posexplode_outer("authors").alias("author_index", "author")
    )
    affiliation_name = F.explode_outer(F.array_distinct("author.affiliations"))
    affiliations = author_entries.withColumn("affiliation_name", affiliation_name)
    return matcher.with_member(affiliations, "affiliation_name").select(
        "article_doi",
        "article_sid",
        "author_index",
        "author.author_full_name",
        "author.orcid_id",
        "author.is_authenticated",
        "author.author_sid",
        "affiliation_name",
        "member_sid",
        "cited_count",
        "publication_date",
        "index_date",
    )


def affiliation_matches(versions: DataFrame, matcher: Members) -> DataFrame:
    """Return each distinct affiliation name with its matched member and article count."""
    affiliations = F.array_distinct(F.array_compact("affiliations"))
    article_counts = (
        versions.select(
            "article_doi", F.explode(affiliations).alias("affiliation_name")
        )
        .groupBy("affiliation_name")
        .agg(F.count_distinct("article_doi").alias("article_count"))
    )
    return matcher.with_member(article_counts, "affiliation_name").selectExpr(
        "affiliation_name",
        "member_sid",
        "member_sid IS NOT NULL AS is_member",
        "article_count",
    )


def author_names(articles: DataFrame) -> DataFrame:
    """Return each author's distinct name variants with the ORCID ID listed for each."""
    author_entries = articles.select(F.inline_outer("authors"))
    return unpacked(
        packed(author_entries)
        .select("author_sid", "author_full_name", "orcid_id")
        .distinct()
    )


def with_collaboration_type(articles: DataFrame) -> DataFrame:
    """Add ``author_sids`` (sorted), ``institution_sids`` and the ``COLLABORATION_TYPE_FLAGS``.

    Placeholder IDs for unknown and non-member authors and institutions count like any other ID.
    """
    has_multiple_authors = F.size("author_sids") > 1
    has_multiple_institutions = F.size("institution_sids") > 1
    has_multiple_members = F.size(F.filter("institution_sids", is_member)) > 1
    id_columns = {
        "author_sids": distinct_author_ids(with_nameless=True),
        "institution_sids": F.array_distinct(F.flatten("authors.institution_sids")),
    }
    flag_columns = {
        "is_sole": ~has_multiple_authors,
        "is_internal": has_multiple_authors & ~has_multiple_institutions,
        "is_external": has_multiple_authors & has_multiple_institutions,
        "is_member_collaboration": has_multiple_authors & has_multiple_members,
    }
    return articles.withColumns(id_columns).withColumns(flag_columns)


def build_authorships(articles: DataFrame) -> DataFrame:
    """Build one row per distinct article, author and institution, with the collaboration type."""

    def build_author_institution_pairs(author: Column) -> Column:
        author_sid = author["author_sid"].alias("author_sid")
        return F.transform(
            author["institution_sids"],
            lambda sid: F.struct(author_sid, sid.alias("institution_sid")),
        )

    is_first_author = (
        F.col("author_sid") == F.col("first.author_sid")
    ) & F.array_contains("first.institution_sids", F.col("institution_sid"))
    return (
        with_collaboration_type(articles)
        .withColumn("first", F.get("authors", 0))
        .select(
            "*",
            F.inline(
                F.array_distinct(
                    F.flatten(F.transform("authors", build_author_institution_pairs))
                )
            ),
        )
        .withColumn("is_first_author", is_first_author)
        .select(
            *AUTHORSHIP_KEY,
            "publication_date",
            "cited_count",
            *COLLABORATION_TYPE_FLAGS,
            "is_first_author",
        )
    )


def diff_authorships(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the authorships that differ, with their new values, or their old values if removed.

    ``change_kind`` is "added", "removed" or "changed" (same key, different values).
    """
    values = F.struct(
        *(column for column in after.columns if column not in AUTHORSHIP_KEY)
    )
    old = packed(before).select(*AUTHORSHIP_KEY, values.alias("old"))
    new = packed(after).select(*AUTHORSHIP_KEY, values.alias("new"))
    change_kind = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    return unpacked(
        old.join(new, list(AUTHORSHIP_KEY), "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            *AUTHORSHIP_KEY,
            f"{change_kind} AS change_kind",
            "coalesce(new, old) AS shown",
        )
        .select(*AUTHORSHIP_KEY, "change_kind", "shown.*")
    )


def filter_named_authors(df: DataFrame) -> DataFrame:
    """Drop rows with the ``UNKNOWN`` placeholder ID shared by all unnamed authors."""
    return df.filter(F.col("author_sid") != UNKNOWN)


def distinct_author_ids(with_nameless: bool) -> Column:
    """Return the sorted, distinct IDs of an article's ``authors``."""
    sids = F.sort_array(F.array_distinct("authors.author_sid"))
    return sids if with_nameless else F.array_remove(sids, UNKNOWN)


def select_teams(articles: DataFrame, with_nameless: bool) -> DataFrame:
    """Select each article's sorted, distinct author IDs as ``team``."""
    return articles.select(distinct_author_ids(with_nameless).alias("team"))


def build_coauthor_edges(teams: DataFrame) -> DataFrame:
    """Build the distinct pairs ``author_sid_a < author_sid_b`` from the sorted ``team`` arrays."""
    # Deduplicate first, so that a team shared by many articles is exploded only once.
    pairs = explode_pairs(teams.select("team").distinct(), "team")
    return pairs.selectExpr("low AS author_sid_a", "high AS author_sid_b").distinct()


def join_author_names(edges: DataFrame, names: DataFrame) -> DataFrame:
    """Return one row per edge and combination of its two authors' name variants."""
    edges = packed(edges)
    name_variants = packed(names).select("author_sid", "author_full_name")
    for side in "ab":
        side_names = name_variants.distinct().toDF(f"author_sid_{side}", f"name_{side}")
        edges = lookup(edges, side_names, [f"author_sid_{side}"], "inner")
    return unpacked(edges).select("author_sid_a", "author_sid_b", "name_a", "name_b")
