"""Apply resolved identities and employment histories to authorships."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bylines.functions.identifiers import UNKNOWN, is_member
from bylines.identity.employment import with_employers
from bylines.operators.joins import lookup
from bylines.operators.packing import packed, unpacked
from bylines.staging.authors import AUTHORSHIP_KEY, COLLABORATION_TYPE_FLAGS


def with_identity(
    authorships: DataFrame, work_matches: DataFrame, component_matches: DataFrame
) -> DataFrame:
    """Resolve ``author_sid`` by shared work, falling back to its component, then the original id.

    The original id is kept as ``old_author_sid``. ``orcid_id`` comes from the match used, if any.
    """
    work_mapping = packed(work_matches).selectExpr(
        "article_sid", "old_author_sid", "struct(new_author_sid, orcid_id) AS by_work"
    )
    component_mapping = packed(component_matches).selectExpr(
        "old_author_sid", "struct(new_author_sid, orcid_id) AS by_component"
    )
    unresolved = packed(authorships).withColumnRenamed("author_sid", "old_author_sid")
    joined = unresolved.join(work_mapping, ["article_sid", "old_author_sid"], "left")
    identity = F.coalesce("by_work", "by_component")
    return unpacked(
        lookup(joined, component_mapping, ["old_author_sid"])
        .withColumn(
            "author_sid", F.coalesce(identity["new_author_sid"], "old_author_sid")
        )
        .withColumn("orcid_id", identity["orcid_id"])
        .drop("by_work", "by_component")
    )


def build_authors(resolved: DataFrame, names: DataFrame) -> DataFrame:
    """Build one row per author from the ``with_identity`` output, using their longest name."""
    name_by_length = F.struct(
        F.length("author_full_name").alias("length"), "author_full_name"
    )
    byline_authors = (
        packed(names)
        .withColumnRenamed("author_sid", "old_author_sid")
        .groupBy("old_author_sid")
        .agg(F.max("orcid_id").alias("own_id"), F.max(name_by_length).alias("spelling"))
    )
    mapping = (
        packed(resolved).select("old_author_sid", "author_sid", "orcid_id").distinct()
    )
    orcid_id = F.when(F.col("author_sid") != UNKNOWN, F.coalesce("orcid_id", "own_id"))
    return unpacked(
        lookup(mapping, byline_authors, ["old_author_sid"], "inner")
        .groupBy("author_sid")
        .agg(
            F.max(orcid_id).alias("orcid_id"),
            F.max("spelling")["author_full_name"].alias("author_full_name"),
        )
    )


def build_collaborations(resolved: DataFrame, spans: DataFrame) -> DataFrame:
    """Build resolved authorships, imputing unknown and non-member institutions from employment.

    These institutions are replaced by each member that employed the author in the month of
    publication, if any. Collaboration type flags keep their original values. ``resolved`` is read
    twice so that rows already at a member institution skip the shuffle for the join with ``spans``.
    """
    authorships = packed(resolved)
    is_non_member = ~is_member(F.col("institution_sid"))
    return unpacked(
        with_employers(authorships.filter(is_non_member), packed(spans))
        .unionByName(
            authorships.filter(~is_non_member.eqNullSafe(True)),
            allowMissingColumns=True,
        )
        .withColumn("institution_sid", F.coalesce("employer_sid", "institution_sid"))
        .groupBy(
            *AUTHORSHIP_KEY,
            "publication_date",
            "cited_count",
            *COLLABORATION_TYPE_FLAGS
        )
        .agg(F.bool_or("is_first_author").alias("is_first_author"))
    )
