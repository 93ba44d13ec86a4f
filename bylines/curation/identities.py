"""Quality and impact metrics for identity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bylines.functions.identifiers import null_if_unknown
from bylines.operators.components import connected_components
from bylines.operators.joins import lookup
from bylines.sources.scratch import materialize


def compute_match_precision(matches: DataFrame) -> DataFrame:
    """Compute the precision of shared-work matches for each edit ``distance``.

    Matching uses only names, so authors with an ID in the source record serve as ground truth.
    """
    return (
        matches.groupBy("distance")
        .agg(
            F.count("*").alias("match_count"),
            F.count("own_orcid_id").alias("checked_count"),
            F.count_if(F.col("own_orcid_id") == F.col("orcid_id")).alias(
                "correct_count"
            ),
        )
        .withColumn("correct_share", F.try_divide("correct_count", "checked_count"))
    )


def find_duplicate_ids(named_claims: DataFrame) -> DataFrame:
    """Transitively cluster registry IDs that claim the same article under the same name.

    Each ID is linked to the smallest ID for its name and article, which avoids a pairwise join.
    """
    claims = materialize(named_claims)
    join_keys = ["registered_name", "article_doi"]
    duplicates = (
        claims.groupBy(*join_keys)
        .agg(F.min("orcid_id").alias("smallest"), F.count("*").alias("claimants"))
        .filter("claimants > 1")
    )
    edges = (
        lookup(claims, duplicates, join_keys, "inner")
        .select("orcid_id", "smallest")
        .distinct()
    )
    return connected_components(edges).toDF("orcid_id", "first_orcid_id", "id_count")


def measure_resolution_effect(original: DataFrame, resolved: DataFrame) -> DataFrame:
    """Count distinct articles and named authors per institution before and after resolution."""

    def count_by_institution(authorships: DataFrame, prefix: str) -> DataFrame:
        return authorships.groupBy("institution_sid").agg(
            F.count_distinct("article_sid").alias(f"{prefix}_articles"),
            F.count_distinct(null_if_unknown("author_sid")).alias(f"{prefix}_authors"),
        )

    counts = count_by_institution(original, "printed").join(
        count_by_institution(resolved, "resolved"), "institution_sid", "full"
    )
    return counts.fillna(0)
