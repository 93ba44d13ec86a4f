"""Recommend a new collaborator for each member author at every other member institution.

An author's nearest neighbours are often existing co-authors. Each author therefore carries a list
of team IDs, and the search itself excludes candidates who share one. Each task emits only the
nearest non-co-author, and co-author pairs are never materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bylines.content.topics import build_author_profiles
from bylines.functions.identifiers import is_member
from bylines.operators.joins import broadcast_if_small, lookup, spread
from bylines.operators.ranking import first_per_key
from bylines.operators.running import with_prefix_sums
from bylines.operators.vector_index import IndexConfig, approximate_neighbours_in_groups
from bylines.sources.scratch import materialize, materialize_with_count
from bylines.staging.authors import filter_named_authors


def find_cross_member_partners(
    collaborations: DataFrame,
    vectors: DataFrame,
    index_config: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Find a ``partner_sid`` who is not a co-author, for each author at each other member.

    An author's ``home_sid`` is the institution of their latest authorship at a member, with ties
    broken by the smallest ID. Only authors with a home institution and a profile are included.
    The search is approximate but nearly always finds the closest profile; ``cosine`` is exact.
    Members with no eligible candidate produce no row.
    """
    named = filter_named_authors(collaborations)
    authorships = materialize(named.select("author_sid", "article_sid").distinct())
    order = [F.desc("publication_date"), "institution_sid"]
    latest = first_per_key(
        named.filter(is_member(F.col("institution_sid"))), ["author_sid"], order
    )
    home_institutions = materialize(
        latest.selectExpr("author_sid", "institution_sid AS group")
    )
    profiles = (
        build_author_profiles(authorships, vectors)
        .join(home_institutions, "author_sid")
        .join(
            _collect_cross_member_teams(authorships, home_institutions),
            "author_sid",
            "left",
        )
        .selectExpr(
            "author_sid AS label",
            "group",
            "vector",
            "coalesce(items, array()) AS items",
        )
    )
    profiles = materialize(spread(profiles, "label"))
    neighbours = approximate_neighbours_in_groups(
        _build_cross_member_queries(profiles), profiles, 1, shape=index_config
    )
    return neighbours.select("id", "group", "home", F.inline("neighbours")).selectExpr(
        "id author_sid",
        "group partner_home_sid",
        "home home_sid",
        "label partner_sid",
        "cosine",
    )


def _collect_cross_member_teams(
    authorships: DataFrame, home_institutions: DataFrame
) -> DataFrame:
    """Collect the IDs of each author's distinct cross-member teams into ``items``."""
    team = F.sort_array(F.collect_list("author_sid")).alias("team")
    teams = (
        lookup(authorships, home_institutions, ["author_sid"], "inner")
        .groupBy("article_sid")
        .agg(team, F.expr("min(group) < max(group) AS is_mixed"))
        .filter("is_mixed")
        .select("team")
        .distinct()
    )
    teams_with_ids = materialize(
        teams.withColumn("item", F.monotonically_increasing_id())
    )
    team_authors = teams_with_ids.select("item", F.explode("team").alias("author_sid"))
    return team_authors.groupBy("author_sid").agg(F.collect_list("item").alias("items"))


def _build_cross_member_queries(profiles: DataFrame) -> DataFrame:
    """Build one search query per author and ``group``, excluding the author's ``home``."""
    bucket = F.pmod(F.xxhash64("group"), F.lit(1_000))
    numbered = with_prefix_sums(
        profiles.select("group").distinct(), [], ["group"], bucket
    )
    groups, num_groups = materialize_with_count(
        numbered.selectExpr("group", "preceding AS number")
    )
    authors = profiles.withColumnsRenamed({"label": "id", "group": "home"})
    exploded = authors.withColumn(
        "number", F.explode(F.sequence(F.lit(0), F.lit(num_groups - 1)))
    )
    queries = exploded.join(broadcast_if_small(groups, num_groups), "number")
    return queries.filter("group != home").drop("number")
