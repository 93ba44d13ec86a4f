"""Find similarly named authors who share a co-author, called the *middle* author.

Names are compared within each author's neighbourhood in the co-author graph. A team of size ``k``
would add ``k`` squared rows to these neighbourhoods, but members who belong to no other team all
have the team itself as their neighbourhood. A large team is therefore searched once for all such
members, and only its *bridges* (members who also belong to other teams) are searched individually.

Each author appears in many neighbourhoods, so author ids are encoded as integers here.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bylines.operators.joins import lookup, tiled_join
from bylines.operators.key_sets import KeySet
from bylines.operators.numbering import OrderedIdMapping
from bylines.operators.packing import apply_with_packed_ids
from bylines.operators.pairs import symmetrize_pairs
from bylines.operators.similar import similar_in_groups
from bylines.sources.scratch import materialize
from bylines.staging.authors import build_coauthor_edges

MAX_DISTANCE = 4

# Affects performance only, not results.
LARGE_TEAM_THRESHOLD = 500

_TEAM_ID = "md5(array_join(CAST(team AS ARRAY<STRING>), ','))"


def find_similar_neighbours(
    teams: DataFrame,
    names: DataFrame,
    id_mapping: OrderedIdMapping,
    middle_between: bool,
    large_team: int = LARGE_TEAM_THRESHOLD,
    edges: DataFrame | None = None,
) -> DataFrame:
    """Find name pairs within ``MAX_DISTANCE`` edits in each author's neighbourhood.

    Args:
        teams: One row per article, with its sorted, distinct author ids in ``team``.
        names: The name variants of each author.
        id_mapping: Integer encoding of all author ids. The result uses the encoded ids.
        middle_between: Whether the middle author's id must lie between the pair's ids.
        large_team: The size above which a team is searched as a single group.
        edges: The output of ``build_coauthor_edges`` for the teams, if already computed.

    Returns:
        The columns of ``similar_in_groups`` plus ``middles``, the number of middle authors the
        ``group`` represents regardless of id order. Each middle author of a pair is counted in
        only one of the pair's groups.
    """
    name_variants = _spellings(names, id_mapping)
    side_filters = (
        (F.expr("id < group"), F.expr("id > group")) if middle_between else (None, None)
    )

    def match_neighbours(neighbours: DataFrame) -> DataFrame:
        pairs = similar_in_groups(
            neighbours, name_variants, MAX_DISTANCE, *side_filters
        )
        return pairs.withColumns(
            {"group": F.col("group").cast("string"), "middles": F.lit(1)}
        )

    is_large = F.size("team") > large_team
    all_teams_small = teams.filter(is_large).isEmpty()
    if all_teams_small and edges is not None:
        return match_neighbours(
            symmetrize_pairs(id_mapping.encode(edges, *edges.columns), "group", "id")
        )
    teams = _encode_teams(teams, id_mapping)
    neighbours = symmetrize_pairs(
        build_coauthor_edges(teams.filter(~is_large)), "group", "id"
    )
    if all_teams_small:
        return match_neighbours(neighbours)

    memberships = materialize(_build_team_memberships(teams.filter(is_large), teams))
    bridges = memberships.filter("is_bridge").selectExpr("team_id", "id AS group")
    bridge_edges = tiled_join(
        bridges, memberships.select("team_id", "id"), ["team_id"], LARGE_TEAM_THRESHOLD
    )
    neighbours = neighbours.union(
        bridge_edges.filter("group != id").select("group", "id")
    ).distinct()
    has_middle = "high.position - low.position > 1" if middle_between else "middles > 0"
    team_pairs = (
        _find_similar_within_teams(memberships, name_variants)
        .filter(has_middle)
        .drop("low", "high")
    )
    return match_neighbours(neighbours).unionByName(team_pairs)


def get_neighbour_links(authors: KeySet, edges: DataFrame) -> DataFrame:
    """Return the distinct edges incident to any neighbour of ``authors``, possibly with extras."""
    adjacency = symmetrize_pairs(
        edges.select("author_sid_a", "author_sid_b"), "middle", "id"
    )
    neighbours = (
        authors.renamed("id").narrow(adjacency).selectExpr("middle AS author_sid")
    )
    middle_keys = KeySet.of(neighbours).renamed("middle")
    endpoints = (
        "least(middle, id) AS author_sid_a",
        "greatest(middle, id) AS author_sid_b",
    )
    neighbour_edges = middle_keys.narrow(adjacency).selectExpr(*endpoints)
    return apply_with_packed_ids(neighbour_edges, lambda df: materialize(df.distinct()))


def find_similar_via_coauthors(
    authors: KeySet, edges: DataFrame, names: DataFrame, id_mapping: OrderedIdMapping
) -> DataFrame:
    """Run ``similar_in_groups`` on pairs that share a middle author and include one of ``authors``.

    Only neighbourhoods containing a target author are searched, and each target is compared only
    with authors on the opposite side of the middle author's id. A prolific middle author therefore
    costs one pass over their co-authors rather than an all-pairs comparison. ``edges`` must be
    distinct. The result uses ids encoded by ``id_mapping`` and has each pair once per middle author.
    """
    edges = materialize(id_mapping.encode(edges, *edges.columns))
    target_keys = KeySet.of(id_mapping.encode(authors.keys.toDF("id"), "id"))
    lower, higher = (edges.toDF(*cols) for cols in (("id", "middle"), ("middle", "id")))

    def assign_groups(even_df: DataFrame, odd_df: DataFrame) -> DataFrame:
        """Assign two groups per middle author: even for lower-id targets, odd for higher-id ones."""
        even_groups = even_df.selectExpr("2 * middle AS group", "id")
        return even_groups.union(odd_df.selectExpr("2 * middle + 1", "id"))

    targets = materialize(
        assign_groups(target_keys.keep(lower), target_keys.keep(higher))
    )
    candidates = KeySet.of(targets.select("group")).narrow(
        assign_groups(higher, target_keys.drop(lower))
    )
    side_filters = F.expr("id < group DIV 2"), F.expr("id > group DIV 2")
    return similar_in_groups(
        targets.union(candidates),
        _spellings(names, id_mapping),
        MAX_DISTANCE,
        *side_filters,
    )


def _spellings(names: DataFrame, id_mapping: OrderedIdMapping) -> DataFrame:
    name_variants = names.selectExpr("author_sid AS id", "author_full_name AS text")
    return id_mapping.encode(name_variants, "id").distinct()


def _encode_teams(teams: DataFrame, id_mapping: OrderedIdMapping) -> DataFrame:
    """Return the distinct multi-author teams as sorted arrays of encoded ids."""
    keyed = teams.filter("size(team) > 1").withColumn(
        "team_id", F.expr(f"unhex({_TEAM_ID})")
    )
    memberships = id_mapping.encode(
        keyed.select("team_id", F.explode("team").alias("id")), "id"
    )
    team = F.sort_array(F.collect_set("id")).alias("team")
    return materialize(memberships.groupBy("team_id").agg(team).select("team"))


def _build_team_memberships(large_teams: DataFrame, all_teams: DataFrame) -> DataFrame:
    """Return each member's ``position``, ``is_bridge`` flag and team's ``non_bridges`` count."""
    team_counts = (
        all_teams.distinct().select(F.explode("team").alias("id")).groupBy("id").count()
    )
    keyed = large_teams.distinct().withColumn("team_id", F.expr(_TEAM_ID))
    memberships = keyed.select("team_id", F.posexplode("team").alias("position", "id"))
    is_bridge = F.col("count") > 1
    non_bridge_count = F.count_if(~is_bridge).over(Window.partitionBy("team_id"))
    with_counts = lookup(memberships, team_counts, ["id"], "inner")
    return with_counts.withColumns(
        {"is_bridge": is_bridge, "non_bridges": non_bridge_count}
    )


def _find_similar_within_teams(
    memberships: DataFrame, name_variants: DataFrame
) -> DataFrame:
    """Find similar name pairs in each large team, with membership structs ``low`` and ``high``."""
    members = memberships.withColumnRenamed("team_id", "group")
    pairs = similar_in_groups(
        members.select("group", "id"), name_variants, MAX_DISTANCE
    )
    for side in ("low", "high"):
        membership_expr = f"struct(position, is_bridge, non_bridges) AS {side}"
        side_members = members.selectExpr("group", f"id AS {side}_id", membership_expr)
        pairs = lookup(pairs, side_members, ["group", f"{side}_id"], "inner")
    middle_count_expr = (
        "low.non_bridges - int(NOT low.is_bridge) - int(NOT high.is_bridge)"
    )
    return pairs.withColumn("middles", F.expr(middle_count_expr))
