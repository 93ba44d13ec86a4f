"""Match name variants of the same person through shared co-authors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bylines.functions.names import initials, initials_match
from bylines.identity.circles import (
    LARGE_TEAM_THRESHOLD,
    get_neighbour_links,
    find_similar_via_coauthors,
    find_similar_neighbours,
)
from bylines.operators.components import connected_components
from bylines.operators.joins import lookup
from bylines.operators.key_sets import KeySet
from bylines.operators.numbering import OrderedIdMapping
from bylines.operators.ranking import first_per_key
from bylines.sources.scratch import materialize

# Accept a candidate pair only if it has at most one edit per this many characters.
CHARACTERS_PER_EDIT = 5

_ENDPOINT_COLUMNS = ("author_sid_a", "author_sid_c")


def find_candidates(
    teams: DataFrame,
    names: DataFrame,
    large_team: int = LARGE_TEAM_THRESHOLD,
    links: DataFrame | None = None,
) -> DataFrame:
    """Find similarly named authors ``a`` and ``c`` sharing a co-author ``b`` with ``a < b < c``."""
    names = materialize(names)
    id_mapping = OrderedIdMapping(names.select("author_sid"))
    similar_pairs = find_similar_neighbours(
        teams, names, id_mapping, True, large_team, links
    )
    return id_mapping.decode(_to_author_pairs(similar_pairs), *_ENDPOINT_COLUMNS)


def find_candidates_for_authors(
    authors: KeySet, links: DataFrame, names: DataFrame
) -> DataFrame:
    """Return only the ``find_candidates`` pairs where ``a`` or ``c`` is in ``authors``."""
    links = get_neighbour_links(authors, links)
    linked_authors = KeySet.of(
        links.select(F.explode(F.array(*links.columns)).alias("author_sid"))
    )
    id_mapping = OrderedIdMapping(linked_authors.keys)
    similar_pairs = find_similar_via_coauthors(
        authors, links, linked_authors.narrow(names), id_mapping
    )
    return id_mapping.decode(_to_author_pairs(similar_pairs), *_ENDPOINT_COLUMNS)


def find_undirected_candidates(
    teams: DataFrame, names: DataFrame, large_team: int = LARGE_TEAM_THRESHOLD
) -> DataFrame:
    """Find similarly named authors with any shared co-author, and count the shared co-authors."""
    names = materialize(names)
    id_mapping = OrderedIdMapping(names.select("author_sid"))
    pairs = (
        find_similar_neighbours(
            teams, names, id_mapping, middle_between=False, large_team=large_team
        )
        .groupBy("low_id", "high_id", "group", "middles")
        .agg(F.min("distance").alias("distance"))
        .groupBy("low_id", "high_id")
        .agg(F.min("distance"), F.sum("middles"))
        .toDF(*_ENDPOINT_COLUMNS, "distance", "shared_coauthors")
    )
    return id_mapping.decode(pairs, *_ENDPOINT_COLUMNS)


def find_connected_components(candidates: DataFrame) -> DataFrame:
    """Cluster accepted candidate pairs into likely individuals, labelled by their smallest id."""
    max_name_length = F.greatest(F.length("name_a"), F.length("name_c"))
    accepted = candidates.filter(
        (F.col("distance") * CHARACTERS_PER_EDIT <= max_name_length)
        & initials_match(initials("name_a"), initials("name_c"))
    )
    components = connected_components(
        accepted.select("author_sid_a", "author_sid_c").distinct()
    )
    return components.selectExpr("node AS author_sid", "component AS component_sid")


def resolve_identities(
    author_components: DataFrame, names: DataFrame, work_matches: DataFrame
) -> DataFrame:
    """Assign each author whichever of their ORCID iDs is most common in their component.

    An author's ORCID iDs come from the byline and from shared-work matches. Authors without one do
    not inherit one from the component; they are merged into a single author per component.
    """
    byline_ids = names.select("author_sid", "orcid_id")
    orcid_ids = (
        byline_ids.union(work_matches.select("old_author_sid", "orcid_id"))
        .dropna()
        .distinct()
    )
    component_orcids = materialize(
        lookup(orcid_ids, author_components, ["author_sid"], "inner")
    )
    support = component_orcids.groupBy("component_sid", "orcid_id").agg(
        F.count("*").alias("support")
    )
    best_ids = first_per_key(
        lookup(component_orcids, support, ["component_sid", "orcid_id"], "inner"),
        ["author_sid"],
        [F.desc("support"), F.desc("orcid_id")],
    )
    return author_components.join(
        best_ids.drop("component_sid"), "author_sid", "left"
    ).selectExpr(
        "author_sid AS old_author_sid",
        "md5(coalesce(orcid_id, component_sid)) AS new_author_sid",
        "orcid_id",
        "support",
    )


def _to_author_pairs(similar_pairs: DataFrame) -> DataFrame:
    pairs = similar_pairs.select(
        "low_id", "high_id", "low_text", "high_text", "distance"
    ).distinct()
    return pairs.toDF("author_sid_a", "author_sid_c", "name_a", "name_c", "distance")
