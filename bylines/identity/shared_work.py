"""Match byline authors to ORCID researchers who claim the same article."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bylines.functions.names import initials, initials_match
from bylines.operators.joins import lookup, spread, tiled_join
from bylines.operators.ranking import first_per_key_with_ties
from bylines.operators.running import flag_hot_keys
from bylines.sources.scratch import materialize

_SIDE = ("article_doi", "is_author")
_NAMES_PER_TILE = 500


def candidates(
    articles: DataFrame, claims: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Find the researchers most likely to match each byline author.

    Within an article, an author and a researcher are a *mutual match* if neither has another
    candidate with a smaller name edit ``distance``. For each author, only the mutual matches at
    their minimum distance across all articles are kept. ``article_count`` is the number of
    articles on which the pair is a mutual match, at any distance.
    """
    return select_closest_matches(
        materialize(find_mutual_matches(articles, claims, profiles))
    )


def find_mutual_matches(
    articles: DataFrame, claims: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Find mutual best matches between each article's authors and claimants.

    First step of ``candidates``. Each output row depends only on one article and its claimants.
    """
    needs_tiling = not articles.filter(F.size("authors") > _NAMES_PER_TILE).isEmpty()
    participants = _get_participant_names(articles, claims, profiles)
    flagged = flag_hot_keys(
        participants, participants.select("article_doi"), _NAMES_PER_TILE
    )
    small, large = (
        flagged.filter(cond).select(*participants.columns)
        for cond in ("NOT is_hot", "is_hot")
    )
    return _match_small_articles(small).unionByName(
        _match_large_articles(large, needs_tiling)
    )


def select_closest_matches(mutual_matches: DataFrame) -> DataFrame:
    """Keep each author's mutual matches with the smallest edit distance.

    Second step of ``candidates``. Each output row depends only on one author's matches.
    Reads ``mutual_matches`` twice.
    """
    pair_stats = mutual_matches.groupBy("author_sid", "orcid_id").agg(
        F.min("distance").alias("distance"), F.count("*").alias("article_count")
    )
    closest = first_per_key_with_ties(pair_stats, ["author_sid"], ["distance"])
    return lookup(
        mutual_matches, closest, ["author_sid", "orcid_id", "distance"], "inner"
    ).select(
        "article_doi",
        "author_sid",
        "own_orcid_id",
        "orcid_id",
        "distance",
        "article_count",
    )


def identities(matches: DataFrame, profiles: DataFrame, names: DataFrame) -> DataFrame:
    """Select the best researcher per article for each author listed without an ORCID iD.

    A candidate's initials must match one of the author's names. Candidates are ranked by smallest
    edit distance, then highest article count, then latest profile update. Ties are all kept.
    """
    profile_initials = (
        profiles.filter(F.isnotnull("full_name"))
        .groupBy("orcid_id", initials("full_name").alias("registered_initials"))
        .agg(F.max("last_modified").alias("last_modified"))
    )
    byline_initials = names.select(
        "author_sid", initials("author_full_name").alias("printed_initials")
    )
    missing_orcid = matches.filter(F.isnull("own_orcid_id"))
    pairs = lookup(missing_orcid, profile_initials, ["orcid_id"], "inner")
    pairs = lookup(pairs, byline_initials.distinct(), ["author_sid"], "inner")
    best_matches = first_per_key_with_ties(
        pairs.filter(initials_match("printed_initials", "registered_initials")),
        ["article_doi", "author_sid"],
        ["distance", F.desc("article_count"), F.desc_nulls_last("last_modified")],
    )
    return best_matches.dropDuplicates(
        ["article_doi", "author_sid", "orcid_id"]
    ).selectExpr(
        "md5(article_doi) AS article_sid",
        "author_sid AS old_author_sid",
        "md5(orcid_id) AS new_author_sid",
        "orcid_id",
    )


def include_unmatched_authors(
    best_matches: DataFrame, authorships: DataFrame
) -> DataFrame:
    """Extend the ``identities`` output with a null identity for each unmatched article author."""
    authors = authorships.selectExpr(
        "article_sid", "author_sid AS old_author_sid"
    ).distinct()
    return authors.join(best_matches, ["article_sid", "old_author_sid"], "left")


def join_claims_to_names(claims: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join each claim to every distinct lowercased ``registered_name`` of its researcher."""
    profile_names = profiles.select(
        "orcid_id", F.lower("full_name").alias("registered_name")
    )
    return lookup(claims, profile_names.dropna().distinct(), ["orcid_id"], "inner")


def _get_participant_names(
    articles: DataFrame, claims: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return every ``name`` of each article's authors and claimants, with their id in ``party``."""
    author_names = articles.select("article_doi", F.inline_outer("authors")).selectExpr(
        "article_doi",
        "true AS is_author",
        "author_sid AS party",
        "lower(author_full_name) AS name",
        "orcid_id AS own_orcid_id",
    )
    claimants = join_claims_to_names(
        lookup(claims, articles, ["article_doi"], "semi"), profiles
    )
    claimant_names = claimants.selectExpr(
        "article_doi", "false", "orcid_id", "registered_name", "NULL"
    )
    return materialize(author_names.filter("name != ''").union(claimant_names))


def _match_small_articles(participants: DataFrame) -> DataFrame:
    """Find mutual matches with a single shuffle for articles whose names fit in one tile.

    A name with an exact match only needs its edit distance computed against unmatched names.
    """
    is_author = F.col("is_author")
    is_unmatched = F.col("is_left_over")
    name_window = Window.partitionBy("article_doi", "name")
    is_one_sided = F.min(is_author).over(name_window) == F.max(is_author).over(
        name_window
    )
    entry = F.struct("party", "name", "own_orcid_id", is_unmatched)
    side_filters = (is_author, ~is_author)
    authors, claimants = (F.collect_list(F.when(cond, entry)) for cond in side_filters)
    needs_fuzzy_match = F.bool_or(is_author & is_unmatched) & F.bool_or(
        ~is_author & is_unmatched
    )
    scored_pairs = (
        spread(participants, "article_doi")
        .withColumn("is_left_over", is_one_sided)
        .groupBy("article_doi")
        .agg(
            authors.alias("printed"),
            claimants.alias("claimed"),
            needs_fuzzy_match.alias("is_open"),
        )
        .withColumn("a", F.explode("printed"))
        .withColumn("b", F.explode("claimed"))
        .filter("a.name = b.name OR (is_open AND (a.is_left_over OR b.is_left_over))")
        .selectExpr(
            "article_doi",
            "a.party AS author_sid",
            "b.party AS orcid_id",
            "IF(a.name = b.name, 0, levenshtein(a.name, b.name)) AS distance",
            "a.own_orcid_id",
        )
    )
    id_cols = ("author_sid", "orcid_id")
    min_distances = (
        F.min("distance").over(Window.partitionBy("article_doi", c)) for c in id_cols
    )
    return (
        scored_pairs.withColumn(
            "is_mutual", F.col("distance") == F.least(*min_distances)
        )
        .filter("is_mutual")
        .groupBy("article_doi", *id_cols, "distance")
        .agg(F.max("own_orcid_id").alias("own_orcid_id"))
    )


def _match_large_articles(participants: DataFrame, needs_tiling: bool) -> DataFrame:
    """Find mutual matches for large articles by exact matching followed by fuzzy matching.

    Exact matches are always mutual and rule out any fuzzy match for both participants. Edit
    distances are therefore needed only for unmatched participants, and only if an article has some
    on both sides. A large team whose claimants all match exactly needs just an equi-join.
    """
    counterparts = participants.selectExpr(
        "article_doi",
        "NOT is_author AS is_author",
        "party AS other",
        "name AS other_name",
    )
    counterpart_names = counterparts.withColumnRenamed("other_name", "name")
    exact_matches = lookup(participants, counterpart_names, [*_SIDE, "name"], "inner")
    unmatched = lookup(participants, exact_matches, [*_SIDE, "party"], "anti")
    fuzzy_match_keys = unmatched.selectExpr(
        "article_doi", "NOT is_author AS is_author"
    ).distinct()
    fuzzy_candidates = lookup(unmatched, fuzzy_match_keys, _SIDE, "semi")
    if needs_tiling:
        pairs = tiled_join(
            materialize(fuzzy_candidates), counterparts, _SIDE, _NAMES_PER_TILE
        )
    else:
        pairs = lookup(fuzzy_candidates, counterparts, _SIDE, "inner")
    scored_pairs = pairs.withColumn("distance", F.levenshtein("name", "other_name"))
    closest = first_per_key_with_ties(
        scored_pairs.drop("name", "other_name"), [*_SIDE, "party"], ["distance"]
    )
    return (
        closest.unionByName(exact_matches.drop("name").withColumn("distance", F.lit(0)))
        .groupBy(
            "article_doi",
            F.expr("IF(is_author, party, other)").alias("author_sid"),
            F.expr("IF(is_author, other, party)").alias("orcid_id"),
            "distance",
        )
        .agg(
            F.max("own_orcid_id").alias("own_orcid_id"),
            F.collect_set("is_author").alias("sides"),
        )
        .filter(F.size("sides") == 2)
        .drop("sides")
    )
