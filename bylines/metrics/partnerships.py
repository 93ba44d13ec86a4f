"""Counts how often each pair of an article's authors co-authored before and after it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bylines.functions.identifiers import UNKNOWN
from bylines.operators.joins import lookup
from bylines.operators.numbering import with_ordered_id
from bylines.operators.pairs import explode_pairs
from bylines.operators.running import with_day_counts
from bylines.sources.scratch import materialize

# A pair has no more articles than either author, so only two prolific authors can form a hot key.
PROLIFIC_AUTHORSHIPS = 10_000


def build_teams(
    authorships: DataFrame, prolific_threshold: int = PROLIFIC_AUTHORSHIPS
) -> DataFrame:
    """Return one row per article with its ``team``, an array of author structs sorted by id.

    Each struct has the author's ``institutions`` on the article, a ``number`` that preserves id
    order, and flags for publishing on multiple dates (``recurs``) and for having more than
    ``prolific_threshold`` authorships (``is_prolific``).
    """
    author_stats = authorships.groupBy("author_sid").agg(
        (F.min("publication_date") < F.max("publication_date")).alias("recurs"),
        (F.count("*") > prolific_threshold).alias("is_prolific"),
    )
    author_columns = ("author_sid", "number", "recurs", "is_prolific")
    return (
        lookup(
            authorships,
            with_ordered_id(author_stats, "author_sid"),
            ["author_sid"],
            "inner",
        )
        .repartition("article_sid")
        .groupBy("article_sid", "publication_date", "is_sole", *author_columns)
        .agg(F.collect_set("institution_sid").alias("institutions"))
        .groupBy("article_sid", "publication_date", "is_sole")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(*author_columns, "institutions"))
            ).alias("team")
        )
    )


def filter_known_teams(article_teams: DataFrame) -> DataFrame:
    """Keep co-authored articles, removing authors whose name or institution is unknown."""
    is_known = f"a.author_sid != '{UNKNOWN}' AND a.institutions != array('{UNKNOWN}')"
    known_teams = article_teams.withColumn(
        "team", F.expr(f"filter(team, a -> {is_known})")
    )
    return known_teams.filter("NOT is_sole")


def pair_counts(article_teams: DataFrame) -> DataFrame:
    """Count the ``earlier`` and ``later`` co-authored articles of each pair (``low``, ``high``).

    Pairs are keyed by author ``number``, so author ids are only shuffled if the caller selects them.
    """
    has_ids = "author_sid" in article_teams.schema["team"].dataType.elementType.names
    pairs = explode_pairs(article_teams.drop("is_sole"), "team").selectExpr(
        "*",
        *(f"{side}.author_sid AS {side}_sid" for side in ("low", "high") if has_ids),
        *(f"{side}.number AS {side}_number" for side in ("low", "high")),
    )
    has_no_hot_pairs = article_teams.filter(
        "size(filter(team, a -> a.is_prolific)) > 1"
    ).isEmpty()
    may_be_hot = (
        None if has_no_hot_pairs else F.expr("low.is_prolific AND high.is_prolific")
    )
    return with_day_counts(
        pairs, ["low_number", "high_number"], "publication_date", may_be_hot
    )


def filter_recurring_teams(article_teams: DataFrame) -> DataFrame:
    """Keep only authors who published on multiple dates. Pairs with anyone else have zero counts."""
    return article_teams.withColumn("team", F.expr("filter(team, a -> a.recurs)"))


def numbered_teams(article_teams: DataFrame, *extra_fields: str) -> DataFrame:
    """Prune each author struct to the fields that ``pair_counts`` needs, plus ``extra_fields``."""
    projection = ", ".join(
        f"a.{field}" for field in ("number", "is_prolific", *extra_fields)
    )
    return article_teams.withColumn(
        "team", F.expr(f"transform(team, a -> struct({projection}))")
    )


def author_pair_history(authorships: DataFrame) -> DataFrame:
    """Return the ``prior_count`` of every ordered pair of known authors on a co-authored article.

    If an article has only one known author, that author gets a row with a null collaborator.
    """
    known_teams = materialize(filter_known_teams(build_teams(authorships)))
    pairs = pair_counts(known_teams).selectExpr(
        "article_sid",
        "stack(2, low_sid, high_sid, high_sid, low_sid) AS (author_sid, collaborator_sid)",
        "earlier AS prior_count",
    )
    single_author_teams = known_teams.filter("size(team) = 1")
    return pairs.union(
        single_author_teams.selectExpr(
            "article_sid", "team[0].author_sid", "NULL", "0L"
        )
    )
