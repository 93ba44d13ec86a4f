"""Collaboration spans: the maximum number of articles shared by any two authors of an article.

Small teams are expanded into all pairs, with the cost per author bounded by the team size. For
large teams, only three kinds of pair are evaluated, one of which must contain the maximum:

1. Pairs that also co-occur in a small team. Their article lists are intersected.
2. The top two authors by earlier large-team articles, and the top two by later ones.
3. Remaining pairs, whose shared count is bounded by each author's large-team article count. Authors
   who cannot exceed the current maximum are pruned, and at most two are kept per distinct article
   list. These pairs are counted in blocks, without materializing a row per pair.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bylines.metrics import partnerships
from bylines.operators.key_sets import KeySet
from bylines.operators.pair_tallies import max_pair_counts
from bylines.operators.pairs import item_signatures, explode_pairs, shared_items
from bylines.operators.ranking import top_per_key
from bylines.operators.running import with_day_counts
from bylines.sources.scratch import materialize

# A team is large if more than this many of its authors also publish on another date.
LARGE_TEAM_SIZE = 128

_COUNT_COLUMNS = ("earlier", "later")


def collaboration_spans(
    authorships: DataFrame, large_team_size: int = LARGE_TEAM_SIZE
) -> DataFrame:
    """Compute ``collaboration_duration`` (to date) and ``collaboration_continuation`` per article.

    Articles where both are 0 may be omitted. ``large_team_size`` only affects the query plan.
    """
    return spans_from_teams(
        materialize(partnerships.build_teams(authorships)), large_team_size
    )


def spans_from_teams(
    article_teams: DataFrame, large_team_size: int = LARGE_TEAM_SIZE
) -> DataFrame:
    """Compute ``collaboration_spans`` from precomputed ``partnerships.build_teams`` output."""
    teams = partnerships.numbered_teams(
        partnerships.filter_recurring_teams(article_teams)
    )
    is_large = F.size("team") > large_team_size
    if teams.filter(is_large).isEmpty():
        counts = partnerships.pair_counts(teams).withColumnRenamed(
            "article_sid", "item"
        )
    else:
        teams = teams.selectExpr(
            "article_sid AS item", "publication_date AS day", "team"
        )
        counts = _counts_with_large_teams(
            teams.filter(~is_large), teams.filter(is_large)
        )
    output_columns = (
        "article_sid",
        "collaboration_duration",
        "collaboration_continuation",
    )
    return _max_counts_per_item(counts).toDF(*output_columns)


def _counts_with_large_teams(
    small_teams: DataFrame, large_teams: DataFrame
) -> DataFrame:
    memberships = large_teams.select("item", "day", F.inline("team")).withColumnRenamed(
        "number", "member"
    )
    memberships = memberships.select("item", "day", "member", "is_prolific")
    memberships = materialize(
        with_day_counts(memberships, ["member"], "day", F.col("is_prolific"))
    )

    pair_columns = ("low", "high", "is_hot")
    small_team_pairs = explode_pairs(small_teams, "team").selectExpr(
        "item", "day", *_pair_select_exprs("number")
    )
    candidate_pairs = small_team_pairs.select(*pair_columns).union(
        _top_author_pairs(memberships)
    )
    cooccurrences = small_team_pairs.unionByName(
        shared_items(candidate_pairs, memberships.select("member", "item", "day"))
    )
    max_counts = materialize(
        _max_counts_per_item(
            with_day_counts(cooccurrences, pair_columns[:2], "day", F.col("is_hot"))
        )
    )

    with_max_counts = memberships.join(
        max_counts.toDF("item", "best_earlier", "best_later"), "item"
    )
    above_max = with_max_counts.filter("earlier > best_earlier OR later > best_later")
    candidate_authors = KeySet.of(above_max.select("member"))
    if candidate_authors.count < 2:
        return max_counts
    representatives = top_per_key(
        item_signatures(candidate_authors.keep(memberships)),
        ["signature"],
        ["member"],
        2,
        "n",
    )
    return max_counts.union(
        max_pair_counts(KeySet.of(representatives.select("member")).keep(memberships))
    )


def _top_author_pairs(memberships: DataFrame) -> DataFrame:
    """Pair each article's top two authors by earlier articles, and its top two by later ones."""

    def top_two_authors(count_column: str) -> Column:
        ranked = F.sort_array(
            F.collect_list(F.expr(f"({count_column}, (member, is_prolific) AS author)"))
        )
        return F.sort_array(F.slice(ranked["author"], -2, 2))

    top_authors = memberships.groupBy("item").agg(
        F.array(*map(top_two_authors, _COUNT_COLUMNS)).alias("both")
    )
    pairs = top_authors.selectExpr("explode(both) AS two").selectExpr(
        "two[0] AS low", "two[1] AS high"
    )
    return pairs.selectExpr(*_pair_select_exprs("member"))


def _pair_select_exprs(id_field: str) -> tuple[str, ...]:
    is_hot = "low.is_prolific AND high.is_prolific AS is_hot"
    return f"low.{id_field} AS low", f"high.{id_field} AS high", is_hot


def _max_counts_per_item(counts: DataFrame) -> DataFrame:
    return counts.groupBy("item").agg(
        *(F.max(column).alias(column) for column in _COUNT_COLUMNS)
    )
