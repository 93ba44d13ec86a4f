"""Novelty metrics for the combination of authors and institutions on an article.

The metrics are defined over all author pairs on an article, but only *repeat pairs*, who have
co-authored before, are materialized. The number of first-time pairs is derived from the team size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bylines.metrics.partnerships import (
    filter_known_teams,
    numbered_teams,
    pair_counts,
    filter_recurring_teams,
    build_teams,
)
from bylines.operators.joins import join_within_group
from bylines.operators.pairs import explode_pairs
from bylines.sources.scratch import materialize

_INSTITUTION_PAIR_KEY = (
    "article_sid",
    "institution_sid",
    "collaborator_institution_sid",
)
NEW_COLLABORATION_FLAGS = (
    "is_new_author_collaboration",
    "is_new_institution_collaboration",
)


class TeamHistory:
    """Repeat author pairs in the output of ``build_teams``, computed once for all novelty metrics."""

    def __init__(self, article_teams: DataFrame):
        team_with_positions = F.transform(
            "team", lambda author, index: author.withField("position", index)
        )
        known_teams = filter_known_teams(article_teams).withColumn(
            "team", team_with_positions
        )
        enriched_teams = materialize(_with_institutions(known_teams))
        self._teams = enriched_teams.drop("institutions")
        self._institutions = enriched_teams.select("article_sid", "institutions")
        recurring_teams = numbered_teams(
            filter_recurring_teams(self._teams), "position", "institutions"
        )
        repeat_pairs = pair_counts(recurring_teams).filter("earlier > 0")
        # Co-locate each article's pairs so that partial aggregation reduces downstream shuffles.
        self._reunions = materialize(
            repeat_pairs.selectExpr(
                "article_sid",
                "low.position AS low_position",
                "high.position AS high_position",
                "low.institutions AS low_institutions",
                "high.institutions AS high_institutions",
                "earlier AS prior_count",
            ).hint("rebalance", "article_sid")
        )

    @classmethod
    def of(cls, authorships: DataFrame) -> "TeamHistory":
        """Build the team history from a DataFrame of authorships."""
        return cls(build_teams(authorships))

    def institution_pairs(self) -> DataFrame:
        """Sum the authors' prior collaborations for each ordered pair of institutions on an article."""
        # Two institutions only form a pair through two different authors.
        base_pairs = (
            explode_pairs(self._institutions, "institutions")
            .filter("(low.only_author = high.only_author) IS NOT TRUE")
            .selectExpr(
                "article_sid", "stack(2, low.sid, high.sid, high.sid, low.sid)", "0L"
            )
            .toDF(*_INSTITUTION_PAIR_KEY, "prior_count")
        )
        prior_counts = (
            self._reunions.withColumn("low", F.explode("low_institutions"))
            .withColumn("high", F.explode("high_institutions"))
            .filter("low != high")
            .selectExpr("article_sid", "stack(2, low, high, high, low)", "prior_count")
        )
        pairs = base_pairs.union(prior_counts).groupBy(*_INSTITUTION_PAIR_KEY)
        return pairs.agg(F.sum("prior_count").alias("prior_count"))

    def with_new_flags(self, authorships: DataFrame, *metrics: DataFrame) -> DataFrame:
        """Flag whether the author and the institution have a first-time collaborator on the article.

        Additional ``metrics``, with one row per article and author, are joined in the same shuffle.
        """
        repeat_coauthor_counts = (
            self._reunions.selectExpr(
                "article_sid", "stack(2, low_position, high_position) AS position"
            )
            .groupBy("article_sid", "position")
            .count()
        )
        new_authors = (
            self._teams.selectExpr(
                "article_sid", "size(team) - 1 AS partners", "inline(team)"
            )
            .join(repeat_coauthor_counts, ["article_sid", "position"], "left")
            .filter("count IS NULL OR count < partners")
            .selectExpr(
                "article_sid", "author_sid", "true AS is_new_author_collaboration"
            )
        )
        new_institutions = (
            self.institution_pairs()
            .groupBy("article_sid", "institution_sid")
            .agg(F.expr("min(prior_count) = 0 AS is_new_institution_collaboration"))
        )
        flagged = join_within_group(
            authorships, "article_sid", new_authors, new_institutions, *metrics
        )
        return flagged.fillna(False, NEW_COLLABORATION_FLAGS)

    def novelty_index(self) -> DataFrame:
        """Return the novelty index and its components for articles with two or more known authors.

        Every unordered pair adds ``1 / (1 + prior_count)`` to the author or institution impact,
        and is attributed to its higher id, which is *new* if any such pair is a first-time pair.
        The index is null if the article has no institution pairs.
        """
        # The author at position p has the higher id in exactly p pairs.
        repeat_pair_stats = (
            self._reunions.groupBy("article_sid", "high_position")
            .agg(
                F.expr("count(*) AS pairs"),
                F.expr("sum(1 / (1 + prior_count)) AS impact"),
            )
            .groupBy("article_sid")
            .agg(
                F.expr("sum(pairs) AS reunions"),
                F.expr("sum(impact) AS reunion_impact"),
                F.expr("count_if(pairs = high_position) AS old_authors"),
            )
        )
        institution_stats = (
            self.institution_pairs()
            .filter("collaborator_institution_sid < institution_sid")
            .groupBy("article_sid")
            .agg(
                F.expr("sum(1 / (1 + prior_count)) AS institution_impact"),
                F.expr(
                    "collect_set(institution_sid) FILTER (WHERE prior_count = 0) AS new_sids"
                ),
                F.expr("collect_set(institution_sid) AS sids"),
            )
        )
        components = (
            self._teams.selectExpr("article_sid", "size(team) - 1L AS total_authors")
            .filter("total_authors > 0")
            .join(repeat_pair_stats, "article_sid", "left")
            .fillna(0)
            .join(institution_stats, "article_sid", "left")
            .selectExpr(
                "article_sid",
                "total_authors * (total_authors + 1) / 2 - reunions + reunion_impact author_impact",
                "institution_impact",
                "total_authors - old_authors AS new_authors",
                "coalesce(array_size(new_sids), 0L) AS new_institutions",
                "total_authors",
                "coalesce(array_size(sids), 0L) AS total_institutions",
            )
        )
        novelty_expr = "author_impact * (1 + institution_impact) / (total_authors - new_authors + 1)"
        return components.withColumn("novelty_index", F.expr(novelty_expr))


def _with_institutions(article_teams: DataFrame) -> DataFrame:
    """Add each team's distinct ``institutions``, setting ``only_author`` for those with one author.

    Sorting the affiliations by institution avoids scanning the team once per institution.
    """
    affiliations_expr = "transform(team, a -> transform(a.institutions, sid -> struct(sid AS sid, a.position)))"
    institutions_expr = """
        transform(seats, (seat, i) -> IF(get(seats, i - 1).sid = seat.sid, NULL, struct(
            seat.sid, IF(get(seats, i + 1).sid = seat.sid, NULL, seat.position) AS only_author
        )))
    """
    return (
        article_teams.withColumn(
            "seats", F.expr(f"sort_array(flatten({affiliations_expr}))")
        )
        .withColumn("institutions", F.array_compact(F.expr(institutions_expr)))
        .drop("seats")
    )
