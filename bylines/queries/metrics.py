"""Collaboration metrics computed on authorships before identity resolution.

The fact tables of the star schema compute the same metrics on the resolved authorships.
"""

from pyspark.sql import DataFrame, SparkSession

from bylines.metrics import citations, collaborativeness, experience, partnerships
from bylines.metrics.novelty import NEW_COLLABORATION_FLAGS, TeamHistory
from bylines.metrics.spans import collaboration_spans
from bylines.plans import tables
from bylines.plans.run import Run
from bylines.staging.authors import AUTHORSHIP_KEY


def author_pair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prior joint articles for every ordered pair of co-authors on an article.

    Authors without a name or institution are excluded. The output is quadratic in team size; the
    other novelty metrics do not depend on it.
    """
    return partnerships.author_pair_history(_load_authorships(spark, data_dir))


def institution_pair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prior author collaborations for every ordered pair of institutions on an article.

    ``prior_count`` sums over all their author pairs, so 0 means no pair had published together.
    """
    return TeamHistory.of(_load_authorships(spark, data_dir)).institution_pairs()


def new_collaboration_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the author and the institution of each authorship have a new collaborator.

    Two institutions are new partners if their authors have never published together.
    """
    authorships = _load_authorships(spark, data_dir)
    flagged = TeamHistory.of(authorships).with_new_flags(authorships)
    return flagged.select(*AUTHORSHIP_KEY, "publication_date", *NEW_COLLABORATION_FLAGS)


def novelty_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the novelty of the combination of authors and institutions on each joint article.

    First-time collaborations contribute most. See ``TeamHistory.novelty_index`` for the components.
    """
    return TeamHistory.of(_load_authorships(spark, data_dir)).novelty_index()


def collaboration_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum number of prior joint articles across each article's author pairs.

    This distinguishes established teams from new ones. Articles with a count of 0 are excluded.
    """
    spans = collaboration_spans(_load_authorships(spark, data_dir))
    return spans.drop("collaboration_continuation").filter("collaboration_duration > 0")


def collaboration_continuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum number of later joint articles across each article's author pairs.

    This measures whether a collaboration lasted, and is naturally low for recent articles. Articles
    with a count of 0 are excluded.
    """
    spans = collaboration_spans(_load_authorships(spark, data_dir))
    return spans.drop("collaboration_duration").filter("collaboration_continuation > 0")


def author_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each author's publications before each article, within the alliance and overall.

    The overall count comes from the registry, so it is 0 for authors without an id in the byline.
    """
    run = Run(spark, data_dir)
    _, claims = run.keep_all(tables.member_bylines, tables.researcher_claims)
    authorships = run.keep(tables.collaboration_flags)
    names = run.plan(tables.author_names)
    return experience.author_experience(authorships, names, claims)


def author_collaborativeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank productive authors by the share of their work done with other institutions.

    Only authors with ten or more authorships are ranked, since smaller samples are unreliable.
    """
    return collaborativeness.ranked_rates(
        tables.collaboration_flags(Run(spark, data_dir))
    )


def approx_collaborativeness_percentile(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return each productive author's exact collaboration rate and its percentile within 0.01."""
    authorships = tables.collaboration_flags(Run(spark, data_dir))
    return collaborativeness.approx_rate_percentiles(authorships)


def topic_experience_seeking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag authors who are far less experienced in an article's area than their co-authors.

    The gap must exceed two standard deviations. Such authors probably joined the team to learn.
    """
    run = Run(spark, data_dir)
    areas = run.keep(tables.member_areas)
    return experience.topic_seeking(run.plan(tables.collaboration_flags), areas)


def citation_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return citations per authorship, in columns additive by article, institution and author.

    Summing the raw cited count would count an article once per author.
    """
    attributed = citations.with_citations(
        tables.collaboration_flags(Run(spark, data_dir))
    )
    return attributed.select(*AUTHORSHIP_KEY, *citations.CITATION_COLUMNS)


def normalized_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide the attributed citations by the number of member articles in the research area.

    This keeps large fields from dominating comparisons. Articles without an area are excluded.
    """
    run = Run(spark, data_dir)
    areas = run.keep(tables.member_areas)
    attributed = citations.with_citations(run.plan(tables.collaboration_flags))
    return (
        citations.with_normalized_citations(attributed, areas)
        .filter("research_area_sid IS NOT NULL")
        .select(*AUTHORSHIP_KEY, *citations.NORMALIZED_COLUMNS)
    )


def _load_authorships(spark: SparkSession, data_dir: str) -> DataFrame:
    return Run(spark, data_dir).keep(tables.collaboration_flags)
