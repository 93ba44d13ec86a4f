"""Author matching and identity resolution."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from bylines.identity import employment, neighborhood, shared_work
from bylines.plans import tables
from bylines.plans.run import DEFAULT_AS_OF, Run
from bylines.plans.stored_run import store_table
from bylines.staging.authors import select_teams


def match_by_shared_work(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each author's closest name matches among researchers who claim the same article.

    No edit ``distance`` threshold is applied here; ``resolve_by_shared_work`` filters the matches.
    """
    return store_table(spark, data_dir, output_dir, tables.match_by_shared_work)


def match_by_neighborhood(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store pairs of similarly named authors who share a co-author whose id sorts between theirs.

    These are candidate duplicates; ``author_components`` keeps the high-confidence matches.
    """
    return store_table(spark, data_dir, output_dir, tables.match_by_neighborhood)


def match_by_neighborhood_undirected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all similarly named author pairs that share named co-authors, with the shared count.

    Includes the candidates that ``match_by_neighborhood`` misses because of id ordering.
    """
    run = Run(spark, data_dir)
    teams = select_teams(run.keep(tables.member_bylines), with_nameless=False)
    return neighborhood.find_undirected_candidates(teams, run.plan(tables.author_names))


def author_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the connected components of author ids linked by high-confidence name matches.

    Each component is likely one person and is labelled with its smallest id. Unmatched authors are
    excluded.
    """
    return store_table(spark, data_dir, output_dir, tables.author_components)


def resolve_by_shared_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each author of each article to a researcher through shared work, where possible.

    Resolving per article avoids merging different people with the same name. Authors who already
    have an id in the byline are unchanged.
    """
    run = Run(spark, data_dir)
    matches = run.plan(tables.identities_by_shared_work)
    return shared_work.include_unmatched_authors(
        matches, run.plan(tables.collaboration_flags)
    )


def resolve_by_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each author in a component to their best registry id, or else the component's.

    An author's best id is the one shared by the most authors in the component.
    """
    return tables.resolve_by_component(Run(spark, data_dir))


def resolved_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the authors after identity resolution by shared work and by component.

    One byline name can map to several resolved authors, since it may refer to different people on
    different articles.
    """
    return tables.resolved_authors(Run(spark, data_dir))


def affiliation_months(
    spark: SparkSession, data_dir: str, as_of: datetime.date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the months before ``as_of`` in which each researcher is affiliated with a member.

    Each employment is extended by twelve months to allow for publication lag.
    """
    return employment.explode_affiliation_months(
        tables.affiliation_spans(Run(spark, data_dir, as_of))
    )


def resolved_collaborations(
    spark: SparkSession, data_dir: str, as_of: datetime.date = DEFAULT_AS_OF
) -> DataFrame:
    """Return authorships with resolved authors and unknown institutions filled from employments.

    This is the input to the fact tables. No articles are added or dropped, and each keeps the
    collaboration type of its original byline.
    """
    return tables.resolved_collaborations(Run(spark, data_dir, as_of))
