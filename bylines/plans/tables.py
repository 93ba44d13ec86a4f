"""Lineage of all derived tables: the transformation and inputs that produce each one.

Recipes use ``run.plan`` for inputs they read once, so that Spark can optimize both steps together
and prune columns, and ``run.keep`` for inputs they read repeatedly.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bylines.content import areas, classification, embedding, keywords
from bylines.identity import employment, neighborhood, resolution, shared_work
from bylines.metrics import collaborativeness, experience, partnerships, spans
from bylines.metrics.novelty import TeamHistory
from bylines.network import citing
from bylines.operators.checks import Expectations
from bylines.operators.key_sets import KeySet
from bylines.operators.packing import pack, packed, apply_with_packed_ids
from bylines.plans import harvest
from bylines.plans.run import Run, bucketed_by
from bylines.sources.scratch import materialize_with_count
from bylines.staging import (
    articles,
    authors,
    open_access,
    references,
    researchers,
    texts,
)
from bylines.staging.current import CurrentArticles, Fields
from bylines.staging.members import Members
from bylines.star import bands, dimensions, facts
from bylines.star.expectations import star_expectations

# The fields of an article record that each layer reads.
STAGING_FIELDS = (
    articles.BYLINE_FIELDS | articles.DESCRIPTION_FIELDS | texts.TEXT_FIELDS
)
STAR_FIELDS = (
    dimensions.DIM_ARTICLE_FIELDS | texts.LANGUAGE_FIELDS | citing.CITATION_FIELDS
)

# These tables are joined on this key to build the fact tables, and some feed both of them. Their
# ids are ``packed``, as in the team and experience tables they are derived from.
_bucketed_by_article = bucketed_by("article_sid")

log = logging.getLogger(__name__)


def parse_articles(run: Run, fields: Fields) -> None:
    """Parse the articles once for all tables that read any of ``fields``.

    Only the language classifier needs non-member articles.
    """
    has_language_fields = texts.LANGUAGE_FIELDS.keys() <= fields.keys()
    non_member_fields = texts.LANGUAGE_FIELDS if has_language_fields else None
    run.keep(current_articles).parse_ahead(fields, non_member_fields)


def parse_sources(run: Run, fields: Fields) -> None:
    """Run ``parse_articles`` and parse the researcher records concurrently."""

    def parsed_articles(run: Run) -> None:
        parse_articles(run, fields)
        run.keep(member_bylines)

    run.keep_all(parsed_articles, parsed_researchers)


def parse_people(run: Run) -> None:
    """Parse the bylines and researcher records needed for author resolution, once each."""
    run.keep_all(member_bylines, parsed_researchers)


def parsed_researchers(run: Run) -> None:
    recipes_by_part = {
        "profile": researcher_profiles,
        "works" if run.holds(researcher_works) else "claims": researcher_works,
        "employments": researcher_employments,
    }
    pending_parts = [
        part for part, recipe in recipes_by_part.items() if not run.is_done(recipe)
    ]
    run.keep(registry_records).parse_ahead(pending_parts)
    run.keep_all(researcher_profiles, researcher_claims, researcher_employments)


# Articles


def members(run: Run) -> Members:
    return Members(run.source("institutions"))


def current_articles(run: Run) -> CurrentArticles:
    return CurrentArticles(run.source("article_records"), run.keep(members))


def member_articles(run: Run, fields: Fields) -> DataFrame:
    return run.keep(current_articles).of_members(fields)


def member_bylines(run: Run) -> DataFrame:
    return member_articles(run, articles.BYLINE_FIELDS)


def select_member_articles(run: Run) -> DataFrame:
    return run.keep(current_articles).member_dois()


def match_affiliations(run: Run) -> DataFrame:
    versions = articles.parse_versions_with_affiliations(run.source("article_records"))
    return authors.affiliation_matches(versions, run.keep(members))


def flatten_article_authors(run: Run) -> DataFrame:
    return authors.author_affiliations(run.plan(member_bylines), run.keep(members))


def article_attributes(run: Run) -> DataFrame:
    return articles.select_attributes(member_articles(run, articles.DESCRIPTION_FIELDS))


def article_references(run: Run) -> DataFrame:
    return references.explode_references(
        member_articles(run, references.REFERENCE_FIELDS)
    )


def reference_text(run: Run) -> DataFrame:
    return references.build_reference_texts(
        member_articles(run, references.REFERENCE_FIELDS)
    )


def article_text_inputs(run: Run) -> DataFrame:
    return texts.build_article_texts(member_articles(run, texts.TEXT_FIELDS))


def dated_texts(run: Run) -> DataFrame:
    return texts.build_texts_with_year(
        member_articles(run, texts.TEXT_FIELDS | articles.DATES)
    )


def exemplars(run: Run) -> DataFrame:
    return texts.parse_exemplar_articles(run.source("area_exemplars"))


def exemplar_text_inputs(run: Run) -> DataFrame:
    return texts.build_exemplar_texts(run.plan(exemplars))


def open_access_status(run: Run) -> DataFrame:
    return open_access.open_access_status(run.source("open_access_records"))


def author_names(run: Run) -> DataFrame:
    return authors.author_names(run.plan(member_bylines))


def collaboration_flags(run: Run) -> DataFrame:
    return authors.build_authorships(run.plan(member_bylines))


def author_lists(run: Run) -> DataFrame:
    return authors.select_teams(run.keep(member_bylines), with_nameless=True)


def coauthor_links(run: Run) -> DataFrame:
    teams = run.plan(author_lists).withColumn("team", F.transform("team", pack))
    return authors.build_coauthor_edges(teams)


def coauthor_edges(run: Run) -> DataFrame:
    is_shared = run.holds(match_by_neighborhood)
    edges = run.keep(coauthor_links) if is_shared else run.plan(coauthor_links)
    return authors.join_author_names(edges, run.plan(author_names))


def citation_index(run: Run) -> DataFrame:
    return member_articles(run, citing.CITATION_FIELDS)


@_bucketed_by_article
def cited_member_count(run: Run) -> DataFrame:
    return citing.cited_counts(packed(run.keep(citation_index)))


# Researcher registry


def pending_doi_lookups(run: Run) -> DataFrame:
    return harvest.pending_dois(
        run.plan(select_member_articles), run.source("doi_lookups")
    )


def pending_researcher_ids(run: Run) -> DataFrame:
    return harvest.pending_ids(
        run.source("doi_lookups"), run.source("researcher_api_records")
    )


def registry_records(run: Run) -> researchers.RegistryRecords:
    api_df = run.source("researcher_api_records")
    dump_df = run.source("researcher_dump_records")
    return researchers.RegistryRecords(api_df, dump_df)


def _registry_part(run: Run, part: str) -> DataFrame:
    return run.keep(registry_records).part(part)


def researcher_profiles(run: Run) -> DataFrame:
    return researchers.extract_profiles(_registry_part(run, "profile"))


def researcher_works(run: Run) -> DataFrame:
    return researchers.works(_registry_part(run, "works"))


def researcher_claims(run: Run) -> DataFrame:
    if run.holds(researcher_works):
        return researchers.claims(run.keep(researcher_works))
    return researchers.claims(
        researchers.extract_dated_works(_registry_part(run, "claims"))
    )


def researcher_employments(run: Run) -> DataFrame:
    return researchers.employments(
        _registry_part(run, "employments"), run.keep(members)
    )


def affiliation_spans(run: Run) -> DataFrame:
    employments = run.plan(researcher_employments)
    claims = run.keep(researcher_claims)
    return employment.build_affiliation_spans(employments, claims, run.as_of)


# Identity resolution


def match_by_shared_work(run: Run) -> DataFrame:
    bylines, claims, profiles = run.keep_all(
        member_bylines, researcher_claims, researcher_profiles
    )
    return shared_work.candidates(bylines, claims, profiles)


def match_by_neighborhood(run: Run) -> DataFrame:
    edges = run.keep(coauthor_links) if run.holds(coauthor_links) else None
    return neighborhood.find_candidates(
        run.keep(author_lists), run.plan(author_names), links=edges
    )


def author_components(run: Run) -> DataFrame:
    # Materialize the matches first, or the initials filter would prevent codegen for their join.
    return neighborhood.find_connected_components(run.keep(match_by_neighborhood))


def identities_by_shared_work(run: Run) -> DataFrame:
    matches = run.plan(match_by_shared_work)
    return shared_work.identities(
        matches, run.plan(researcher_profiles), run.keep(author_names)
    )


def resolve_by_component(run: Run) -> DataFrame:
    components, ids_by_work = run.keep_all(author_components, identities_by_shared_work)
    return neighborhood.resolve_identities(
        components, run.keep(author_names), ids_by_work
    )


def identified_authorships(run: Run) -> DataFrame:
    ids_by_work, ids_by_component = run.keep_all(
        identities_by_shared_work, resolve_by_component
    )
    return resolution.with_identity(
        run.plan(collaboration_flags), ids_by_work, ids_by_component
    )


def resolved_authors(run: Run) -> DataFrame:
    return resolution.build_authors(
        run.plan(identified_authorships), run.keep(author_names)
    )


def resolved_collaborations(run: Run) -> DataFrame:
    return resolution.build_collaborations(
        *run.keep_all(identified_authorships, affiliation_spans)
    )


# Content


def fill_article_vectors(run: Run) -> DataFrame:
    inputs = run.plan(article_text_inputs).select("article_doi", "embedding_input")
    vectors = run.source("article_vectors")
    if run.holds(article_text_inputs):
        # Filter by DOI first to avoid shuffling the texts of all other articles.
        dois = embedding.find_articles_without_vectors(
            inputs.select("article_doi"), vectors
        )
        inputs = KeySet.of(dois).narrow(inputs)
    unembedded = embedding.find_articles_without_vectors(inputs, vectors)
    pending, count = materialize_with_count(
        run.pending(fill_article_vectors, unembedded)
    )
    log.info("fill_article_vectors: %d articles are pending", count)
    return embedding.with_embedding(pending)


def embed_exemplars(run: Run) -> DataFrame:
    return embedding.with_embedding(run.plan(exemplar_text_inputs))


def embed_and_classify_articles(run: Run) -> DataFrame:
    vectors, exemplar_vectors = run.keep_all(fill_article_vectors, embed_exemplars)
    pending = run.pending(embed_and_classify_articles, vectors)
    return areas.classify_embedded(pending, exemplar_vectors)


def classify_research_area(run: Run) -> DataFrame:
    vectors = areas.article_vectors(run.source("article_vectors"))
    pending = run.pending(classify_research_area, vectors)
    return areas.classify(pending, run.source("exemplar_vectors"))


def article_research_area(run: Run) -> DataFrame:
    classified = run.plan(classify_research_area)
    ids = (
        run.keep(member_bylines)
        if run.holds(member_bylines)
        else member_articles(run, {})
    )
    return areas.link_to_dimensions(classified, ids, run.source("research_areas"))


def member_areas(run: Run) -> DataFrame:
    run.keep(member_bylines)
    return areas.get_linked_article_areas(run.plan(article_research_area))


def article_measures(run: Run) -> None:
    """Precompute the fact table inputs that depend only on articles, during identity resolution."""
    run.keep(classify_article_language)
    run.keep_all(member_areas, cited_member_count)


def language_inputs(run: Run) -> DataFrame:
    return texts.build_language_inputs(member_articles(run, texts.LANGUAGE_FIELDS))


def classify_article_language(run: Run) -> DataFrame:
    parse_articles(run, texts.LANGUAGE_FIELDS)
    pending = run.pending(classify_article_language, run.plan(language_inputs))
    non_member_texts = texts.build_language_inputs(
        run.keep(current_articles).outside(texts.LANGUAGE_FIELDS)
    )
    return classification.languages(pending, non_member_texts, run.plan(exemplars))


def fill_article_keywords(run: Run) -> DataFrame:
    corpus = run.keep(article_text_inputs)
    return keywords.extract_top_keywords(
        run.pending(fill_article_keywords, corpus), corpus
    )


# Metrics on resolved collaborations


def resolved_teams(run: Run) -> DataFrame:
    return partnerships.build_teams(packed(run.keep(resolved_collaborations)))


def resolved_history(run: Run) -> TeamHistory:
    return TeamHistory(run.keep(resolved_teams))


@_bucketed_by_article
def resolved_novelty(run: Run) -> DataFrame:
    return run.keep(resolved_history).novelty_index()


@_bucketed_by_article
def resolved_spans(run: Run) -> DataFrame:
    return spans.spans_from_teams(run.keep(resolved_teams))


def resolved_rates(run: Run) -> DataFrame:
    return apply_with_packed_ids(
        run.keep(resolved_collaborations), collaborativeness.ranked_rates
    )


def resolved_experience(run: Run) -> DataFrame:
    collaborations = run.keep(resolved_collaborations)
    names = run.keep(author_names)
    claims = run.keep(researcher_claims)
    return experience.author_experience(packed(collaborations), packed(names), claims)


@_bucketed_by_article
def resolved_seekers(run: Run) -> DataFrame:
    inputs = run.keep_all(resolved_collaborations, member_areas)
    return facts.group_seekers_by_article(
        experience.topic_seeking(*map(packed, inputs))
    )


@_bucketed_by_article
def resolved_measures(run: Run) -> DataFrame:
    history, experience_df, areas_df = run.keep_all(
        resolved_history, resolved_experience, member_areas
    )
    flagged = history.with_new_flags(
        packed(run.keep(resolved_collaborations)), experience_df
    )
    return facts.authorship_measures(flagged, packed(areas_df))


# Star schema


def expectations(run: Run) -> dict[str, Expectations]:
    return star_expectations(run.keep(members).sids)


def dim_article(run: Run) -> DataFrame:
    parse_articles(run, dimensions.DIM_ARTICLE_FIELDS | texts.LANGUAGE_FIELDS)
    articles_df = member_articles(run, dimensions.DIM_ARTICLE_FIELDS)
    languages = run.plan(classify_article_language)
    vectors = run.source("article_vectors")
    return dimensions.dim_article(articles_df, languages, vectors)


@_bucketed_by_article
def article_relevance(run: Run) -> DataFrame:
    return packed(run.plan(dim_article).select("article_sid", "is_relevant"))


def dim_author(run: Run) -> DataFrame:
    collaborations = run.keep(resolved_collaborations)
    authors_df, rates = run.keep_all(resolved_authors, resolved_rates)
    return dimensions.dim_author(authors_df, collaborations, rates)


def dim_institution(run: Run) -> DataFrame:
    return dimensions.dim_institution(run.source("institutions"))


def dim_research_area(run: Run) -> DataFrame:
    return dimensions.dim_research_area(run.source("research_areas"))


def dim_date(run: Run) -> DataFrame:
    return dimensions.dim_date(run.spark)


def dim_bands(run: Run) -> DataFrame:
    return bands.dim_bands(run.spark)


def fact_collaboration(run: Run) -> DataFrame:
    parse_sources(run, dimensions.DIM_ARTICLE_FIELDS | texts.LANGUAGE_FIELDS)
    inputs = run.keep_all(
        resolved_measures, resolved_seekers, resolved_spans, article_relevance
    )
    return facts.fact_collaboration(*inputs)


def fact_article(run: Run) -> DataFrame:
    parse_sources(run, articles.BYLINE_FIELDS | citing.CITATION_FIELDS)
    inputs = run.keep_all(
        resolved_measures,
        resolved_novelty,
        resolved_spans,
        resolved_rates,
        cited_member_count,
    )
    return facts.fact_article(*inputs)


def fact_collaboration_novelty(run: Run) -> DataFrame:
    inputs = run.keep_all(resolved_collaborations, resolved_novelty)
    return facts.fact_collaboration_novelty(*inputs)


def fact_author_collaborativeness(run: Run) -> DataFrame:
    return facts.fact_author_collaborativeness(run.keep(resolved_rates))


STAGING_TABLES = (
    flatten_article_authors,
    article_attributes,
    article_references,
    reference_text,
    article_text_inputs,
    exemplar_text_inputs,
    open_access_status,
    researcher_profiles,
    researcher_works,
    researcher_employments,
    author_names,
    collaboration_flags,
    coauthor_edges,
)

STAR_TABLES = (
    dim_article,
    dim_author,
    dim_institution,
    dim_research_area,
    dim_date,
    dim_bands,
    fact_collaboration,
    fact_article,
    fact_collaboration_novelty,
    fact_author_collaborativeness,
)

# When stored, these tables process only missing articles and never update existing rows.
APPEND_ONLY_TABLES = (
    fill_article_vectors,
    embed_and_classify_articles,
    classify_research_area,
    classify_article_language,
    fill_article_keywords,
)

# Inputs other than the raw tables: the current member article records and the reporting date.
MEMBER_ARTICLES = "member articles"
AS_OF = "as of"

_ALL_VERSIONS_INPUTS = ("article_records", "institutions")
_RESEARCHER_INPUTS = ("researcher_api_records", "researcher_dump_records")
_VECTOR_INPUTS = ("article_vectors", "exemplar_vectors")
_RESOLUTION_INPUTS = (MEMBER_ARTICLES, *_RESEARCHER_INPUTS, AS_OF)

# Upstream dependencies of each stored table. For append-only tables, a change can only add rows.
INPUTS = {
    select_member_articles: _ALL_VERSIONS_INPUTS,
    pending_doi_lookups: (*_ALL_VERSIONS_INPUTS, "doi_lookups"),
    pending_researcher_ids: ("doi_lookups", "researcher_api_records"),
    flatten_article_authors: (MEMBER_ARTICLES,),
    article_attributes: (MEMBER_ARTICLES,),
    article_references: (MEMBER_ARTICLES,),
    reference_text: (MEMBER_ARTICLES,),
    article_text_inputs: (MEMBER_ARTICLES,),
    exemplar_text_inputs: ("area_exemplars",),
    open_access_status: ("open_access_records",),
    researcher_profiles: _RESEARCHER_INPUTS,
    researcher_works: _RESEARCHER_INPUTS,
    researcher_employments: (*_RESEARCHER_INPUTS, "institutions"),
    author_names: (MEMBER_ARTICLES,),
    collaboration_flags: (MEMBER_ARTICLES,),
    coauthor_edges: (MEMBER_ARTICLES,),
    match_by_shared_work: (MEMBER_ARTICLES, *_RESEARCHER_INPUTS),
    match_by_neighborhood: (MEMBER_ARTICLES,),
    author_components: (MEMBER_ARTICLES,),
    resolved_collaborations: _RESOLUTION_INPUTS,
    fill_article_vectors: (MEMBER_ARTICLES, "article_vectors"),
    classify_research_area: _VECTOR_INPUTS,
    classify_article_language: (MEMBER_ARTICLES,),
    dim_article: (MEMBER_ARTICLES, "article_vectors"),
    dim_author: _RESOLUTION_INPUTS,
    dim_institution: ("institutions",),
    dim_research_area: ("research_areas",),
    dim_date: (),
    dim_bands: (),
    fact_collaboration: (*_RESOLUTION_INPUTS, *_VECTOR_INPUTS, "research_areas"),
    fact_article: (*_RESOLUTION_INPUTS, *_VECTOR_INPUTS, "research_areas"),
    fact_collaboration_novelty: _RESOLUTION_INPUTS,
    fact_author_collaborativeness: _RESOLUTION_INPUTS,
}
