"""Flat, typed views of the raw article, researcher, open-access and exemplar records."""

from pyspark.sql import DataFrame, SparkSession

from bylines.plans import tables
from bylines.plans.run import Run
from bylines.plans.stored_run import store_table
from bylines.staging import articles


def select_member_articles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the raw DOIs of articles with an author at a member institution in any version.

    The harvest queries the registry with these exact values, so case variants are kept separate.
    """
    return store_table(spark, data_dir, output_dir, tables.select_member_articles)


def flatten_article_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per author entry and distinct affiliation of each member article.

    The rows show the original byline, in order, alongside the ids derived from it.
    """
    return tables.flatten_article_authors(Run(spark, data_dir))


def article_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's stated date, index date and derived publication date.

    The publication date is the earliest of seven date fields, since depositors populate them
    inconsistently and none covers all articles. Includes member and non-member articles. Unknown
    dates default to 2030-01-01.
    """
    dates = tables.current_articles(Run(spark, data_dir)).of_anyone(articles.DATES)
    return dates.select(
        "article_doi", "published_date", "index_date", "publication_date"
    )


def article_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles, abstract, publisher, funder and reference count of each member article.

    Array fields, such as titles, use their first element. Markup in text fields is preserved.
    """
    return tables.article_attributes(Run(spark, data_dir))


def article_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per reference of a member article, or one row of nulls if it has none.

    The nineteen fields keep their raw values, and ``reference_index`` is zero-based.
    """
    return tables.article_references(Run(spark, data_dir))


def reference_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each member article's references, with one labelled line per reference.

    The text is part of the embedding input, where it compensates for a missing abstract.
    """
    return tables.reference_text(Run(spark, data_dir))


def article_text_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the embedding and language detection input texts for each member article.

    ``language_input`` excludes the references, which are often in another language. Neither text
    is truncated.
    """
    return tables.article_text_inputs(Run(spark, data_dir))


def exemplar_text_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the embedding input text for the exemplar articles of each research area.

    The format matches the article input, so that their vectors are comparable.
    """
    return tables.exemplar_text_inputs(Run(spark, data_dir))


def open_access_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the open-access flag and PDF URL from each raw open-access response.

    Duplicate and conflicting responses are kept. Error or malformed responses count as closed.
    """
    return tables.open_access_status(Run(spark, data_dir))


def match_affiliations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every affiliation string ever delivered, with its matched member and article count.

    Use this to debug why an article is or is not attributed to a member.
    """
    return tables.match_affiliations(Run(spark, data_dir))


def researcher_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct researcher profiles from both registry formats (API and dump).

    A researcher whose records differ has several profiles, so matching can try every name variant.
    """
    return tables.researcher_profiles(Run(spark, data_dir))


def researcher_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles each researcher claims in either registry format, with cleaned DOIs.

    These link researchers to byline authors and show experience gained outside the alliance.
    """
    return tables.researcher_works(Run(spark, data_dir))


def researcher_employments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each researcher's employments from both registry formats, with the matched member.

    These supply the institution for authors whose affiliation is missing or unrecognised.
    """
    return tables.researcher_employments(Run(spark, data_dir))


def author_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every name variant of each author in the bylines of member articles.

    A name that appears both with and without a registry id is still two authors at this stage.
    """
    return tables.author_names(Run(spark, data_dir))


def collaboration_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the authors and institutions of each member article, with collaboration type flags.

    This is the base authorship table for all metrics. Exactly one of ``is_sole``,
    ``is_internal`` and ``is_external`` is true.
    """
    return tables.collaboration_flags(Run(spark, data_dir))


def coauthor_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-author graph edges, with all name variants of both endpoints.

    Edges are deduplicated across articles and directed from the smaller id to the larger.
    """
    return tables.coauthor_edges(Run(spark, data_dir))
