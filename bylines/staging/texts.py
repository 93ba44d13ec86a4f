"""Build input texts for the embedding, language and keyword models."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bylines.functions import json
from bylines.staging.articles import ATTRIBUTES, DECLARED_LANGUAGE
from bylines.staging.records import with_parsed_fields
from bylines.staging.references import REFERENCE_FIELDS, format_references

# Embedding input format: a prefix, followed by one labelled line per column.
EMBEDDING_PREFIX = "query:"
MISSING_PLACEHOLDER = "/"
ARTICLE_LABELS = {
    "title": "Title",
    "short_title": "Short Title",
    "subtitle": "Subtitle",
    "abstract": "Abstract",
    "references_text": "References",
}
EXEMPLAR_LABELS = {"title": "Title", "abstract": "Abstract"}

# Text fields of the article itself, excluding its references.
_TITLE_ABSTRACT_FIELDS = {
    name: ATTRIBUTES[name] for name in ("title", "short_title", "subtitle", "abstract")
}

TEXT_FIELDS = {**_TITLE_ABSTRACT_FIELDS, **REFERENCE_FIELDS}
LANGUAGE_FIELDS = {**_TITLE_ABSTRACT_FIELDS, "declared_language": DECLARED_LANGUAGE}


def build_article_texts(articles: DataFrame) -> DataFrame:
    """Build each article's full ``embedding_input`` and ``language_input`` from ``TEXT_FIELDS``."""
    model_inputs = _embedding_input(ARTICLE_LABELS), _language_input(
        _TITLE_ABSTRACT_FIELDS
    )
    return articles.select("*", format_references()).select(
        "article_doi", *model_inputs
    )


def build_texts_with_year(articles: DataFrame) -> DataFrame:
    """Return each article's ``embedding_input`` and the ``year`` of its ``publication_date``."""
    year = F.year("publication_date").alias("year")
    text = _embedding_input(ARTICLE_LABELS)
    return articles.select("*", format_references()).select("article_doi", year, text)


def build_language_inputs(articles: DataFrame) -> DataFrame:
    """Return ``declared_language`` and ``language_input`` per article, from ``LANGUAGE_FIELDS``."""
    return articles.select(
        "article_doi", "declared_language", _language_input(_TITLE_ABSTRACT_FIELDS)
    )


def parse_exemplar_articles(raw_df: DataFrame) -> DataFrame:
    """Return each exemplar's DOI, language and model inputs. Malformed records parse as nulls."""
    parsed = with_parsed_fields(
        raw_df,
        article_doi=json.text("DOI"),
        declared_language=DECLARED_LANGUAGE,
        **{name: ATTRIBUTES[name] for name in EXEMPLAR_LABELS},
    )
    model_inputs = _embedding_input(EXEMPLAR_LABELS), _language_input(EXEMPLAR_LABELS)
    return parsed.select("area_code", "article_doi", "declared_language", *model_inputs)


def build_exemplar_texts(exemplars: DataFrame) -> DataFrame:
    """Return each area's distinct embedding inputs from ``parse_exemplar_articles`` output."""
    return exemplars.select("area_code", "article_doi", "embedding_input").distinct()


def _language_input(columns: Iterable[str]) -> Column:
    lines = (F.concat(column, F.lit("\n")) for column in columns)
    return F.concat_ws("", *lines).alias("language_input")


def _embedding_input(labels: Mapping[str, str]) -> Column:
    lines = (
        F.concat(F.lit(f"{label}:"), F.coalesce(column, F.lit(MISSING_PLACEHOLDER)))
        for column, label in labels.items()
    )
    return F.concat_ws("\n", F.lit(EMBEDDING_PREFIX), *lines).alias("embedding_input")
