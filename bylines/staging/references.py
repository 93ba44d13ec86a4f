"""Explode article reference lists into rows or format them as text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bylines.functions import json

# Reference fields in output order, mapped to their labels in the formatted text.
REFERENCE_LABELS = {
    "DOI": "DOI",
    "ISSN": "issn",
    "issue": "Issue",
    "key": "Key",
    "series-title": "Series title",
    "isbn-type": "ISBN type",
    "doi-asserted-by": "DOI asserted by",
    "first-page": "First page",
    "ISBN": "ISBN",
    "component": "Component",
    "article-title": "Article title",
    "volume-title": "Volume title",
    "volume": "Volume",
    "author": "Author",
    "year": "Year",
    "unstructured": "Unstructured",
    "edition": "Edition",
    "journal-title": "Journaltitle",
    "issn-type": "ISSN type",
}

# Output column name for each reference field.
_COLUMN_BY_FIELD = {
    field: "ref_" + field.lower().replace("-", "_") for field in REFERENCE_LABELS
}

_REFERENCE_READER = json.struct(
    **{column: json.text(field) for field, column in _COLUMN_BY_FIELD.items()}
)
REFERENCE_FIELDS = {"references": json.items("reference", _REFERENCE_READER)}


def explode_references(articles: DataFrame) -> DataFrame:
    """Return one row per reference, or one row of null fields for an article with none."""
    entries = F.posexplode_outer("references").alias("reference_index", "entry")
    exploded = articles.select("article_doi", entries)
    return exploded.select("article_doi", "reference_index", "entry.*")


def format_references() -> Column:
    """Format ``references`` as text, with one line of labelled, non-empty fields per reference."""
    field_exprs = ", ".join(
        f"IF(entry.{column} != '', '{REFERENCE_LABELS[field]}:' || entry.{column}, NULL)"
        for field, column in _COLUMN_BY_FIELD.items()
    )
    lines = F.expr(f"transform(references, entry -> concat_ws(', ', {field_exprs}))")
    return F.array_join(lines, "\n").alias("references_text")


def build_reference_texts(articles: DataFrame) -> DataFrame:
    """Return each article's ``references_text``, which is empty if it has no references."""
    return articles.select("article_doi", format_references())
