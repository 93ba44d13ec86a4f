"""Surrogate keys, sentinel values, and extraction of public identifiers from free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel values used instead of null ids, so keys are never null and joins do not drop rows.
UNKNOWN = "n/a"
OTHER = "OTHER"

# Patterns for a researcher's ORCID iD and an article's DOI embedded in URLs or other text.
_REGISTRY_ID = r"\d{4}-\d{4}-\d{4}-\d{4}"
_DOI = r"10\.\d{4,9}/[-._;()/:A-Za-z0-9]+"


def surrogate_id(*cols: Column | str) -> Column:
    """Return the MD5 hash of the concatenated non-null ``cols``, or null if all are null."""
    return F.when(F.coalesce(*cols).isNotNull(), F.md5(F.concat_ws("", *cols)))


def author_id(full_name: Column, orcid_id: Column) -> Column:
    """Hash the author's ORCID iD, falling back to their name. An empty name yields ``UNKNOWN``."""
    return F.when(full_name == "", UNKNOWN).otherwise(
        F.md5(F.coalesce(orcid_id, full_name))
    )


def is_member(institution_sid: Column) -> Column:
    """Check whether an id refers to a member institution rather than a sentinel value."""
    return ~institution_sid.isin(UNKNOWN, OTHER)


def null_if_unknown(sid_col: str) -> Column:
    """Replace ``UNKNOWN`` with null in ``sid_col`` so that aggregates ignore it."""
    return F.nullif(sid_col, F.lit(UNKNOWN))


def unknown_if_null(value: Column | str) -> Column:
    """Replace a null ``value`` with ``UNKNOWN``."""
    return F.coalesce(value, F.lit(UNKNOWN))


def extract_registry_id(text: Column | str) -> Column:
    """Extract the first all-digit ORCID iD from ``text``, or null if there is none."""
    return F.regexp_substr(text, F.lit(_REGISTRY_ID))


def extract_doi(text: Column | str) -> Column:
    """Extract the first DOI from ``text`` in lowercase, or null if there is none."""
    return F.lower(F.regexp_substr(text, F.lit(_DOI)))
