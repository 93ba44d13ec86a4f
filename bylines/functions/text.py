"""Tokenization and cleanup of natural-language text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text: Column | str, min_length: int) -> Column:
    """Tokenize ``text`` into lowercase words of at least ``min_length`` Unicode letters."""
    return F.regexp_extract_all(F.lower(text), F.lit(rf"\p{{L}}{{{min_length},}}"), 0)


def letter_trigrams(text: Column | str) -> Column:
    """Return overlapping character trigrams of the distinct words, joined and padded by spaces."""
    padded = F.concat(
        F.lit(" "), F.array_join(F.array_distinct(words(text, 1)), " "), F.lit(" ")
    )
    return F.regexp_extract_all(padded, F.lit("(?=(...))"))


def has_letter(text: Column | str) -> Column:
    """Check whether ``text`` contains a Unicode letter."""
    return F.regexp_like(text, F.lit(r"\p{L}"))


def strip_markup(text: Column | str) -> Column:
    """Replace each XML tag in ``text`` with a space."""
    return F.regexp_replace(text, r"</?[A-Za-z][^<>]*>", " ")
