"""Column expressions for personal names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(given_name: Column, family_name: Column) -> Column:
    """Concatenate the given name (with a trailing space) and family name. Either may be null."""
    return F.concat_ws("", F.concat(given_name, F.lit(" ")), family_name)


def initials(name: Column | str) -> Column:
    """Return the uppercased first character of each space-separated word in ``name``."""
    first_chars = F.regexp_extract_all(name, F.lit("([^ ])[^ ]*"))
    return F.transform(first_chars, lambda char: F.upper(char))


def initials_match(left: Column | str, right: Column | str) -> Column:
    """Check whether either array of ``initials`` is a subset of the other."""
    return (F.size(F.array_except(left, right)) == 0) | (
        F.size(F.array_except(right, left)) == 0
    )
