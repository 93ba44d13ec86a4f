"""Encode ids as binary for steps whose shuffle data consists mostly of ids.

Most ids are 32-character hex MD5 digests, which the fast shuffle codec cannot compress. A packed
digest is a zero byte followed by its 16 bytes, so digests keep their order and sort before
``UNKNOWN``. Any other id keeps its text and can still be compared with a literal. Unlike
``OrderedIdMapping``, this requires no join.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ID_COLUMN_PATTERN = re.compile(r"(article|author|employee)_sid(_[abc])?$")


def pack(sid: Column) -> Column:
    """Encode a string id as binary."""
    digest = F.concat(F.lit(b"\0"), F.unhex(sid))
    return F.when(sid.rlike(r"\A[0-9a-f]{32}\z"), digest).otherwise(sid.cast("binary"))


def unpack(sid: Column) -> Column:
    """Decode an id produced by ``pack`` back to its original string."""
    is_digest = (F.length(sid) == 17) & (F.substring(sid, 1, 1) == F.lit(b"\0"))
    return F.when(is_digest, F.lower(F.hex(F.substring(sid, 2, 16)))).otherwise(
        sid.cast("string")
    )


def packed(rows: DataFrame, *columns: str) -> DataFrame:
    """Apply ``pack`` to string ``columns``; defaults to article, author and employee ids."""
    return _convert_columns(rows, columns, "string", pack)


def unpacked(rows: DataFrame, *columns: str) -> DataFrame:
    """Apply ``unpack`` to binary ``columns``; defaults to article, author and employee ids."""
    return _convert_columns(rows, columns, "binary", unpack)


def apply_with_packed_ids(
    rows: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` with ids packed, then restore the id columns to their original types."""
    result = transform(packed(rows))
    string_columns = _columns_of_type(rows, (), "string")
    return unpacked(result, *string_columns) if string_columns else result


def _convert_columns(
    rows: DataFrame,
    columns: Sequence[str],
    dtype: str,
    convert: Callable[[Column], Column],
) -> DataFrame:
    selected = _columns_of_type(rows, columns, dtype)
    return (
        rows.withColumns({name: convert(F.col(name)) for name in selected})
        if selected
        else rows
    )


def _columns_of_type(rows: DataFrame, columns: Sequence[str], dtype: str) -> list[str]:
    requested = columns or list(filter(_ID_COLUMN_PATTERN.search, rows.columns))
    return [
        name
        for name, column_type in rows.dtypes
        if name in requested and column_type == dtype
    ]
