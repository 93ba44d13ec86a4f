"""Filter a Parquet table by file and row index to avoid shuffling wide rows.

Rows are selected using a few narrow columns. The selection is encoded as a bitmap with one word per
64 rows of a file, which is broadcast for up to about 30 million rows. Larger bitmaps are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bylines.operators.joins import broadcast_if_small, lookup
from bylines.sources.scratch import materialize_with_count

ROW_POSITION_COLUMNS = ("_file", "_row")

_WORD_INDEX_SQL = "_row DIV 64"
_BIT_MASK_SQL = "shiftleft(1L, int(_row % 64))"


def with_row_position(scan: DataFrame) -> DataFrame:
    """Add ``ROW_POSITION_COLUMNS`` to a ``scan`` of Parquet files, which must not change."""
    return scan.selectExpr(
        "*", "xxhash64(_metadata.file_path) _file", "_metadata.row_index _row"
    )


def filter_by_row_position(df: DataFrame, positions: DataFrame) -> DataFrame:
    """Keep rows whose ``ROW_POSITION_COLUMNS`` are in ``positions``, which is evaluated eagerly."""
    by_word = positions.groupBy(
        F.expr("_file AS _chosen_file"), F.expr(f"{_WORD_INDEX_SQL} AS _word")
    )
    bitmap_with_count = materialize_with_count(
        by_word.agg(F.expr(f"bit_or({_BIT_MASK_SQL}) AS _bits"))
    )
    is_selected = F.expr(
        f"_file = _chosen_file AND {_WORD_INDEX_SQL} = _word AND (_bits & {_BIT_MASK_SQL}) != 0"
    )
    return lookup(
        df, broadcast_if_small(*bitmap_with_count), [is_selected], "semi"
    ).drop(*ROW_POSITION_COLUMNS)
