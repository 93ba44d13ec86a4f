"""DataFrame helpers shared by several operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bylines.operators.joins import broadcast_if_small, lookup
from bylines.sources.scratch import materialize


def select_ids_and_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to avoid column name collisions."""
    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
    )


def row_key() -> Column:
    """Return a document hash key that tolerates null or duplicate ids. Equal rows share a key."""
    doc_id = F.col("doc_id").cast("long")
    text = F.col("text").cast("string")
    return F.xxhash64(doc_id, doc_id.isNull(), text, text.isNull()).alias("row_key")


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct so they cannot collide with helper columns.

    Select ``row.*`` to unpack it.
    """
    return F.struct("*").alias("row")


def hash_bucket(num_buckets: int, *keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic bucket id in ``[0, num_buckets)``."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int")


def explode_range(count: int | Column) -> Column:
    """Explode each row into one row per integer in ``[0, count)``."""
    return F.explode(F.sequence(F.lit(0), (F.lit(count) - 1).cast("int")))


def materialize_for_join(df: DataFrame, row_weight: Column | None = None) -> DataFrame:
    """Eagerly materialize a narrow DataFrame and add a broadcast hint if it is small.

    Broadcasting avoids shuffling the texts joined to it. For rows that contain arrays,
    ``row_weight`` sets how many rows each one counts as.
    """
    materialized = materialize(df)
    size = (
        materialized.count()
        if row_weight is None
        else materialized.agg(F.sum(row_weight)).first()[0]
    )
    return broadcast_if_small(materialized, size or 0)


def deduplicate_rows(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep one row of ``df`` for each ``row_key`` duplicated in the narrow DataFrame ``keys``.

    Duplicates are rare, and only those rows are shuffled.
    """
    duplicate_keys = materialize_for_join(
        keys.groupBy("row_key").count().filter("count > 1").drop("count")
    )
    if duplicate_keys.isEmpty():
        return df
    deduplicated = lookup(df, duplicate_keys, ["row_key"], "semi").dropDuplicates(
        ["row_key"]
    )
    return lookup(df, duplicate_keys, ["row_key"], "anti").union(deduplicated)
