"""Streaming sources for raw tables: read a landing directory or replay a stored table."""

from pyspark.sql import DataFrame, SparkSession

from bylines.sources.raw import SCHEMAS

BYTES_PER_BATCH = 64 * 2**30


def read_file_stream(
    spark: SparkSession, path: str, table: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files from ``path`` using the schema of the raw ``table``.

    Each micro-batch reads whole files up to ``bytes_per_batch``, or a single larger file.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(path)


def replay_source(
    spark: SparkSession,
    data_dir: str,
    table: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Replay a raw table as a stream to backfill a job from historical data."""
    # Spark requires a directory or a glob pattern. This glob also matches a single file.
    return read_file_stream(
        spark, f"{data_dir}/{{{table}.parquet}}", table, bytes_per_batch
    )
