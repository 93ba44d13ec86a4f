"""Materialize intermediate results so that they survive executor loss.

Results are written to the shared directory set by ``spark.checkpoint.dir``. The setting is
optional only in local mode, where the session falls back to its own temporary directory.
"""

import atexit
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

# Unlike the default Parquet codec, zstd compresses hex-encoded IDs to half their size.
HIGH_COMPRESSION_CODEC = "zstd"

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_checkpoint_root_lock = threading.Lock()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, truncating its lineage so that consumers do not recompute it."""
    _checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count."""
    # An ``Observation`` would save a job, but in Spark 4.1 it makes the session unserializable,
    # along with every MLlib model that keeps a training summary.
    materialized = materialize(df)
    return materialized, materialized.count()


def materialize_parquet(df: DataFrame, codec: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet, so that consumers of a wide table can prune columns."""
    path = create_scratch_dir(df.sparkSession)
    df.write.parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Materialize ``df`` as Parquet bucketed by ``key``, so such tables join without a shuffle."""
    spark = df.sparkSession
    table_name = f"bylines_{uuid.uuid4().hex}"
    config_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    num_buckets = min(int(spark.conf.get(config_key)) for config_key in config_keys)
    writer = df.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
    writer.saveAsTable(table_name, format="parquet", path=create_scratch_dir(spark))
    # Spark reads bucketing metadata only from the catalog. The plan retains it after the drop.
    try:
        return spark.table(table_name).select("*")
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def create_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch directory path that all executors can access."""
    return f"{_checkpoint_root(spark)}/tables-{uuid.uuid4().hex}"


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _checkpoint_root_lock:
        if root := sc.getCheckpointDir():
            return root
        configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        sc.setCheckpointDir(configured_dir or _create_temp_dir(sc.master))
        return sc.getCheckpointDir()


def _create_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors of {master} share."
        )
    temp_dir = tempfile.mkdtemp(prefix="bylines-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
