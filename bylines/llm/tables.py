"""Locates the corpus tables and tokenizer vocabulary files."""

import os

from pyspark.sql import DataFrame, SparkSession

from bylines.sources.raw import source_path


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table, such as ``documents``, ``labels`` or ``conversations``."""
    return spark.read.parquet(source_path(data_dir, table))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
