"""Helpers for parsing the ``record_json`` column shared by all raw JSON sources.

Each call parses the records once and extracts only the requested fields.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bylines.functions import json


def parse_valid_records(raw_df: DataFrame, **fields: json.Reader) -> DataFrame:
    """Parse ``fields`` into columns, keeping only records that are one complete JSON object."""
    json.allow_repeated_keys(raw_df.sparkSession)
    return raw_df.select("*", F.inline(json.read("record_json", **fields)))


def with_parsed_fields(raw_df: DataFrame, **fields: json.Reader) -> DataFrame:
    """Parse ``fields`` into columns, which are all null for malformed records."""
    json.allow_repeated_keys(raw_df.sparkSession)
    return raw_df.select("*", F.inline_outer(json.read("record_json", **fields)))


def needs_repartition(raw_df: DataFrame) -> bool:
    """Return whether a batch DataFrame has too few partitions to use all cores for parsing."""
    return not raw_df.isStreaming and raw_df.rdd.getNumPartitions() < _cores(raw_df)


def repartition_if_needed(raw_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the default parallelism if ``needs_repartition``, optionally by ``keys``."""
    return (
        raw_df.repartition(_cores(raw_df), *keys)
        if needs_repartition(raw_df)
        else raw_df
    )


def _cores(raw_df: DataFrame) -> int:
    return raw_df.sparkSession.sparkContext.defaultParallelism
