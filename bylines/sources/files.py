"""File-level change tracking for raw tables, so that a job reads only the files it needs.

A file ID is a hash of path, size and modification time, so a rewritten file is treated as new.
File lists are collected on the driver, as with Spark's own file listing.
"""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bylines.sources.store import Table


class FiledRows(NamedTuple):
    """A table's ``rows``, tagged with their source ``file`` ID, and the IDs of all ``files``."""

    rows: DataFrame
    files: set[int]

    @classmethod
    def of(cls, scans: Sequence[DataFrame], paths: Sequence[str]) -> "FiledRows":
        """Union ``scans``, which together cover ``paths``, and tag each row with its file ID."""
        df = reduce(DataFrame.unionByName, map(_with_file_id, scans))
        return cls(df, collect_file_ids(list_files(df.sparkSession, paths)))

    def in_files(self, file_ids: Collection[int]) -> DataFrame:
        """Return the rows from the given files. Spark prunes all other files from the scan."""
        matching_ids = self.files.intersection(file_ids)
        return self.rows.filter(
            f"file IN ({', '.join(map(str, matching_ids))})"
            if matching_ids
            else "false"
        )


class FileChanges(NamedTuple):
    """The unprocessed ``files``, and whether any previously tracked file has been removed."""

    files: set[int]
    any_withdrawn: bool


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list the ``file`` IDs under ``paths`` without opening the files."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return _with_file_id(reader.load(list(paths))).select("file")


def collect_file_ids(df: DataFrame) -> set[int]:
    """Collect the distinct IDs in the ``file`` column."""
    return {file_id for (file_id,) in df.select("file").distinct().collect()}


@contextmanager
def new_files(
    ledger: Table, present: set[int], is_whole: bool = True
) -> Iterator[FileChanges]:
    """Yield the changes between the ``present`` files and those tracked in ``ledger``.

    Files are marked as processed only if the block exits without an error and ``is_whole`` is
    true, meaning that it reads all of their rows. Otherwise the next run yields them again.
    """

    def write_ledger(read_status: dict[int, bool]) -> None:
        columns = pa.array(read_status.keys(), pa.int64()), pa.array(
            read_status.values(), pa.bool_()
        )
        df = ledger.spark.createDataFrame(pa.table(columns, names=["file", "is_read"]))
        ledger.replace(df.coalesce(1))

    tracked_files = dict(ledger.read().collect()) if ledger.exists() else {}
    # Register files up front, so a removal is detected even if a failed job used part of the file.
    if present - tracked_files.keys():
        write_ledger(dict.fromkeys(present, False) | tracked_files)
    unprocessed_ids = {file_id for file_id in present if not tracked_files.get(file_id)}
    yield FileChanges(
        unprocessed_ids, any_withdrawn=not tracked_files.keys() <= present
    )
    if is_whole and tracked_files != dict.fromkeys(present, True):
        write_ledger(dict.fromkeys(present, True))


def _with_file_id(scan: DataFrame) -> DataFrame:
    metadata_columns = (
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    )
    return scan.withColumn("file", F.xxhash64(*metadata_columns))
