"""Parquet tables with atomic commits, so that a failed job never exposes a partial write.

Each write goes to a new directory, ``<table>/<number>_<mode>_<label>_<nonce>``, and is published by
creating an empty marker file in it. A table consists of its latest published ``replace`` and all
later published writes. An ``append`` adds rows, and a ``patch`` also hides earlier rows with
matching keys. A mode such as ``append-5`` marks a compaction of all writes from number 5 onward.

Nothing is renamed or deleted, so this is safe on object stores and for concurrent readers.
Each table supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bylines.operators.key_sets import KeySet
from bylines.operators.ranking import first_per_key
from bylines.sources.scratch import HIGH_COMPRESSION_CODEC, create_scratch_dir

REPLACE = "replace"
APPEND = "append"
PATCH = "patch"

# Number of similarly sized writes that are compacted into one.
FAN_IN = 8

_PUBLISH_MARKER = "_PUBLISHED"
_LABEL_PATTERN = re.compile(r"[A-Za-z0-9.-]*")
_BYTES_PER_FILE = 2**25


class MissingTableError(LookupError):
    """Raised when reading a table that has never been published."""


class Write(NamedTuple):
    """One write directory of a table. It supersedes earlier writes numbered ``since`` or higher.

    ``label`` is a caller-defined tag and must not contain underscores.
    """

    number: int
    mode: str
    label: str
    path: str
    since: int

    @classmethod
    def at(cls, path: str) -> "Write":
        number, mode_spec, label, _ = PurePosixPath(path).name.split("_")
        mode, _, since = mode_spec.partition("-")
        return cls(
            int(number),
            mode,
            label,
            path,
            0 if mode == REPLACE else int(since or number),
        )

    @property
    def name(self) -> str:
        return PurePosixPath(self.path).name

    @property
    def rows_path(self) -> str:
        return f"{self.path}/rows" if self.mode == PATCH else self.path

    @property
    def keys_path(self) -> str:
        return f"{self.path}/keys"


@dataclass(frozen=True)
class Table:
    """A Parquet table stored under ``path``."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        return bool(self.writes())

    def writes(self) -> list[Write]:
        """Return the writes in the table's current snapshot, oldest first."""
        active_writes: list[Write] = []
        for write in reversed(self._published()):
            if not active_writes or write.number < active_writes[-1].since:
                active_writes.append(write)
        return active_writes[::-1]

    def label(self) -> str | None:
        """Return the label of the latest published write, if any."""
        return next((write.label for write in reversed(self._published())), None)

    def patches_after(self, write_number: int) -> list[Write] | None:
        """Return the active writes after ``write_number`` if all are patches, otherwise None."""
        later_writes = [write for write in self.writes() if write.number > write_number]
        return (
            later_writes if all(write.mode == PATCH for write in later_writes) else None
        )

    def superseded(self) -> list[str]:
        """List the paths of superseded writes and abandoned drafts for a retention job to delete.

        Drafts newer than all published writes may still be in progress and are excluded.
        """
        all_writes = self._folders("")
        active_writes = self.writes()
        latest_number = max((write.number for write in active_writes), default=0)
        return [
            write.path
            for write in all_writes
            if write.number <= latest_number and write not in active_writes
        ]

    def read(self) -> DataFrame:
        writes = self.writes()
        if not writes:
            raise MissingTableError(f"No table has been stored at {self.path}.")
        return self._rows(writes)

    def missing(self, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is not yet in the table."""
        if not self.exists():
            return df
        return df.join(self.read().select(*key_columns), list(key_columns), "left_anti")

    def replace(self, df: DataFrame, label: str = "") -> None:
        self.publish(self.draft(df, REPLACE, label))

    def append(self, df: DataFrame, label: str = "") -> None:
        self.publish(self.draft(df, APPEND, label))

    def patch(self, df: DataFrame, keys: DataFrame, label: str = "") -> None:
        """Atomically replace the existing rows that match ``keys`` with ``df``.

        Keys with no rows in ``df`` are deleted. All patches of a table must share key columns.
        """
        self.publish(self.draft(df, PATCH, label, keys=keys))

    def append_missing(self, batch: DataFrame, key_columns: Sequence[str]) -> None:
        """Idempotently append the rows of ``batch`` whose key is not yet in the table.

        Existing rows with other keys need no shuffle. The batch is read several times.
        """
        if self.exists():
            existing_keys = KeySet(batch.select(*key_columns)).narrow(
                self.read().select(*key_columns)
            )
            batch = batch.join(existing_keys, list(key_columns), "left_anti")
        self.append(batch)

    def compact(
        self,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        fan_in: int = FAN_IN,
    ) -> None:
        """Run size-tiered compaction once ``fan_in`` or more recent writes are similar in size.

        A write is merged with all later ones when it is at most twice their mean size. This keeps
        the write count low, and data is rewritten only when its write grows severalfold: ``log n``
        times in ``n`` batches. ``combine`` may reduce the merged rows. The latest label is kept.
        """
        writes = self.writes()
        start_indices = range(len(writes) - max(fan_in, 2) + 1)
        sizes = (
            [_get_dir_size(self.spark, write.path) for write in writes]
            if start_indices
            else []
        )
        eligible_starts = (
            i
            for i in start_indices
            if sizes[i] * (fan_in - 1) <= 2 * sum(sizes[i + 1 :])
        )
        if (start := next(eligible_starts, None)) is None:
            return
        writes_to_merge = writes[start:]
        key_paths = [
            write.keys_path
            for write in writes_to_merge
            if write.mode == PATCH and start
        ]
        keys = self.spark.read.parquet(*key_paths).distinct() if key_paths else None
        mode = (
            f"{PATCH if key_paths else APPEND}-{writes_to_merge[0].since}"
            if start
            else REPLACE
        )
        compacted = combine(self._rows(writes_to_merge)).coalesce(
            sum(sizes[start:]) // _BYTES_PER_FILE + 1
        )
        self.publish(self.draft(compacted, mode, writes_to_merge[-1].label, keys=keys))

    def draft(
        self,
        df: DataFrame,
        mode: str,
        label: str = "",
        partition_by: str | None = None,
        keys: DataFrame | None = None,
    ) -> Write:
        """Stage ``df`` as an unpublished write, so it can be validated before readers see it."""
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"A label may hold only letters, digits, '.' and '-': {label!r}"
            )
        next_number = max((write.number for write in self._published()), default=0) + 1
        write = Write.at(
            f"{self.path}/{next_number:08d}_{mode}_{label}_{uuid.uuid4().hex[:8]}"
        )
        df.write.parquet(
            write.rows_path,
            partitionBy=partition_by,
            compression=HIGH_COMPRESSION_CODEC,
        )
        if write.mode == PATCH:
            keys.write.parquet(write.keys_path, compression=HIGH_COMPRESSION_CODEC)
        return write

    def publish(self, draft: Write) -> None:
        """Atomically commit a draft to the table."""
        file_system, marker = _get_fs_and_path(
            self.spark, f"{draft.path}/{_PUBLISH_MARKER}"
        )
        file_system.create(marker).close()

    def _published(self) -> list[Write]:
        return self._folders(f"/{_PUBLISH_MARKER}")

    def _folders(self, suffix: str) -> list[Write]:
        paths = _glob(self.spark, f"{self.path}/[0-9]*_*_*_*{suffix}")
        names = ((path.parent if suffix else path).name for path in paths)
        return sorted(Write.at(f"{self.path}/{name}") for name in names)

    def _rows(self, writes: Sequence[Write]) -> DataFrame:
        """Read ``writes``, excluding rows replaced or deleted by a later patch among them."""
        all_rows = self.spark.read.parquet(*(write.rows_path for write in writes))
        patches = {
            i: write for i, write in enumerate(writes) if i and write.mode == PATCH
        }
        if not patches:
            return all_rows
        keys = self.spark.read.parquet(*(write.keys_path for write in patches.values()))

        def read_with_write_index(
            path: str, template: DataFrame, write_index: Column
        ) -> DataFrame:
            return (
                self.spark.read.schema(template.schema)
                .parquet(path)
                .withColumn("_write", write_index)
            )

        scans = (
            read_with_write_index(write.rows_path, all_rows, F.lit(i))
            for i, write in enumerate(writes)
        )
        tombstone_scans = (
            read_with_write_index(
                write.keys_path, keys, F.explode(F.sequence(F.lit(0), F.lit(i - 1)))
            )
            for i, write in patches.items()
        )
        tombstones = KeySet(reduce(DataFrame.union, tombstone_scans))
        return tombstones.drop(reduce(DataFrame.union, scans)).drop("_write")


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that keeps the row with the highest ``precedence`` values per ``key``.

    Upserts append only the changed rows and reads deduplicate by key, so upserts are idempotent.
    Compaction drops superseded rows from the writes it merges.
    """

    table: Table
    key: Sequence[str]
    precedence: Sequence[str]
    fan_in: int = FAN_IN

    def read(self) -> DataFrame:
        return self._winners(self.table.read())

    def upsert(self, df: DataFrame) -> None:
        self.table.append(df)
        self.table.compact(self._winners, self.fan_in)

    def _winners(self, df: DataFrame) -> DataFrame:
        return first_per_key(
            df, self.key, [F.desc(column) for column in self.precedence]
        )


class Warehouse:
    """A directory of tables. Defaults to a new scratch directory if ``root`` is not given."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or create_scratch_dir(spark)

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.root}/{name}")

    def table_names(self) -> list[str]:
        markers = _glob(self.spark, f"{self.root}/*/*/{_PUBLISH_MARKER}")
        return sorted({marker.parent.parent.name for marker in markers})


def _glob(spark: SparkSession, pattern: str) -> list[PurePosixPath]:
    file_system, hadoop_pattern = _get_fs_and_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_pattern) or ()
    return [PurePosixPath(status.getPath().toUri().getPath()) for status in statuses]


def _get_dir_size(spark: SparkSession, directory: str) -> int:
    file_system, path = _get_fs_and_path(spark, directory)
    return file_system.getContentSummary(path).getLength()


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path``, which support any storage Spark writes to."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
