"""Reads and writes a tokenized corpus stored as directly addressable codes (DACs).

A token directory contains one ``.dac`` file per task and a ``manifest`` Parquet table. Each file
is a sequence of segments of whole documents. The manifest has one row per segment: its ``file``,
byte ``offset`` and ``length``, ``n_docs``, ``n_tokens``, and ``start``, the corpus position of its
first token. Each task attempt writes to a unique file name, and only successful attempts are
recorded in the manifest, so a lost executor cannot corrupt the output.

A segment consists of little-endian 64-bit words: ``_MAGIC``, the number of arrays, the length of
each, and the array data. The arrays are the document ids, their null mask, the documents' token
offsets, the width of each level, and each level's chunks, bitmap and ranks.
"""

import math
import uuid
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bylines.llm.addressable_codes import Level, encode, take, take_range
from bylines.llm.batches import small_batches, split_text_batches
from bylines.llm.frames import select_ids_and_texts
from bylines.llm.ragged import from_lists, slices_by_budget, to_lists
from bylines.llm.tokenizing import TextEncoder
from bylines.operators.joins import lookup, spread
from bylines.sources.scratch import materialize_parquet

_MAGIC = int.from_bytes(b"TOKDAC01", "little")
_MANIFEST_SCHEMA = (
    "file string, offset long, length long, n_docs long, n_tokens long, start long"
)
_POSITIONS_PER_BIN = 2**20


class Segment(NamedTuple):
    """A block of whole documents, where ``doc_ids[i]`` has tokens ``offsets[i]:offsets[i + 1]``."""

    doc_ids: pa.Array
    offsets: np.ndarray
    levels: list[Level]

    def to_bytes(self) -> bytes:
        arrays = [
            self.doc_ids.fill_null(0).to_numpy(),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
            self.offsets,
            np.array([level.width for level in self.levels]),
            *(array for level in self.levels for array in level[1:]),
        ]
        header = np.array([_MAGIC, len(arrays), *map(len, arrays)])
        return b"".join(array.astype("<u8").tobytes() for array in [header, *arrays])

    @classmethod
    def open(cls, token_dir: str, file: str, offset: int, length: int) -> "Segment":
        """Load the segment at a location listed in the manifest. Local files are memory-mapped."""
        filesystem, path = _resolve_filesystem(f"{token_dir}/{file}")
        with filesystem.open_input_file(path) as source:
            source.seek(offset)
            words = np.frombuffer(source.read_buffer(length), "<u8")
        if words.nbytes != length or words[0] != _MAGIC:
            raise ValueError(f"{file} has no whole segment at byte {offset}.")
        lengths, body = np.split(words[2:], [int(words[1])])
        ids, is_null, offsets, widths, *level_arrays = np.split(
            body, lengths.cumsum()[:-1].tolist()
        )
        levels = [
            Level(int(width), *level_arrays[3 * i : 3 * i + 3])
            for i, width in enumerate(widths)
        ]
        return cls(
            pa.array(ids.view("<i8"), mask=is_null > 0), offsets.view("<i8"), levels
        )


def write_tokens(
    docs: DataFrame,
    token_dir: str,
    tokenizer_file: str,
    end_id: int,
    *,
    text_bytes_per_file: int = 2**28,
    tokens_per_segment: int = 2**21,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the token ids in ``doc_id`` order.

    ``token_dir`` is a path or URI accessible to Spark and pyarrow on all executors; it must not
    already contain a manifest. ``tokenizer_file`` is read only on the driver. A null text is
    treated as empty and produces only ``end_id``. Every row is written, with null ids last and
    duplicate ids ordered by text hash. Extra columns are ignored, and empty input produces an
    empty manifest.
    """
    sc = docs.sparkSession.sparkContext
    docs = select_ids_and_texts(docs)
    token_dir = _qualify_path(docs.sparkSession, token_dir)
    tokenizer_json = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = _encode_batches(
            batches, TextEncoder(tokenizer_json.value), end_id
        )
        if entries := _write_segments(
            token_dir, _build_segments(encoded_batches, tokens_per_segment)
        ):
            yield pa.RecordBatch.from_pylist(entries)

    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_files = max(math.ceil(text_bytes / text_bytes_per_file), sc.defaultParallelism)
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash"]
    # Salt with the input partition id so that many identical rows can be split across partitions.
    keyed_docs = docs.withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sorted_docs = keyed_docs.repartitionByRange(
        n_files, *sort_keys, "origin"
    ).sortWithinPartitions(*sort_keys)
    with small_batches(docs.sparkSession):
        manifest_entries = sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA)
        segments = materialize_parquet(
            manifest_entries.withColumn("part", F.spark_partition_id())
        )
    partition_sizes = segments.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    partition_offset = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    with_offsets = segments.join(
        partition_sizes.select("part", partition_offset.alias("earlier")), "part"
    )
    manifest = with_offsets.withColumn("start", F.col("start") + F.col("earlier")).drop(
        "part", "earlier"
    )
    manifest.write.parquet(f"{token_dir}/manifest")


def read_manifest(spark: SparkSession, token_dir: str) -> DataFrame:
    """Read a token directory's manifest, which has one row per segment."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{token_dir}/manifest")


def read_tokens(
    spark: SparkSession, token_dir: str, *, as_bytes: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (the position of its first token) and ``ids``.

    Token ids are returned as an array or, with ``as_bytes``, as packed little-endian uint32 values.
    """
    token_dir = _qualify_path(spark, token_dir)

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            segment = Segment.open(
                token_dir, entry["file"], entry["offset"], entry["length"]
            )
            for row_slice in slices_by_budget(np.diff(segment.offsets), 2**17):
                offsets = segment.offsets[row_slice.start : row_slice.stop + 1]
                ids = take_range(segment.levels, offsets[0], offsets[-1])
                yield pa.record_batch(
                    {
                        "doc_id": segment.doc_ids[row_slice],
                        "start": entry["start"] + offsets[:-1],
                        "ids": _id_column(ids, offsets - offsets[0], as_bytes),
                    }
                )

    schema = f"doc_id long, start long, ids {'binary' if as_bytes else 'array<long>'}"
    return spread(read_manifest(spark, token_dir)).mapInArrow(read_segments, schema)


def read_tokens_at(positions: DataFrame, token_dir: str) -> DataFrame:
    """Look up the ``token_id`` and ``doc_id`` at each distinct ``position``.

    Only the requested tokens are decoded. Null and out-of-range positions are dropped.
    """
    token_dir = _qualify_path(positions.sparkSession, token_dir)

    def build_bin_expr(position_expr: str) -> str:
        return f"({position_expr}) DIV {_POSITIONS_PER_BIN}"

    def fetch_tokens(group: pa.Table) -> pa.Table:
        entry = group.slice(0, 1).to_pylist()[0]
        segment = Segment.open(
            token_dir, entry["file"], entry["offset"], entry["length"]
        )
        local_positions = group["position"].to_numpy() - entry["start"]
        doc_ids = segment.doc_ids.take(
            np.searchsorted(segment.offsets, local_positions, "right") - 1
        )
        token_ids = take(segment.levels, local_positions).astype(np.int64)
        return pa.table(
            {"position": group["position"], "token_id": token_ids, "doc_id": doc_ids}
        )

    bins = F.expr(
        f"explode(sequence({build_bin_expr('start')}, {build_bin_expr('start + n_tokens - 1')}))"
    )
    segments = read_manifest(positions.sparkSession, token_dir).withColumn("bin", bins)
    unique_positions = positions.select(F.col("position").cast("long")).distinct()
    return (
        lookup(
            unique_positions.withColumn("bin", F.expr(build_bin_expr("position"))),
            segments,
            ["bin"],
            "inner",
        )
        .filter("position >= start AND position < start + n_tokens")
        .groupBy("start", "bin")
        .applyInArrow(fetch_tokens, "position long, token_id long, doc_id long")
    )


def _qualify_path(spark: SparkSession, location: str) -> str:
    """Qualify a path as Spark does: no scheme means the default filesystem, not the local disk."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style location to a pyarrow filesystem and path."""
    if "://" in location and not location.startswith("file:"):
        return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
    return fs.LocalFileSystem(use_mmap=True), str(
        Path(location.removeprefix("file:")).resolve()
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        ids, offsets = encoder.encode(batch["text"])
        terminated_ids = to_lists(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": terminated_ids})


def _build_segments(
    encoded_batches: Iterable[pa.RecordBatch], tokens_per_segment: int
) -> Iterator[Segment]:
    def build_segment(batches: list[pa.RecordBatch]) -> Segment:
        table = pa.Table.from_batches(batches)
        ids, offsets = from_lists(table["ids"])
        return Segment(table["doc_id"].combine_chunks(), offsets, encode(ids))

    buffer, n_tokens = [], 0
    for batch in encoded_batches:
        buffer.append(batch)
        n_tokens += len(batch["ids"].values)
        if n_tokens >= tokens_per_segment:
            yield build_segment(buffer)
            buffer, n_tokens = [], 0
    if buffer:
        yield build_segment(buffer)


def _write_segments(token_dir: str, segments: Iterator[Segment]) -> list[dict]:
    """Write the segments, if any, to a new file and return their manifest entries."""
    if (segment := next(segments, None)) is None:
        return []
    (filesystem, path), file = (
        _resolve_filesystem(token_dir),
        f"tokens-{uuid.uuid4().hex}.dac",
    )
    filesystem.create_dir(path)
    entries, start = [], 0
    with filesystem.open_output_stream(f"{path}/{file}") as sink:
        while segment is not None:
            n_docs, n_tokens = len(segment.doc_ids), int(segment.offsets[-1])
            location = {
                "file": file,
                "offset": sink.tell(),
                "length": sink.write(segment.to_bytes()),
            }
            entries.append(
                {**location, "n_docs": n_docs, "n_tokens": n_tokens, "start": start}
            )
            segment, start = next(segments, None), start + n_tokens
    return entries


def _id_column(ids: np.ndarray, offsets: np.ndarray, as_bytes: bool) -> pa.Array:
    if not as_bytes:
        return to_lists(ids.astype(np.int64), offsets)
    buffers = [
        None,
        pa.py_buffer((4 * offsets).astype(np.int32)),
        pa.py_buffer(ids.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
