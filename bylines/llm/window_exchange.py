"""Matches every window in a corpus to the earliest window with the same key.

Each batch of texts is deduplicated map-side and sends only its first window per key to that key's
partition. This limits skew: even a passage in a third of all documents arrives only once per batch.
The partition then returns matches to each batch that shares a key with another. Windows are
shuffled in serialized blocks, at a fraction of the size and cost of individual rows.
"""

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from bylines.llm.compact_windows import WINDOW, find_first_window_by_key
from bylines.llm.ragged import coalesce_arrays, run_offsets, is_run_start
from bylines.operators.joins import shuffle_partitions, spread

SHUFFLE_BLOCK_SCHEMA = "part long, batch long, windows binary"
_MAX_WINDOWS_IN_MEMORY = 400_000


def map_duplicate_windows(
    df: DataFrame,
    extract_windows: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    expected_windows: float,
    process_duplicates: Callable[[np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``process_duplicates(windows, earliest)`` on each batch's windows with duplicate keys.

    ``extract_windows`` converts a task's rows to arrays of ``WINDOW``. An array is never split across
    batches. ``df`` must have a deterministic row order so that a retried task builds the same batches.
    """
    num_partitions = max(
        math.ceil(expected_windows / _MAX_WINDOWS_IN_MEMORY), 2 * shuffle_partitions(df)
    )

    def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = coalesce_arrays(extract_windows(batches), _MAX_WINDOWS_IN_MEMORY)
        for batch_id, windows in enumerate(
            chunks, TaskContext.get().partitionId() << 24
        ):
            earliest = find_first_window_by_key(windows)
            first_windows = windows[earliest == np.arange(len(windows))]
            yield serialize_windows(
                first_windows, first_windows["key"] % num_partitions, batch_id
            )
            # Duplicates within the batch pass through unchanged, under their own partition id.
            yield serialize_windows(
                windows[np.bincount(earliest)[earliest] > 1], -1 - batch_id, batch_id
            )

    def process_batch(parcels: pa.Table) -> pa.Table:
        windows, partition_ids = deserialize_windows(parcels, "part")
        order = np.lexsort(
            [partition_ids, windows["center"], windows["row"], windows["key"]]
        )
        order = order[
            is_run_start(*(windows[name][order] for name in ("key", "row", "center")))
        ]
        windows, is_local = windows[order], partition_ids[order] < 0
        return process_duplicates(
            windows[is_local], windows[find_first_window_by_key(windows)[is_local]]
        )

    blocks = spread(df.mapInArrow(emit_blocks, SHUFFLE_BLOCK_SCHEMA), "part")
    matched_blocks = spread(
        blocks.groupBy("part").applyInArrow(
            _find_earliest_windows, SHUFFLE_BLOCK_SCHEMA
        ),
        "batch",
    )
    return matched_blocks.groupBy("batch").applyInArrow(process_batch, schema)


def _find_earliest_windows(parcels: pa.Table) -> pa.Table:
    """Return each batch's duplicate windows (``part`` < 0) and their earliest matches (``part`` = 0)."""
    if parcels["part"][0].as_py() < 0:
        return parcels
    windows, batch_ids = deserialize_windows(parcels, "batch")
    earliest = find_first_window_by_key(windows)
    has_duplicate_key = np.bincount(earliest)[earliest] > 1
    is_later = earliest != np.arange(len(windows))
    duplicate_blocks = serialize_windows(
        windows[has_duplicate_key], -1, batch_ids[has_duplicate_key]
    )
    earliest_blocks = serialize_windows(
        windows[earliest[is_later]], 0, batch_ids[is_later]
    )
    return pa.Table.from_batches([duplicate_blocks, earliest_blocks])


def serialize_windows(
    windows: np.ndarray, partition_ids: np.ndarray | int, batch_ids: np.ndarray | int
) -> pa.RecordBatch:
    """Serialize windows to one row per partition and batch, byte-transposed for better compression."""
    partition_ids, batch_ids = (
        np.broadcast_to(np.int64(key), len(windows))
        for key in (partition_ids, batch_ids)
    )
    order = np.lexsort([batch_ids, partition_ids])
    offsets = run_offsets(is_run_start(partition_ids[order], batch_ids[order]))
    byte_matrix = windows[order].view(np.uint8).reshape(-1, windows.itemsize)
    payloads = [
        byte_matrix[start:end].T.tobytes() for start, end in itertools.pairwise(offsets)
    ]
    first_indices = order[offsets[:-1]]
    return pa.record_batch(
        {
            "part": partition_ids[first_indices],
            "batch": batch_ids[first_indices],
            "windows": pa.array(payloads, pa.binary()),
        }
    )


def deserialize_windows(
    parcels: pa.Table, column: str, dtype: np.dtype = WINDOW
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize all blocks, returning the windows and the ``column`` value of each one's block."""
    payloads = parcels["windows"].to_pylist()
    byte_matrices = [
        np.frombuffer(data, np.uint8).reshape(dtype.itemsize, -1)
        for data in [*payloads, b""]
    ]
    windows = np.concatenate(byte_matrices, axis=1).T.copy().view(dtype).ravel()
    window_counts = (
        np.array([len(data) for data in payloads], np.int64) // dtype.itemsize
    )
    return windows, parcels[column].to_numpy().repeat(window_counts)
