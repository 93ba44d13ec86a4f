"""Runs numpy code over the texts of a DataFrame, about a megabyte at a time.

Task code sees no nulls and no broken UTF-8 in a text: a null arrives as the empty text, and a
broken byte as U+FFFD. A longer text is a piece of its own; it is never cut.
"""

import threading
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import Generic, TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from bylines.llm.ragged import slices_by_budget

Model = TypeVar("Model", bound=tuple)

# Small enough for the intermediate arrays to stay in the processor's cache.
_PIECE_BYTES = 2**20
_BYTES_PER_ROW = 256
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_setting_lock = threading.Lock()
_settings_to_restore: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()


class Shared(Generic[Model]):
    """A named tuple of arrays, broadcast once. Executors need not be able to import its class."""

    def __init__(self, spark: SparkSession, model: Model):
        self._kind = type(model)
        self._fields = spark.sparkContext.broadcast(tuple(model))

    @property
    def value(self) -> Model:
        return self._kind(*self._fields.value)

    def release(self) -> None:
        """Free the copies, once no DataFrame that uses the model will run again."""
        self._fields.destroy()


def use_small_batches(spark: SparkSession) -> None:
    """``small_batches`` from now on, for a result that the caller is going to compute later."""
    spark.conf.set(_BATCH_BYTES_SETTING, 4 * _PIECE_BYTES)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Have the jobs of this block send Python a few pieces at a time, if their tasks need the room.

    Both the JVM and Python hold several copies of a batch, which by default has up to 64 MB.
    Of blocks that overlap in several threads, the last one to end restores the session's setting.
    """
    with _setting_lock:
        earlier = _settings_to_restore.setdefault(spark, [])
        earlier.append(spark.conf.get(_BATCH_BYTES_SETTING))
        use_small_batches(spark)
    try:
        yield
    finally:
        with _setting_lock:
            spark.conf.set(_BATCH_BYTES_SETTING, earlier.pop())


def split_text_batches(
    batches: Iterable[pa.RecordBatch], piece_bytes: int = _PIECE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches with a ``text`` column into non-empty pieces."""
    release_memory()
    yield from _split_batches(batches, piece_bytes)
    release_memory()


def release_memory() -> None:
    """Hand the memory that this process has freed back to the system.

    A Python worker outlives its tasks. Arrow's allocator and that of numpy would each hold on to
    what the hungriest task so far has needed, even while the worker is idle.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _split_batches(
    batches: Iterable[pa.RecordBatch], piece_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = sanitize_texts(batch["text"])
        batch = batch.set_column(batch.schema.get_field_index("text"), "text", texts)
        for rows in slices_by_budget(
            pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, piece_bytes
        ):
            yield batch[rows]


def map_texts(
    text: Column | str,
    work: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    returns: str,
) -> Column:
    """A column with one value for each text. ``work`` gets all pieces of a task, in order."""

    def over_pieces(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({"text": column}) for column in columns)
        yield from work(piece["text"] for piece in split_text_batches(batches))

    over_pieces.__name__ = work.__name__
    column = F.col(text) if isinstance(text, str) else text
    return F.arrow_udf(over_pieces, returns)(column.cast("string"))


def sanitize_texts(texts: pa.Array) -> pa.Array:
    """The texts without nulls and without broken UTF-8."""
    texts = texts.cast(pa.string()).fill_null("")
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [raw.decode(errors="replace") for raw in texts.cast(pa.binary()).tolist()]
        )
    return texts
