"""Matching criteria for duplicate passages, and the text excerpts used to verify matches."""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bylines.llm.batches import split_text_batches
from bylines.llm.compact_windows import find_overlaps, truncate_hashes
from bylines.llm.frames import materialize_for_join
from bylines.llm.ragged import (
    lengths_to_offsets,
    concat_ranges,
    slices_by_budget,
    to_lists,
)
from bylines.llm.words import HashedTokens, shingles, words
from bylines.operators.joins import lookup
from bylines.sources.scratch import materialize_parquet

REPEATS = "row_key long, begin long, end long, kind string"
SHINGLES_PER_STEP = 2**17
ROUNDING = 1e-3

_MAX_EXCERPTS_PER_ROW = 4096


class PassageMatchConfig(NamedTuple):
    """Similarity thresholds and MinHash settings for duplicate passage detection.

    Two passages match if both have at least ``min_words`` lowercased words and their shingles of
    ``shingle_words`` words have a Jaccard similarity of at least ``threshold``. A pair becomes a
    candidate if ``votes`` out of ``hashes`` MinHash values agree. The defaults give 99.8% recall
    for pairs exactly at the threshold.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 6
    votes: int = 2

    @property
    def length(self) -> int:
        """Minimum passage length, in shingles."""
        return self.min_words - self.shingle_words + 1

    @property
    def overhang(self) -> int:
        """Number of words in a shingle after the first."""
        return self.shingle_words - 1

    @property
    def needed(self) -> int:
        """Minimum number of shingles a passage must share with its source."""
        return math.ceil(self.threshold * self.length - ROUNDING)

    def words(self, texts: pa.Array) -> HashedTokens:
        return words(pc.utf8_lower(texts))

    def shingles(self, texts: pa.Array) -> HashedTokens:
        return shingles(self.words(texts), self.shingle_words)


def with_excerpt_hashes(
    docs: DataFrame, spans: DataFrame, tokenize: Callable[[pa.Array], HashedTokens]
) -> DataFrame:
    """Add a ``hashes`` column with the token hashes of each span, from ``begin`` to ``end``."""

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            tokens, doc_idx = (
                tokenize(batch["text"]),
                batch["wanted"].value_parent_indices(),
            )
            rows = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            begins, ends = (
                np.minimum(rows[c], tokens.lengths[doc_idx]) for c in ("begin", "end")
            )
            starts = tokens.offsets[doc_idx] + begins
            lengths = np.maximum(ends - begins, 0)
            for chunk in slices_by_budget(lengths, SHINGLES_PER_STEP):
                hashes = truncate_hashes(
                    tokens.hashes.take(concat_ranges(starts[chunk], lengths[chunk]))
                )
                excerpts = to_lists(hashes, lengths_to_offsets(lengths[chunk]))
                yield rows[chunk].append_column("hashes", excerpts)

    row_num = F.row_number().over(Window.partitionBy("row_key").orderBy("begin", "end"))
    bucketed = spans.select(
        "row_key", F.struct("*").alias("one"), F.floor(row_num / _MAX_EXCERPTS_PER_ROW)
    )
    grouped_spans = bucketed.groupBy("row_key", bucketed[2]).agg(
        F.collect_list("one").alias("wanted")
    )
    grouped_spans = materialize_for_join(
        grouped_spans.select("row_key", "wanted"), F.size("wanted")
    )
    texts = lookup(docs.select("row_key", "text"), grouped_spans, ["row_key"], "inner")
    schema = f"{spans.schema.toNullable().toDDL()}, hashes array<int>"
    return materialize_parquet(texts.mapInArrow(extract_excerpts, schema))


def merge_ranges(
    kind: str, rows: np.ndarray, begins: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Merge each row's overlapping or adjacent ranges into a ``REPEATS`` batch of one ``kind``."""
    indices, begins, ends = find_overlaps(rows, begins, ends)
    kinds = pa.repeat(kind, len(indices))
    return pa.record_batch(
        {"row_key": rows[indices], "begin": begins, "end": ends, "kind": kinds}
    )
