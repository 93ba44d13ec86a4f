"""Filter a large table by the keys of a smaller one without shuffling non-matching rows.

Small key sets are broadcast. For larger ones, a bounded-size Bloom filter is broadcast instead, and
only rows that pass it reach the exact join. The filter is a table of 256-bit blocks (Putze, Sanders
and Singler, WEA 2007), built with one aggregation and probed with one hash join in generated code.
"""

import math
from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bylines.operators.joins import is_broadcastable, lookup
from bylines.operators.packing import packed, apply_with_packed_ids
from bylines.sources.scratch import materialize

# About a 1% false positive rate for up to 25 million keys. The largest filter is roughly 60 MB.
_KEYS_PER_BLOCK = 24
_MAX_BLOCKS = 2**20

# At this many keys per block, most non-matching rows would pass, so the filter is not built.
_SATURATION = 100
_WORDS = [f"_word{i}" for i in range(4)]


class KeySet:
    """Join keys for semi and anti joins. ``keys`` must be cheap to re-read. Nulls never match."""

    def __init__(self, keys: DataFrame, count: int | None = None):
        self.keys, self._on = keys, keys.columns
        self.count = keys.count() if count is None else count
        self._blocks = min(math.ceil(self.count / _KEYS_PER_BLOCK), _MAX_BLOCKS)

    @classmethod
    def of(cls, df: DataFrame) -> "KeySet":
        """Build a key set by deduplicating and eagerly materializing ``df``."""
        return cls(apply_with_packed_ids(df, lambda keys: materialize(keys.distinct())))

    def renamed(self, *columns: str) -> "KeySet":
        """Return the same key set with its columns renamed to ``columns``."""
        return KeySet(self.keys.toDF(*columns), self.count)

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is in the set (semi join)."""
        prefiltered = self.narrow(df)
        return (
            prefiltered
            if is_broadcastable(self.count)
            else self._joined(prefiltered, "semi")
        )

    def keep_in_any(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return each row once if any of its ``columns`` matches this single-column key set."""
        first_column_keys = self.renamed(columns[0])
        if not columns[1:]:
            return first_column_keys.keep(df)
        return first_column_keys.keep(df).union(
            first_column_keys.drop(self.keep_in_any(df, columns[1:]))
        )

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (anti join). Large sets read ``df`` twice."""
        if not self._has_filter:
            return self._joined(df, "anti")
        return self._probed(df, "anti").union(
            self._joined(self._probed(df, "semi"), "anti")
        )

    def drop_from_wide(self, df: DataFrame) -> DataFrame:
        """Like ``drop``, but shuffle only the keys of a wide ``df``, even if most rows are dropped.

        A Bloom filter of the unmatched keys leaves few enough false positives to broadcast.
        """
        if not self._has_filter:
            return self.drop(df)
        unmatched = KeySet.of(self._joined(df.select(*self._on), "anti"))
        if not unmatched.count:
            return df.limit(0)
        return KeySet.of(unmatched._probed(self.keys, "semi")).drop(
            unmatched._probed(df, "semi")
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` without a shuffle, keeping all matches and possibly false positives."""
        if is_broadcastable(self.count):
            return self._joined(df, "semi")
        return self._probed(df, "semi") if self._has_filter else df

    @property
    def _has_filter(self) -> bool:
        return (
            not is_broadcastable(self.count) and self.count < _SATURATION * self._blocks
        )

    @cached_property
    def _filter(self) -> DataFrame:
        block, masks = self._place()
        words = (F.bit_or(mask).alias(word) for word, mask in zip(_WORDS, masks))
        return F.broadcast(
            materialize(self.keys.groupBy(block.alias("_block")).agg(*words))
        )

    def _probed(self, df: DataFrame, how: str) -> DataFrame:
        block, masks = self._place()
        missing_bits = (
            mask.bitwiseAND(F.bitwise_not(word)) for word, mask in zip(_WORDS, masks)
        )
        might_contain = reduce(Column.bitwiseOR, missing_bits) == 0
        return df.join(self._filter, [block == F.col("_block"), might_contain], how)

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        if is_broadcastable(self.count):
            return df.join(F.broadcast(self.keys), self._on, how).select(*df.columns)
        joined = apply_with_packed_ids(
            df, lambda packed_df: lookup(packed_df, packed(self.keys), self._on, how)
        )
        return joined.select(*df.columns)

    def _place(self) -> tuple[Column, list[Column]]:
        """Return a key's Bloom filter block index and a mask of two hashed bits for each word."""
        key_hash = F.xxhash64(
            *(F.col(key.name).try_cast(key.dataType) for key in self.keys.schema)
        )

        def bit_mask(hash_index: int) -> Column:
            position = F.shiftright(key_hash, 6 * hash_index).bitwiseAND(63).cast("int")
            return F.call_function("shiftleft", F.lit(1).cast("long"), position)

        masks = [
            bit_mask(2 * i).bitwiseOR(bit_mask(2 * i + 1)) for i in range(len(_WORDS))
        ]
        return F.pmod(F.xxhash64(key_hash), F.lit(self._blocks)), masks
