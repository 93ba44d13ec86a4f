"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' internal and output columns.
CLASHING_COLUMNS = (
    "row row_key size draw count score copies target set_id matches token part begin evidence host"
).split()

_ARROW_TYPES = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a DataFrame of null-padded (doc_id, text, lang, source) rows plus ``CLASHING_COLUMNS``."""
    table = pa.Table.from_pylist(
        [dict(zip(_ARROW_TYPES, row)) for row in rows], pa.schema(_ARROW_TYPES)
    )
    return with_clashing_columns(spark.createDataFrame(table).repartition(partitions))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def prose(
    rng: random.Random, num_words: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    """Generate random words that are almost all distinct."""
    return [
        "".join(rng.choices(alphabet, k=rng.randint(4, 11))) for _ in range(num_words)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced."""
    edited = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited[index] = prose(rng, 1)[0]
    return edited


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(words: list[str], n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
