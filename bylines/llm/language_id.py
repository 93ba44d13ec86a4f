"""Identifies languages using multinomial naive Bayes over hashed character n-grams.

Tasks count n-grams per language, Spark sums the counts, and the log-probability matrix is
broadcast. Scoring needs no shuffle: each text is a sparse n-gram vector, and only the matching
matrix columns are read. The matrix is broadcast one block of languages at a time, so the same
model works for any number of languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bylines.llm.batches import Shared, map_texts, split_text_batches
from bylines.llm.frames import materialize_for_join, row_struct
from bylines.llm.ragged import lengths_to_offsets, list_sums, to_structs
from bylines.llm.words import fold, to_utf8
from bylines.operators.joins import lookup
from bylines.sources.scratch import materialize

UNDETERMINED = "und"

# Maximum number of four-byte cells per matrix block.
_BLOCK_CELLS = 2**24
_LANGUAGES_IN_MEMORY = 16
_DOCUMENTS = -1
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram ``counts`` by ``lang`` and ``bucket``. ``is_seen`` flags buckets seen in any language."""

    counts: DataFrame
    languages: list[str]
    log_priors: np.ndarray
    is_seen: np.ndarray
    longest_ngram: int
    smoothing: float


class LanguageBlock(NamedTuple):
    """The log prior and per-bucket ``log_probabilities`` of each language in a block."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    longest_ngram: int


def train_language_profiles(
    docs: DataFrame,
    *,
    longest_ngram: int = 4,
    hash_bits: int = 18,
    smoothing: float = 0.1,
) -> LanguageProfiles:
    """Count the character n-grams of length 1 to ``longest_ngram`` in ``text``, grouped by ``lang``.

    Rows with no language or no letters are skipped; duplicate rows are counted each time.
    There is no limit on the number of languages.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_lang: dict[str, np.ndarray] = {}
        for batch in split_text_batches(batches):
            batch = batch.filter(_has_letter(batch["text"]))
            for language in batch["lang"].unique().to_pylist():
                if (
                    language not in counts_by_lang
                    and len(counts_by_lang) == _LANGUAGES_IN_MEMORY
                ):
                    yield _sparse_counts(*counts_by_lang.popitem())
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                counts = counts_by_lang.setdefault(
                    language, np.zeros(2**hash_bits + 1, np.int64)
                )
                counts[_DOCUMENTS] += len(texts)
                for buckets, _ in _hash_ngrams(texts, longest_ngram, hash_bits):
                    np.add.at(counts, buckets, 1)
        yield from (_sparse_counts(*entry) for entry in counts_by_lang.items())

    counts = materialize(
        docs.select(F.col("text").cast("string"), F.col("lang").cast("string"))
        .dropna()
        .mapInArrow(count_ngrams, "lang string, bucket long, count long")
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
    )
    lang_stats = counts.filter(F.col("bucket") == _DOCUMENTS).toArrow().sort_by("lang")
    languages = lang_stats["lang"].to_pylist()
    doc_counts = lang_stats["count"].to_numpy()
    is_seen = np.isin(
        np.arange(2**hash_bits), counts.select("bucket").distinct().toArrow()[0]
    )
    log_priors = np.log(doc_counts / doc_counts.sum())
    return LanguageProfiles(
        counts, languages, log_priors, is_seen, longest_ngram, smoothing
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``docs`` with the most likely language of each ``text`` and its probability.

    Adds or overwrites the columns ``lang_pred`` and ``score``. Ties are broken by language in code
    point order. A text that is null or has no letters is ``UNDETERMINED`` with score 0, as is every
    text if the profiles contain no languages. Texts are never truncated, duplicate rows each get a
    prediction, and empty input produces an empty result.
    """
    block_size = max(_BLOCK_CELLS // len(profiles.is_seen), 1)
    block_starts = range(0, max(len(profiles.languages), 1), block_size)
    blocks = (
        Shared(docs.sparkSession, _block(profiles, slice(i, i + block_size)))
        for i in block_starts
    )
    if len(block_starts) == 1:
        prediction = _predict_language(next(blocks))
        return docs.withColumns(
            {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
        )

    join_key = F.xxhash64(F.col("text").cast("string")).alias("key")
    predictions = []
    for block in blocks:
        predictions.append(
            materialize(docs.select(join_key, _predict_language(block).alias("guess")))
        )
        block.release()
    prediction_set = F.collect_set("guess").alias("own")
    predictions_by_text = (
        reduce(DataFrame.union, predictions).groupBy("key").agg(prediction_set)
    )
    normalizer_sql = "aggregate(own, 0D, (n, one) -> n + try_divide(exp(best.cost - one.cost), one.score))"
    best = predictions_by_text.withColumn("best", F.array_min("own"))
    best = best.selectExpr(
        "key", "best.lang_pred", f"coalesce(1 / {normalizer_sql}, 0) AS score"
    )
    keyed_docs = docs.drop("lang_pred", "score").select(join_key, row_struct())
    return lookup(keyed_docs, materialize_for_join(best), ["key"]).select(
        "row.*", "lang_pred", "score"
    )


def _predict_language(block: Shared[LanguageBlock]) -> Column:
    """Return a block's best language, its negative log-likelihood and its within-block posterior."""

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = block.value
        labels = pa.array([UNDETERMINED, *model.languages])
        for texts in batches:
            scores = _log_likelihoods(model, texts)
            posteriors = np.zeros((len(labels), len(texts)))
            cost = -scores.max(axis=0, initial=-np.inf)
            odds = np.exp(scores + cost)
            posteriors[1:] = odds / odds.sum(axis=0) * np.asarray(_has_letter(texts))
            predictions = labels.take(posteriors.argmax(axis=0))
            yield to_structs(
                cost=cost, lang_pred=predictions, score=posteriors.max(axis=0)
            )

    return map_texts(
        "text", predict_batches, "cost double, lang_pred string, score double"
    )


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL")


def _hash_ngrams(
    texts: pa.Array, longest: int, hash_bits: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each n, yield the hash bucket of the n-gram ending at each character, and the text offsets.

    Texts are normalized to lower-cased words, each followed by one space, and left-padded with spaces.
    """
    padded = pc.binary_join_element_wise(fold(texts), "", " ")
    characters = np.frombuffer(
        to_utf8(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    is_non_space = characters != ord(" ")
    keep_mask = is_non_space | np.roll(is_non_space, 1)
    offsets = lengths_to_offsets(
        list_sums(keep_mask, lengths_to_offsets(pc.utf8_length(padded).to_numpy()))
    )
    characters = characters[keep_mask]
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    hashes = np.zeros_like(characters)
    padding_hash = np.zeros(1, np.uint32)
    for _ in range(longest):
        hashes = np.roll(hashes, 1)
        hashes[text_starts] = padding_hash
        hashes = (hashes + characters) * _MULTIPLIER
        padding_hash = (padding_hash + ord(" ")) * _MULTIPLIER
        yield (hashes >> (32 - hash_bits)).astype(np.intp), offsets


def _sparse_counts(language: str, counts: np.ndarray) -> pa.RecordBatch:
    buckets = np.append(np.flatnonzero(counts[:_DOCUMENTS]), _DOCUMENTS)
    languages = pa.repeat(language, len(buckets))
    return pa.record_batch(
        {"lang": languages, "bucket": buckets, "count": counts[buckets]}
    )


def _block(profiles: LanguageProfiles, lang_slice: slice) -> LanguageBlock:
    languages = profiles.languages[lang_slice]
    is_seen = profiles.is_seen
    counts = profiles.counts.filter(
        F.col("lang").isin(languages) & (F.col("bucket") != _DOCUMENTS)
    )
    matrix = np.zeros((len(languages), len(is_seen)), np.float32)
    labels = pa.array(languages, pa.string())
    for batch in counts.toArrow().to_batches():
        matrix[pc.index_in(batch["lang"], labels), batch["bucket"]] = batch["count"]
    # Ignore n-grams unseen in training; smoothing them would favour the language with the least data.
    smoothed = matrix[:, is_seen] + profiles.smoothing
    matrix[:, is_seen] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True, dtype=float)
    )
    return LanguageBlock(
        languages, profiles.log_priors[lang_slice], matrix, profiles.longest_ngram
    )


def _log_likelihoods(model: LanguageBlock, texts: pa.Array) -> np.ndarray:
    """Return the joint log probability of each language (rows) and text (columns)."""
    hash_bits = model.log_probabilities.shape[1].bit_length() - 1
    scores = np.tile(model.log_priors[:, None], len(texts))
    for buckets, offsets in _hash_ngrams(texts, model.longest_ngram, hash_bits):
        for score, log_probabilities in zip(scores, model.log_probabilities):
            score += list_sums(log_probabilities.take(buckets), offsets, np.float32)
    return scores
