"""Toxicity scoring with a k-nearest-neighbour classifier that reports its neighbours as evidence.

The TF-IDF vocabulary covers every word of the indexed examples, ignoring case and punctuation. A
few words can make a long text toxic, so with equal weights its nearest neighbours would only match
its topic. Each term is therefore boosted by the probability, estimated from the labels, that it
indicates toxicity. Boosted word prefixes are also terms, so stems are learned from the labels too.
The search is exact by cosine similarity and votes are weighted by distance. A monotonic calibration
curve, fitted on leave-one-out votes, converts each vote to a probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bylines.llm.batches import Shared, map_texts, split_text_batches
from bylines.llm.block_max import BlockMaxIndex, SparseRows
from bylines.llm.calibration import Curve
from bylines.llm.frames import select_ids_and_texts, materialize_for_join
from bylines.llm.hashing import HashIndex
from bylines.llm.ragged import (
    from_lists,
    coalesce_arrays,
    lengths_to_offsets,
    parent_indices,
    list_sums,
    to_lists,
    to_structs,
)
from bylines.llm.words import (
    HashedTokens,
    distinct,
    fold,
    hash_spans,
    hash_prefixes,
    word_spans,
)
from bylines.operators.joins import lookup
from bylines.sources.scratch import materialize, materialize_parquet

_PREDICTION_SCHEMA = (
    "score double, evidence array<struct<example_id: long, toxic: int, cosine: double>>"
)
_STEM_BYTES = range(3, 9)
_TERMS_PER_BATCH = 2_000_000

# A marker is a term that indicates toxicity: the toxic rate of the texts that contain it lies this
# fraction of the way from the base rate to 1.
_MARKER_PRECISION = 0.9
# Prior log-odds that a term is a marker, and the weight boost a marker receives.
_MARKER_LOG_ODDS = -12.0
_MARKER_BOOST = 200.0
# Below this boost, a stem is redundant with its words, and a word needs no indexed example of its own.
_MIN_STEM_BOOST = 2.0


class Vocabulary(NamedTuple):
    """Term ``hashes`` and their ``weights`` (IDF times the boost learned from the labels).

    The first ``word_count`` terms are words, and the rest are stems.
    """

    hashes: np.ndarray
    weights: np.ndarray
    word_count: int

    def tally(self, chunks: Iterator[pa.Array]) -> Iterator[SparseRows]:
        """Yield the term frequencies of each text, as one sparse matrix per chunk."""
        # Stems are few and looked up at every prefix length, so they get their own small hash table.
        word_index, stem_index = map(
            HashIndex.of, np.split(self.hashes, [self.word_count])
        )

        def pack_text_term_keys(kind: int, tokens: HashedTokens) -> np.ndarray:
            term_ids = (stem_index if kind else word_index).find(tokens.hashes)
            matched = np.flatnonzero(term_ids >= 0)
            text_indices = parent_indices(np.searchsorted(matched, tokens.offsets))
            return (
                (text_indices << 32)
                + term_ids.take(matched)
                + (self.word_count if kind else 0)
            )

        for texts in chunks:
            occurrences = np.concatenate(
                [
                    pack_text_term_keys(*terms)
                    for terms in enumerate(_extract_terms(texts))
                ]
            )
            keys, counts = np.unique(occurrences, return_counts=True)
            offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << 32)
            yield SparseRows(keys & 0xFFFFFFFF, counts, offsets)

    def vectorize(self, chunks: Iterator[pa.Array]) -> Iterator[SparseRows]:
        """Yield L2-normalized TF-IDF vectors. A text with no vocabulary terms has an empty vector."""
        for terms, counts, offsets in self.tally(chunks):
            weights = (1 + np.log(counts)) * self.weights.take(terms)
            norms = np.sqrt(list_sums(weights**2, offsets, float))
            yield SparseRows(terms, weights / norms.repeat(np.diff(offsets)), offsets)


class KnnClassifier(NamedTuple):
    """Ids and labels of the indexed examples, the neighbour count and the sample's toxic ``base_rate``."""

    example_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    base_rate: float

    def vote(self, neighbour_indices: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return the weighted toxic vote share, which tends to the base rate for distant neighbours."""
        weights = cosines**2 / (1.1 - cosines)
        toxic_weight = (weights * np.append(self.labels, 0)[neighbour_indices]).sum(
            axis=1
        )
        return (toxic_weight + self.base_rate) / (weights.sum(axis=1) + 1)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. A score is the vote of the kNN classifier ``jury``, calibrated by ``curve``."""

    vocabulary: Vocabulary
    index: BlockMaxIndex
    jury: KnnClassifier
    curve: Curve


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    neighbours: int = 15,
    max_examples: int = 50_000,
    max_indexed_toxic: int = 1_024,
    max_indexed_clean: int = 256,
    max_postings: int = 2_000_000,
) -> ToxicityModel:
    """Fit a model on the ``docs`` whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    The training examples are a hash-based sample of at most ``max_examples`` labelled documents.
    All of them are used for term weighting and calibration. Up to ``max_indexed_toxic`` toxic and
    ``max_indexed_clean`` clean examples are indexed, without truncation, within a budget of
    ``max_postings``. Toxic examples are selected round-robin across the likely markers. IDF is
    computed over all ``docs``.

    Null ids and labels are ignored. Examples are deduplicated by text, and a text is toxic if any
    of its labels is. With no examples, e.g. for an empty table, every text scores 0.
    """
    spark = docs.sparkSession
    docs = select_ids_and_texts(docs)
    examples = materialize_parquet(_sample_examples(docs, labels, max_examples))
    total_count, toxic_count = examples.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    base_rate = (toxic_count + 0.5) / (total_count + 1)
    term_boosts = materialize_parquet(_compute_term_boosts(examples, base_rate))
    text_hashes = _select_examples(
        examples, term_boosts, {0: max_indexed_clean, 1: max_indexed_toxic}
    )
    postings = _build_postings(examples.filter(_draw_in(text_hashes)), term_boosts)
    is_indexed = _draw_in(_select_within_budget(text_hashes, postings, max_postings))
    vocabulary = _with_idf(_build_vocabulary(postings.filter(is_indexed)), docs)
    broadcast_vocabulary = Shared(spark, vocabulary)

    def vectorize(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for terms, weights, offsets in broadcast_vocabulary.value.vectorize(chunks):
            yield to_structs(
                terms=to_lists(terms, offsets), weights=to_lists(weights, offsets)
            )

    vector = map_texts("text", vectorize, "terms array<long>, weights array<double>")
    vectors = examples.withColumn("vector", vector).select(
        "doc_id", "toxic", "draw", "vector.*"
    )
    vectors = materialize(vectors)
    index, *ids_and_labels = _index(vectors.filter(is_indexed), len(vocabulary.hashes))
    classifier = KnnClassifier(*ids_and_labels, neighbours, base_rate)
    curve = Curve.fit(*_leave_one_out_votes(vectors, index, classifier))
    return ToxicityModel(vocabulary, index, classifier, curve)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, evidence: int = 3
) -> DataFrame:
    """Add a ``score`` column with the probability that the ``text`` as a whole is toxic.

    Also adds an ``evidence`` column listing up to ``evidence`` nearest examples with their label
    and cosine similarity. Existing columns with these names are overwritten. A text that shares no
    term with an indexed example, such as a null or empty one, has no evidence and scores like a
    text with only distant neighbours. Identical texts get the same score, and long texts are not
    truncated. Ties between neighbours are broken by index order, regardless of partitioning. Empty
    input returns an empty DataFrame.
    """
    prediction = _prediction_column(docs, model, evidence)
    return docs.withColumns(
        {"score": prediction["score"], "evidence": prediction["evidence"]}
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, keeping all columns."""
    return docs.filter(_prediction_column(docs, model, evidence=0)["score"] < threshold)


def _prediction_column(docs: DataFrame, model: ToxicityModel, evidence: int) -> Column:
    components = model.vocabulary, model.index, model.jury, model.curve
    broadcasts = [Shared(docs.sparkSession, component) for component in components]

    def predict(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary, index, classifier, curve = (
            component.value for component in broadcasts
        )
        for vectors in vocabulary.vectorize(chunks):
            neighbour_indices, cosines, _ = index.nearest(
                vectors, classifier.neighbours
            )
            is_evidence = (neighbour_indices >= 0) & (
                np.arange(classifier.neighbours) < evidence
            )
            evidence_structs = to_structs(
                example_id=classifier.example_ids[neighbour_indices[is_evidence]],
                toxic=classifier.labels[neighbour_indices[is_evidence]],
                cosine=cosines[is_evidence],
            )
            yield to_structs(
                score=curve.at(classifier.vote(neighbour_indices, cosines)),
                evidence=to_lists(
                    evidence_structs, lengths_to_offsets(is_evidence.sum(axis=1))
                ),
            )

    return map_texts("text", predict, _PREDICTION_SCHEMA)


def _extract_terms(texts: pa.Array) -> Iterator[HashedTokens]:
    """Yield the hashed words of the texts, then the hashed word prefixes of each stem length."""
    spans = word_spans(fold(texts))
    yield HashedTokens(hash_spans(spans), spans.offsets)
    yield from hash_prefixes(spans, _STEM_BYTES)


def _sample_examples(docs: DataFrame, labels: DataFrame, sample_size: int) -> DataFrame:
    typed_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")
    )
    sampled_labels = (
        typed_labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_size)
    )
    return (
        lookup(docs, materialize_for_join(sampled_labels), ["doc_id"], "inner")
        .groupBy(F.coalesce("text", F.lit("")).alias("text"))
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
        .withColumn("draw", F.xxhash64("text"))
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    terms = (
        tokens
        for chunk in split_text_batches(batches)
        for tokens in _extract_terms(chunk["text"])
    )
    for hashes in coalesce_arrays(
        (distinct(tokens).hashes for tokens in terms), _TERMS_PER_BATCH
    ):
        yield pa.record_batch(
            list(np.unique(hashes, return_counts=True)), names=["term", "texts"]
        )


def _compute_term_boosts(examples: DataFrame, base_rate: float) -> DataFrame:
    """Return each ``term`` with its boost (``emphasis``), between 1 and ``1 + _MARKER_BOOST``."""

    def count_terms_for_label(label: int) -> DataFrame:
        texts = examples.filter(F.col("toxic") == label).select("text")
        counts = texts.mapInArrow(_count_terms, "term long, texts long")
        return counts.withColumn("hits", F.col("texts") * label)

    marker_rate = base_rate + _MARKER_PRECISION * (1 - base_rate)
    toxic_count = F.sum("hits")
    clean_count = F.sum("texts") - F.sum("hits")
    log_likelihood_ratio = toxic_count * math.log(
        marker_rate / base_rate
    ) + clean_count * math.log(1 - _MARKER_PRECISION)
    boost = 1 + _MARKER_BOOST / (1 + F.exp(-_MARKER_LOG_ODDS - log_likelihood_ratio))
    return (
        count_terms_for_label(0)
        .union(count_terms_for_label(1))
        .groupBy("term")
        .agg(boost.alias("emphasis"))
    )


def _explode_terms(examples: DataFrame) -> DataFrame:
    """Return one row per text hash (``draw``) and distinct ``term``, with an ``is_word`` flag."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_text_batches(batches):
            for kind, tokens in enumerate(map(distinct, _extract_terms(chunk["text"]))):
                text_hashes = chunk["draw"].take(parent_indices(tokens.offsets))
                is_word = np.full(len(text_hashes), kind == 0)
                yield pa.record_batch(
                    {"draw": text_hashes, "term": tokens.hashes, "is_word": is_word}
                )

    return examples.mapInArrow(explode_batches, "draw long, term long, is_word boolean")


def _select_examples(
    examples: DataFrame, term_boosts: DataFrame, quotas: dict[int, int]
) -> list[int]:
    """Select text hashes round-robin across markers and labels, up to each label's quota."""
    markers = materialize_for_join(
        term_boosts.filter(F.col("emphasis") >= _MIN_STEM_BOOST).select("term")
    )
    marker_matches = lookup(
        _explode_terms(examples.filter("toxic = 1")), markers, ["term"], "inner"
    )
    candidates = marker_matches.selectExpr("1 AS toxic", "term", "draw")
    candidates = candidates.union(examples.selectExpr("toxic", "NULL", "draw"))
    rank = F.row_number().over(Window.partitionBy("toxic", "term").orderBy("draw"))
    ranked = candidates.withColumn("turn", rank).groupBy("draw", "toxic")
    ranked = ranked.agg(F.min("turn").alias("turn"))
    text_hashes, remaining_quotas = [], dict(quotas)
    for _, text_hash, label in sorted(ranked.select("turn", "draw", "toxic").collect()):
        if remaining_quotas[label]:
            text_hashes.append(text_hash)
            remaining_quotas[label] -= 1
    return text_hashes


def _build_postings(examples: DataFrame, term_boosts: DataFrame) -> DataFrame:
    """Return each example's words and sufficiently boosted stems, with their boosts."""
    weighted_terms = _explode_terms(examples).join(term_boosts.hint("merge"), "term")
    is_boosted = F.col("emphasis") >= _MIN_STEM_BOOST
    return materialize_parquet(weighted_terms.filter(F.col("is_word") | is_boosted))


def _select_within_budget(
    text_hashes: list[int], postings: DataFrame, budget: int
) -> list[int]:
    """Select ``text_hashes`` in order, skipping any whose postings exceed the remaining ``budget``."""
    posting_counts = dict(postings.groupBy("draw").count().collect())
    selected = []
    for text_hash in text_hashes:
        if 0 < posting_counts.get(text_hash, 0) <= budget:
            selected.append(text_hash)
            budget -= posting_counts[text_hash]
    return selected


def _draw_in(text_hashes: list[int]) -> Column:
    return F.expr(
        f"draw IN ({', '.join(map(str, text_hashes))})" if text_hashes else "false"
    )


def _build_vocabulary(postings: DataFrame) -> Vocabulary:
    """Build a vocabulary from ``postings``, weighted by boost only (no IDF)."""
    table = postings.select("term", "emphasis", "is_word").distinct().toArrow()
    table = table.sort_by([("is_word", "descending"), ("term", "ascending")])
    hashes, boosts, is_word = (column.to_numpy() for column in table.columns)
    return Vocabulary(hashes, boosts, int(is_word.sum()))


def _with_idf(vocabulary: Vocabulary, docs: DataFrame) -> Vocabulary:
    """Weight each term by its smoothed IDF. The total document count is tracked as an extra term."""
    broadcast_vocabulary = Shared(docs.sparkSession, vocabulary)

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(broadcast_vocabulary.value.hashes) + 1, np.int64)
        for vectors in broadcast_vocabulary.value.tally(
            chunk["text"] for chunk in split_text_batches(batches)
        ):
            np.add.at(counts, vectors.terms, 1)
            counts[-1] += len(vectors.offsets) - 1
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_documents, "term long, texts long"
    )
    totals = partial_counts.groupBy("term").agg(F.sum("texts").alias("texts")).toArrow()
    broadcast_vocabulary.release()
    counts = np.zeros(len(vocabulary.hashes) + 1)
    counts[totals["term"].to_numpy()] = totals["texts"].to_numpy()
    idf = 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))
    return vocabulary._replace(weights=vocabulary.weights * idf)


def _index(
    vectors: DataFrame, term_count: int
) -> tuple[BlockMaxIndex, np.ndarray, np.ndarray]:
    """Build an index of ``vectors`` and return it with the ids and labels in index order."""
    table = vectors.toArrow().sort_by("draw")
    rows = SparseRows(from_lists(table["terms"])[0], *from_lists(table["weights"]))
    ids = table["doc_id"].to_numpy()
    labels = table["toxic"].to_numpy()
    # Markers far outweigh other words, so clean texts can skip the blocks of examples with markers.
    # Examples with the same top-weighted term are similar, so clustering them tightens block bounds.
    max_positions = np.lexsort([rows.weights, parent_indices(rows.offsets)])[
        rows.offsets[1:] - 1
    ]
    max_weights = rows.weights[max_positions]
    has_marker = (
        np.minimum.reduceat(rows.weights, rows.offsets[:-1]) * _MARKER_BOOST
        < max_weights
    )
    order = np.lexsort([max_weights, rows.terms[max_positions], has_marker])
    return BlockMaxIndex.of(rows.take(order), term_count), ids[order], labels[order]


def _leave_one_out_votes(
    vectors: DataFrame, index: BlockMaxIndex, classifier: KnnClassifier
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leave-one-out kNN vote and the label of each example."""
    broadcast_index, broadcast_classifier = (
        Shared(vectors.sparkSession, component) for component in (index, classifier)
    )

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = broadcast_classifier.value
        for batch in batches:
            rows = SparseRows(
                from_lists(batch["terms"])[0], *from_lists(batch["weights"])
            )
            neighbour_indices, cosines, _ = broadcast_index.value.nearest(
                rows, classifier.neighbours + 1
            )
            query_ids = batch["doc_id"].to_numpy()[:, None]
            is_other = (
                np.append(classifier.example_ids, 0)[neighbour_indices] != query_ids
            )
            cosines *= is_other & (is_other.cumsum(axis=1) <= classifier.neighbours)
            yield pa.record_batch(
                {
                    "vote": classifier.vote(neighbour_indices, cosines),
                    "toxic": batch["toxic"],
                }
            )

    votes = vectors.mapInArrow(compute_votes, "vote double, toxic int").toArrow()
    return votes["vote"].to_numpy(), votes["toxic"].to_numpy()
