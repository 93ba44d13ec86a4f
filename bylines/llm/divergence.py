"""Measures how each source's term distribution diverges from other sources in the same language.

The metric is the chi-square divergence of add-one smoothed term frequencies, in exact integer
arithmetic. All source pairs are computed as one sparse matrix product, row by row, as in Gustavson,
"Two fast algorithms for sparse matrices" (TOMS 1978): each source scatters its terms through a
term-major index into a dense accumulator with one cell per peer. Pairs of postings are never
materialized as rows.

Smoothing gives a source a baseline frequency for every term it lacks. Each cell is therefore
initialized as if the two sources had no terms in common, then corrected for the terms they share.

The matrix is tiled into slabs of terms and blocks of sources, which bounds the memory per task
regardless of the size of any one source or language.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from bylines.llm.batches import split_text_batches
from bylines.llm.frames import explode_range, materialize_for_join
from bylines.llm.ragged import (
    concat_ranges,
    run_offsets,
    slices_by_budget,
    is_run_start,
)
from bylines.llm.words import fold_ascii
from bylines.operators.joins import lookup, spread
from bylines.operators.ranking import top_per_key
from bylines.sources.scratch import materialize_parquet

# Fixed-point scale for relative frequencies. Its square still fits in a long.
SCALE = 10**9

_GROUP = ["lang", "source"]
_TILE = ["lang", "slab", "low_block", "high_block"]
_TEXT_BYTES_PER_COUNT = 2**23
_CELLS_IN_MEMORY = 2**20


class TermDistributions(NamedTuple):
    """Sparse term frequencies as parallel ``sources``, ``terms`` and ``values`` arrays.

    Entries are sorted by source, and sources are indexed from 0. ``baselines`` holds each source's
    frequency for the terms it lacks.
    """

    sources: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    baselines: np.ndarray


def audit_sources(
    docs: DataFrame,
    *,
    min_documents: int = 3,
    top_terms: int = 200,
    sources_per_block: int = 512,
    postings_per_tile: int = 2**19,
) -> DataFrame:
    """Rank the most divergent peers and terms for each ``lang`` and ``source`` in ``docs``.

    The full ``text`` is tokenized into runs of ASCII letters and non-ASCII characters, with A-Z
    lowercased. A language's vocabulary is the terms found in at least ``min_documents`` of its
    documents. A source's relative frequency ``p`` of a term diverges from another frequency ``q``
    by ``(p - q) ** 2 // q``.

    Where ``part`` is "pair", ``item`` is each other source in the language and ``value`` is the
    divergence summed over the vocabulary. Where ``part`` is "term", the items are the ``top_terms``
    terms most overrepresented in the source relative to its language. ``rank`` orders by descending
    value, with ties broken by item in code point order.

    Nulls are treated as empty strings, and a source with no terms still gets its pair rows.
    Duplicate rows are all counted, extra columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(
        *(F.col(name).cast("string") for name in [*_GROUP, "text"])
    ).fillna("")
    counts = materialize_parquet(_count_frequent_terms(texts, min_documents))
    groups = materialize_for_join(
        _build_source_stats(texts, counts, sources_per_block, postings_per_tile)
    )
    postings = lookup(counts, groups, _GROUP, "inner").withColumn(
        "p", _smoothed_frequency("count", "size")
    )

    order = [F.desc("value"), "item"]
    overrepresented = postings.withColumn(
        "q", _smoothed_frequency("lang_count", "lang_size")
    ).filter("p > q")
    overrepresented = overrepresented.selectExpr(
        *_GROUP, "term AS item", "(p - q) * (p - q) DIV q AS value"
    )
    terms = top_per_key(overrepresented, _GROUP, order, top_terms, "rank")
    rank = F.row_number().over(Window.partitionBy(*_GROUP).orderBy(*order))
    pairs = _compute_pairwise_divergences(postings, groups).withColumn("rank", rank)
    result = pairs.withColumn("part", F.lit("pair")).union(
        terms.withColumn("part", F.lit("term"))
    )
    return result.select(*_GROUP, "part", "item", "value", "rank")


def iter_divergence_rows(
    queries: TermDistributions, peers: TermDistributions, vocabulary_size: int
) -> Iterator[np.ndarray]:
    """Yield one row per source in ``queries`` with its divergence from each of the ``peers``.

    Terms are indexed from 0. All ``vocabulary_size`` terms contribute, including those absent from
    both sources.
    """
    term_order = np.argsort(peers.terms, kind="stable")
    posting_peers = peers.sources[term_order]
    posting_values = peers.values[term_order]
    term_offsets = np.searchsorted(
        peers.terms[term_order], np.arange(queries.terms.max(initial=0) + 2)
    )
    # Most terms are rare, so each source has only a few distinct frequencies.
    freq_keys, freq_counts = np.unique(
        peers.sources << 32 | peers.values, return_counts=True
    )
    freq_peers, freq_values = np.divmod(freq_keys, 2**32)

    row_offsets = np.searchsorted(
        queries.sources, np.arange(len(queries.baselines) + 1)
    )
    for baseline, start, stop in zip(queries.baselines, row_offsets, row_offsets[1:]):
        terms = queries.terms[start:stop]
        values = queries.values[start:stop]
        base_divergence = _chi_square_term(baseline, peers.baselines)
        accumulator = (vocabulary_size - len(terms)) * base_divergence
        accumulator += _sum_chi_square_terms(values, peers.baselines)
        peer_only_delta = (
            _chi_square_term(baseline, freq_values) - base_divergence[freq_peers]
        )
        np.add.at(accumulator, freq_peers, freq_counts * peer_only_delta)

        lengths = term_offsets[terms + 1] - term_offsets[terms]
        posting_idx = concat_ranges(term_offsets[terms], lengths)
        peer_idx = posting_peers[posting_idx]
        p = values.repeat(lengths)
        q = posting_values[posting_idx]
        initial = (
            _chi_square_term(p, peers.baselines[peer_idx])
            + _chi_square_term(baseline, q)
            - base_divergence[peer_idx]
        )
        np.add.at(accumulator, peer_idx, _chi_square_term(p, q) - initial)
        yield accumulator


def _chi_square_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return np.square(p - q) // q


def _sum_chi_square_terms(values: np.ndarray, baselines: np.ndarray) -> np.ndarray:
    """Sum the chi-square terms of all ``values`` against each of the ``baselines``."""
    unique_values, counts = np.unique(values, return_counts=True)
    totals = np.zeros(len(baselines), np.int64)
    for chunk in slices_by_budget(
        np.full(len(unique_values), len(baselines)), _CELLS_IN_MEMORY
    ):
        totals += counts[chunk] @ _chi_square_term(
            unique_values[chunk, None], baselines
        )
    return totals


def _smoothed_frequency(count_expr: str, total_expr: str) -> Column:
    """Return the smoothed relative frequency. Only huge counts need slower decimal arithmetic."""
    template = f"({{}} + 1) * {SCALE}L DIV greatest({total_expr} + vocabulary_size, 1)"
    long_expr = template.format(count_expr)
    decimal_expr = template.format(f"CAST({count_expr} AS DECIMAL(19))")
    return 1 + F.expr(
        f"IF({count_expr} < {2**62 // SCALE}, {long_expr}, {decimal_expr})"
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial occurrence and document counts for each source and term."""
    for batch in split_text_batches(batches, _TEXT_BYTES_PER_COUNT):
        batch = batch.sort_by([(name, "ascending") for name in _GROUP])
        group_keys = (
            batch[name].dictionary_encode().indices.to_numpy() for name in _GROUP
        )
        group_ids = is_run_start(*group_keys).cumsum()
        tokens = pc.ascii_split_whitespace(fold_ascii(batch["text"], keep_digits=False))
        encoded = tokens.flatten().dictionary_encode()
        term_doc_keys = encoded.indices.to_numpy().astype(np.int64) << 32
        term_doc_keys |= tokens.value_parent_indices().to_numpy()
        term_doc_keys.sort()

        doc_offsets = run_offsets(is_run_start(term_doc_keys))
        term_idx, doc_idx = np.divmod(term_doc_keys[doc_offsets[:-1]], 2**32)
        group_offsets = run_offsets(is_run_start(term_idx, group_ids[doc_idx]))
        columns = {
            **{name: batch[name].take(doc_idx[group_offsets[:-1]]) for name in _GROUP},
            "term": encoded.dictionary.take(term_idx[group_offsets[:-1]]),
            "count": np.diff(doc_offsets[group_offsets]),
            "docs": np.diff(group_offsets),
        }
        yield pa.record_batch(columns).filter(pc.not_equal(columns["term"], ""))


def _count_frequent_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    """Return per-source and per-language counts of the terms that meet ``min_documents``."""
    term_window = "OVER (PARTITION BY lang, term)"
    schema = "lang string, source string, term string, count long, docs long"
    return (
        texts.mapInArrow(_count_terms, schema)
        .repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
        .withColumn("posting", F.monotonically_increasing_id())
        .selectExpr(
            "*",
            f"sum(docs) {term_window} AS lang_docs",
            f"sum(count) {term_window} AS lang_count",
            f"min(posting) {term_window} AS term_id",
        )
        .filter(F.col("lang_docs") >= min_documents)
        .selectExpr(
            *_GROUP,
            "term",
            "term_id",
            "count",
            "lang_count",
            "posting = term_id is_first",
        )
    )


def _build_source_stats(
    texts: DataFrame, counts: DataFrame, sources_per_block: int, postings_per_tile: int
) -> DataFrame:
    """Return each source's totals, language totals, ``number`` within the language and block."""
    totals = counts.groupBy(*_GROUP).agg(
        F.sum("count"), F.count("*"), F.count_if("is_first")
    )
    lang_window = "OVER (PARTITION BY lang)"
    block_postings = "greatest(lang_postings / blocks, vocabulary_size, 1)"
    return (
        texts.select(*_GROUP)
        .distinct()
        .join(totals.toDF(*_GROUP, "size", "terms", "new"), _GROUP, "left")
        .fillna(0)
        .selectExpr(
            *_GROUP,
            "size",
            f"sum(size) {lang_window} AS lang_size",
            f"sum(terms) {lang_window} AS lang_postings",
            f"sum(new) {lang_window} AS vocabulary_size",
            f"int(ceil(count(*) {lang_window} / {sources_per_block})) AS blocks",
            "row_number() OVER (PARTITION BY lang ORDER BY terms, source) AS number",
        )
        .withColumn("block", F.col("number") % F.col("blocks"))
        .withColumn("slabs", F.expr(f"ceil({block_postings} / {postings_per_tile})"))
        .withColumn("baseline", _smoothed_frequency("0", "size"))
    )


def _compute_pairwise_divergences(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute the divergence for each ordered pair of sources, summed across term slabs."""

    def group_by_tile(df: DataFrame, slab: Column, *columns: str) -> GroupedData:
        replicated = df.withColumn("slab", slab).withColumn(
            "other", explode_range(F.col("blocks"))
        )
        block_pair = "least(block, other)", "greatest(block, other)"
        tiles = replicated.selectExpr("lang", "slab", *block_pair, *columns).toDF(
            *_TILE, *columns
        )
        return spread(tiles, *_TILE).groupBy(*_TILE)

    term_slab = F.pmod(F.xxhash64("term_id"), "slabs").cast("int")
    postings_by_tile = group_by_tile(postings, term_slab, "number", "term_id", "p")
    source_cols = ("number", "block", "source", "baseline", "vocabulary_size")
    return (
        postings_by_tile.cogroup(
            group_by_tile(groups, explode_range(F.col("slabs")), *source_cols)
        )
        .applyInArrow(
            _compute_tile_divergences,
            "lang string, source string, item string, value long",
        )
        .filter("source != item")
        .groupBy(*_GROUP, "item")
        .agg(F.sum("value").alias("value"))
    )


def _compute_tile_divergences(postings: pa.Table, groups: pa.Table) -> pa.Table:
    """Compute one slab's partial divergences between two source blocks, in both directions."""
    postings, groups = postings.sort_by("number"), groups.sort_by("number")
    slab, low, high = (groups[name][0].as_py() for name in _TILE[1:])
    source_ids = postings["number"].to_numpy()
    values = postings["p"].to_numpy()
    terms = np.unique(postings["term_id"].to_numpy(), return_inverse=True)[1]
    # Only the first slab adds the baseline for the full vocabulary; the others add corrections.
    vocabulary_size = groups["vocabulary_size"][0].as_py() if slab == 0 else 0

    def get_distributions(block: pa.Table) -> TermDistributions:
        block_source_ids = block["number"].to_numpy()
        in_block = np.isin(source_ids, block_source_ids)
        sources = np.searchsorted(block_source_ids, source_ids[in_block])
        return TermDistributions(
            sources, terms[in_block], values[in_block], block["baseline"].to_numpy()
        )

    def compare_blocks(*blocks: int) -> pa.Table:
        queries, peers = (
            groups.filter(pc.equal(groups["block"], block)) for block in blocks
        )
        accumulators = iter_divergence_rows(
            get_distributions(queries), get_distributions(peers), vocabulary_size
        )
        divergences = np.concatenate(list(accumulators))
        rows, columns = np.divmod(np.arange(len(divergences)), len(peers))
        pairs = (
            queries.select(_GROUP)
            .take(rows)
            .append_column("item", peers["source"].take(columns))
        )
        return pairs.append_column("value", pa.array(divergences))

    return pa.concat_tables(
        compare_blocks(*blocks) for blocks in {(low, high), (high, low)}
    )
