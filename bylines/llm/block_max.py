"""Exact nearest-neighbour search over sparse non-negative vectors with a block-max inverted index.

Based on Ding and Suel, "Faster top-k document retrieval using block-max indexes" (SIGIR 2011). The
examples are split into blocks, and each term's postings record their maximum weight per block.
These maxima give an upper bound on a query's score in a block. Blocks are read in descending order
of their bounds, until the bound falls below the current k-th best score.
"""

from typing import NamedTuple

import numpy as np

from bylines.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    slices_by_budget,
    is_run_start,
    list_sums,
)

_POSTINGS_IN_MEMORY = 2**20


class SparseRows(NamedTuple):
    """Vectors in CSR layout: ``offsets`` delimit each row's ascending ``terms`` and their weights."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "SparseRows":
        lengths = np.diff(self.offsets)[rows]
        entries = concat_ranges(self.offsets[:-1][rows], lengths)
        return SparseRows(
            self.terms[entries], self.weights[entries], lengths_to_offsets(lengths)
        )


class Neighbours(NamedTuple):
    """The top-k ``examples`` and ``scores`` of each query, padded with -1 and 0 respectively."""

    examples: np.ndarray
    scores: np.ndarray
    postings_read: int


class BlockMaxIndex(NamedTuple):
    """Postings grouped into one run per term and block. ``term_offsets`` delimit a term's runs."""

    block_size: int
    block_count: int
    term_offsets: np.ndarray
    run_blocks: np.ndarray
    run_maxima: np.ndarray
    run_offsets: np.ndarray
    examples: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, vectors: SparseRows, term_count: int, block_size: int = 128
    ) -> "BlockMaxIndex":
        """Build the index. More blocks can be pruned when similar vectors are adjacent."""
        term_order = np.argsort(vectors.terms, kind="stable")
        terms = vectors.terms[term_order]
        weights = vectors.weights[term_order]
        examples = parent_indices(vectors.offsets)[term_order]
        runs = run_offsets(is_run_start(terms, examples // block_size))
        return cls(
            block_size,
            (len(vectors.offsets) - 1) // block_size + 1,
            np.searchsorted(terms[runs[:-1]], np.arange(term_count + 1)),
            examples[runs[:-1]] // block_size,
            np.maximum.reduceat(weights, runs[:-1]),
            runs,
            examples,
            weights,
        )

    def nearest(self, queries: SparseRows, k: int) -> Neighbours:
        """Return the top ``k`` positive inner products per query; ties go to the first example."""
        posting_counts = np.diff(self.run_offsets[self.term_offsets])[queries.terms]
        costs = list_sums(posting_counts, queries.offsets)
        examples = np.full((len(costs), k), -1)
        scores = np.zeros((len(costs), k))
        postings_read = 0
        active = np.flatnonzero(costs)
        for batch in slices_by_budget(
            costs[active] + self.block_count * self.block_size, _POSTINGS_IN_MEMORY
        ):
            result = self._search(queries.take(active[batch]), k)
            examples[active[batch]], scores[active[batch]] = (
                result.examples,
                result.scores,
            )
            postings_read += result.postings_read
        return Neighbours(examples, scores, postings_read)

    def _search(self, queries: SparseRows, k: int) -> Neighbours:
        count = len(queries.offsets) - 1
        first_runs = self.term_offsets.take(queries.terms)
        run_counts = self.term_offsets.take(queries.terms + 1) - first_runs
        runs = concat_ranges(first_runs, run_counts)
        weights = queries.weights.repeat(run_counts)
        cells = (parent_indices(queries.offsets) * self.block_count).repeat(run_counts)
        cells += self.run_blocks.take(runs)
        bounds = np.bincount(
            cells, weights * self.run_maxima.take(runs), count * self.block_count
        )
        bounds = bounds.reshape(count, -1)
        block_ranks = np.where(bounds > 0, np.argsort(np.argsort(-bounds)), -1)

        top_k = Neighbours(np.full((count, k), -1), np.zeros((count, k)), 0)
        next_rank = 0
        while (
            is_candidate := (block_ranks >= next_rank)
            & (bounds >= top_k.scores[:, -1:])
        ).any():
            next_rank = 2 * next_rank + 1
            is_selected = is_candidate & (block_ranks < next_rank)
            selected = np.flatnonzero(is_selected.take(cells))
            top_k = self._read_blocks(
                is_selected, cells[selected], runs[selected], weights[selected], top_k
            )
        return top_k

    def _read_blocks(
        self,
        is_selected: np.ndarray,
        cells: np.ndarray,
        runs: np.ndarray,
        weights: np.ndarray,
        top_k: Neighbours,
    ) -> Neighbours:
        """Score each query's selected blocks from their ``runs`` and merge into ``top_k``."""
        query, block = np.nonzero(is_selected)
        shifts = np.zeros(is_selected.shape, np.int64)
        shifts[query, block] = (np.arange(len(block)) - block) * self.block_size
        starts = self.run_offsets.take(runs)
        lengths = self.run_offsets.take(runs + 1) - starts
        postings = concat_ranges(starts, lengths)
        score_indices = shifts.take(cells).repeat(lengths)
        products = weights.repeat(lengths)
        score_indices += self.examples.take(postings)
        products *= self.weights.take(postings)
        scores = np.bincount(score_indices, products, len(block) * self.block_size)
        scores = scores.reshape(-1, self.block_size)
        kth = max(self.block_size - top_k.scores.shape[1], 0)
        thresholds = np.maximum(
            np.partition(scores, kth)[:, kth], top_k.scores[query, -1]
        )
        row, col = np.nonzero((scores > 0) & (scores >= thresholds[:, None]))

        count, k = top_k.scores.shape
        queries = np.concatenate([np.arange(count).repeat(k), query[row]])
        examples = np.concatenate(
            [top_k.examples.ravel(), block[row] * self.block_size + col]
        )
        scores = np.concatenate([top_k.scores.ravel(), scores[row, col]])
        order = np.lexsort([examples, -scores, queries])
        top_indices = order[
            np.searchsorted(queries[order], np.arange(count))[:, None] + np.arange(k)
        ]
        return Neighbours(
            examples[top_indices],
            scores[top_indices],
            top_k.postings_read + len(postings),
        )
