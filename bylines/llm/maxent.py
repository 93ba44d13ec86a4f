"""Per-batch training and scoring for a hashed maximum-entropy language model.

Based on Goodman, "Classes for fast maximum entropy training" (ICASSP 2001), and Mikolov et al.,
"Strategies for training large scale neural network language models" (ASRU 2011).

The model uses a hierarchical softmax over a Huffman tree of token classes. Predicting a token takes
one small softmax per ancestor class, so frequent tokens are cheap and context can still distinguish
any two tokens. Each n-gram or skip-gram context feature is hashed, together with the class, to one
row of weights. With all weights zero, the model reduces to the add-one unigram model.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bylines.llm.hashing import GOLDEN_GAMMA, top_bits
from bylines.llm.words import HashedTokens, words

# Lags of the context tokens in each feature: a bigram, a trigram and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))

_END_TOKEN = np.int64(0x2545F4914F6CDD1D)
_MINIBATCH_SIZE = 8192

# The root class, its children and all deeper classes use separate tables, so that the many features
# of rare tokens do not collide with those of frequent tokens.
_TIERS = 3


class Classes(NamedTuple):
    """A class tree rooted at class 0. A node's slot is ``parent_class * width + child_index``.

    ``token_seats`` and ``class_seats`` hold the slot of each token and class. ``depths`` counts the
    ancestors of each class, and ``priors`` holds each child's share of its parent's unigram mass.
    """

    token_seats: np.ndarray
    class_seats: np.ndarray
    depths: np.ndarray
    priors: np.ndarray

    @classmethod
    def of(cls, masses: np.ndarray, width: int) -> "Classes":
        """Build a Huffman tree with branching factor ``width`` from positive token ``masses``."""
        n_classes = max(math.ceil((len(masses) - 1) / (width - 1)), 1)
        n_padding = n_classes * (width - 1) + 1 - len(masses)
        masses = np.concatenate([np.zeros(n_classes), masses, np.zeros(n_padding)])
        slots = np.zeros(len(masses), np.int32)
        priors = np.zeros((n_classes, width), np.float32)
        queue = np.arange(n_classes, len(masses))
        n_remaining = n_classes
        while n_remaining:
            queue = queue[np.argsort(masses[queue], kind="stable")]
            # Nodes with no more mass than the next class would be merged before it, so batch them.
            n_ready = np.searchsorted(
                masses[queue], masses[queue[:width]].sum(), "right"
            )
            children = queue[: n_ready - n_ready % width].reshape(-1, width)
            parents = n_remaining - 1 - np.arange(len(children))
            slots[children] = parents[:, None] * width + np.arange(width)
            masses[parents] = masses[children].sum(axis=1)
            priors[parents] = masses[children] / masses[parents, None]
            queue = np.append(queue[children.size :], parents)
            n_remaining = n_remaining - len(parents)

        depths = np.zeros(n_classes, np.int8)
        ancestors = np.arange(n_classes)
        while ancestors.any():
            depths += ancestors > 0
            ancestors = slots[ancestors] // width
        return cls(
            slots[n_classes : len(masses) - n_padding],
            slots[:n_classes],
            depths,
            priors,
        )


class Softmaxes(NamedTuple):
    """The ``weights`` and cumulative update count (``visits``) of each feature row."""

    weights: np.ndarray
    visits: np.ndarray

    @classmethod
    def untrained(cls, width: int, hash_bits: int) -> "Softmaxes":
        n_rows = _TIERS * len(FEATURES) << hash_bits
        return cls(np.zeros((n_rows, width), np.float32), np.zeros(n_rows, np.int32))


def tokenize(texts: pa.Array) -> HashedTokens:
    """Lowercase ASCII letters, split each text into hashed words and append an end token."""
    tokens = words(pc.ascii_lower(texts))
    terminated_hashes = np.insert(tokens.hashes, tokens.offsets[1:], _END_TOKEN)
    return HashedTokens(
        terminated_hashes, tokens.offsets + np.arange(len(tokens.offsets))
    )


def log10_gains(
    model: Softmaxes, classes: Classes, tokens: np.ndarray, token_ids: np.ndarray
) -> np.ndarray:
    """Return the log10 ratio of each token's model probability to its unigram probability."""
    gains = np.zeros(len(tokens))
    for positions, _, probabilities, slots in _iter_predictions(
        model, classes, tokens, token_ids
    ):
        target_probabilities = probabilities[
            np.arange(len(slots)), slots % probabilities.shape[1]
        ]
        gains[positions] += np.log10(target_probabilities / classes.priors.take(slots))
    return gains


def run_sgd_epoch(
    model: Softmaxes,
    classes: Classes,
    tokens: np.ndarray,
    token_ids: np.ndarray,
    learning_rate: float,
) -> None:
    """Update ``model`` in place with one pass of minibatch gradient descent over the tokens.

    A row's step size decays with the square root of its visit count. Gradients are summed within a
    minibatch, so the step is also damped by the row's count in that minibatch. This keeps a text of
    one repeated word from making training diverge.
    """
    row_view = model.weights.view(f"V{model.weights.strides[0]}")
    scratch = np.empty(len(model.weights), np.int16)
    for _, feature_rows, gradients, slots in _iter_predictions(
        model, classes, tokens, token_ids
    ):
        gradients[np.arange(len(slots)), slots % gradients.shape[1]] -= 1
        for rows in feature_rows:
            rows, counts, gradient_sums = _sum_gradients_by_row(
                rows, gradients, scratch
            )
            model.visits[rows] = visits = model.visits.take(rows) + counts
            damping = np.sqrt(visits + 100) / learning_rate + counts / 2
            gradient_sums /= damping.astype(np.float32)[:, None]
            new_weights = model.weights.take(rows, axis=0)
            new_weights -= gradient_sums
            row_view.put(rows, new_weights.view(row_view.dtype))


def _sum_gradients_by_row(
    rows: np.ndarray, gradients: np.ndarray, scratch: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct ``rows``, their counts and their summed ``gradients``, without sorting."""
    positions = np.arange(len(rows), dtype=scratch.dtype)
    width = gradients.shape[1]
    scratch[rows] = positions
    is_last = scratch.take(rows) == positions
    unique_rows = rows.compress(is_last)
    gradient_sums = gradients.compress(is_last, axis=0)
    scratch[unique_rows] = positions[: len(unique_rows)]
    duplicates = np.flatnonzero(~is_last)
    group_ids = scratch.take(rows.take(duplicates)).astype(np.intp)
    flat_indices = group_ids[:, None] * width + np.arange(width)
    np.add.at(
        gradient_sums.ravel(),
        flat_indices.ravel(),
        gradients.take(duplicates, axis=0).ravel(),
    )
    return (
        unique_rows,
        1 + np.bincount(group_ids, minlength=len(unique_rows)),
        gradient_sums,
    )


def _iter_predictions(
    model: Softmaxes, classes: Classes, tokens: np.ndarray, token_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield token positions, feature rows, probabilities and slots per minibatch and tree depth."""
    width = model.weights.shape[1]
    n_tables = _TIERS * len(FEATURES)
    hash_bits = (len(model.weights) // n_tables).bit_length() - 1
    table_offsets = (np.arange(n_tables) << hash_bits).reshape(_TIERS, -1, 1)
    context_hashes = _hash_contexts(tokens)
    ones = np.ones(width, np.float32)
    for start in range(0, len(tokens), _MINIBATCH_SIZE):
        current_slots = classes.token_seats.take(
            token_ids[start : start + _MINIBATCH_SIZE]
        )
        depths = classes.depths.take(current_slots // width)
        for depth in range(depths.max(), -1, -1):
            active = np.flatnonzero(depths >= depth)
            slots = current_slots.take(active)
            positions = start + active
            parents = slots // width
            rows = top_bits(
                (context_hashes.take(positions, axis=1) + parents) * GOLDEN_GAMMA,
                hash_bits,
            )
            rows += table_offsets[min(depth, _TIERS - 1)]
            scores = model.weights.take(rows[0], axis=0)
            for feature_rows in rows[1:]:
                scores += model.weights.take(feature_rows, axis=0)
            np.exp(scores, out=scores)
            scores *= classes.priors.take(parents, axis=0)
            scores /= (scores @ ones)[:, None]
            yield positions, rows, scores, slots
            current_slots[active] = classes.class_seats.take(parents)


def _hash_contexts(tokens: np.ndarray) -> np.ndarray:
    """Hash each token's context features, padding with end tokens before the start of a text."""
    lagged = {1: np.roll(tokens, 1)}
    for lag in range(2, max(map(max, FEATURES)) + 1):
        previous_lagged = lagged[lag - 1]
        lagged[lag] = np.where(
            previous_lagged == _END_TOKEN, _END_TOKEN, np.roll(tokens, lag)
        )
    context_hashes = np.zeros((len(FEATURES), len(tokens)), np.int64)
    for feature_hashes, lags in zip(context_hashes, FEATURES):
        for lag in lags:
            feature_hashes *= GOLDEN_GAMMA
            feature_hashes += lagged[lag]
    return context_hashes
