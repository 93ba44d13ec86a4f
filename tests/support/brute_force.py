"""Brute-force reference implementations for inputs that fit in memory."""

import numpy as np


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def power_iteration(graph: dict, iterations: int, damping: float = 0.85) -> dict:
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(iterations):
        dangling_mass = sum(
            scores[node] for node, targets in graph.items() if not targets
        )
        incoming = dict.fromkeys(graph, dangling_mass / len(graph))
        for node, targets in graph.items():
            for target in targets:
                incoming[target] += scores[node] / len(targets)
        scores = {
            n: (1 - damping) / len(graph) + damping * mass
            for n, mass in incoming.items()
        }
    return scores


def normalize_rows(vectors) -> np.ndarray:
    rows = np.array(vectors, dtype=np.longdouble)
    return (rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))).astype(float)


def area_under_roc(labels, scores) -> float:
    labels = np.array(labels)
    scores = np.array(scores)
    positives = scores[labels][:, None]
    negatives = scores[~labels][None, :]
    return float(((positives > negatives) + 0.5 * (positives == negatives)).mean())
