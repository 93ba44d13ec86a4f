import itertools
import random
from collections import Counter

import numpy as np
import pytest

from bylines.llm.mixing import fit_budget, mix_sources, plan_mix
from bylines.llm.recipe import assign_cyclic_weights
from bylines.sources.inline import inline_table
from tests.llm.corpus import documents, split
from tests.support.comparison import to_sorted_tuples
from tests.support.settings import changed_settings

WEIGHTS_SCHEMA = "source string, weight double"


def test_knapsack_matches_brute_force_optimum():
    rng = random.Random(0)
    for seed in range(300):
        lengths = rng.sample(range(40), rng.randint(1, 4))
        counts = [rng.randint(1, 5) for _ in lengths]
        budget = rng.randint(0, int(np.dot(lengths, counts)))
        choices = itertools.product(*(range(count + 1) for count in counts))
        quotas = fit_budget(lengths, counts, budget, seed)
        assert all(0 <= quota <= count for quota, count in zip(quotas, counts))
        min_error = min(abs(np.dot(lengths, choice) - budget) for choice in choices)
        assert abs(np.dot(lengths, quotas) - budget) == min_error


def test_meets_large_budget_exactly_and_preserves_length_distribution():
    lengths = [*range(1, 2000), 40_000_000]
    counts = [*[10**7] * 1999, 1]
    budget = int(np.dot(lengths, counts)) * 3 // 10 + 7
    quotas = fit_budget(lengths, counts, budget)
    assert np.dot(lengths, quotas) == budget
    assert quotas[:-1] == pytest.approx([3e6] * 1999, rel=0.05)


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {"a": 2, "b": 11, None: 87, "unweighted": 20}
    rows = [
        (i, "w " * 10, None, source) for source, n in sizes.items() for i in range(n)
    ]
    weights = inline_table(
        spark, [("a", 5), ("b", 3), (None, 4), ("absent", 9)], WEIGHTS_SCHEMA
    )
    plan = plan_mix(documents(spark, rows), weights).collect()
    # Of 1,200 words, "a" is capped at 60. Only then does "b" exceed its cap of 330, leaving 810.
    targets = {"a": 60, "b": 330, None: 810, "unweighted": 0}
    assert {p.row.source: p.target for p in plan} == pytest.approx(targets)
    for source, target in targets.items():
        assert (
            sum(p["size"] * p.copies for p in plan if p.row.source == source) == target
        )
    assert max(p.copies for p in plan) == 3


def test_mixing_edge_case_rows_is_exact_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (i, "w\t" * rng.randint(1, 50), "xx", rng.choice(["", "é", None]))
        for i in range(300)
    ]
    rows += [(7, "the same row", "xx", "copies")] * 9_000 + [
        (None, "no id", None, "")
    ] * 2
    rows += [
        (400, None, None, "é"),
        (401, " \n", None, None),
        (402, "long " * 300_000, None, "z"),
    ]
    docs = documents(spark, rows)
    weights = inline_table(
        spark, [("", 1), ("é", 2), (None, 3), ("copies", 3)], WEIGHTS_SCHEMA
    )
    share = 9_000 / sum(len(split(row[1])) for row in rows)

    mixed = mix_sources(docs, weights, share=share)
    assert mixed.schema == docs.schema
    sampled_rows = to_sorted_tuples(mixed)
    word_counts = Counter()
    for row in sampled_rows:
        word_counts[row[3]] += len(split(row[1]))
    assert word_counts == {"": 1_000, "é": 2_000, None: 3_000, "copies": 3_000}
    assert sampled_rows == to_sorted_tuples(
        mix_sources(docs.repartition(7), weights, share=share)
    )
    assert sampled_rows != to_sorted_tuples(
        mix_sources(docs, weights, share=share, seed=1)
    )


def test_assigns_cyclic_weights_in_source_order_with_nulls_last(spark):
    docs = documents(
        spark, [(0, "", None, source) for source in ("b", None, "é", "B", "a", "b")]
    )
    assert to_sorted_tuples(assign_cyclic_weights(docs)) == [
        (None, 2),
        ("B", 1),
        ("a", 2),
        ("b", 3),
        ("é", 1),
    ]


def test_targets_match_iterative_redistribution_across_many_partitions(spark):
    rng = random.Random(2)
    sizes = {f"host {i:03}": int(1.1 ** rng.randrange(80)) for i in range(200)}
    docs = documents(
        spark, [(0, "w " * size, None, source) for source, size in sizes.items()]
    )
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = dict(
            to_sorted_tuples(
                plan_mix(docs, assign_cyclic_weights(docs)), "row.source", "target"
            )
        )

    weights, capped = dict(zip(sorted(sizes), itertools.cycle([1, 2, 3]))), {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        targets = {
            source: words_per_weight * weight for source, weight in weights.items()
        }
        if not (
            newly_capped := {
                s: 3 * sizes[s] for s in targets if targets[s] > 3 * sizes[s]
            }
        ):
            break
        capped, weights = capped | newly_capped, {
            s: w for s, w in weights.items() if s not in newly_capped
        }
    assert len(capped) > 100 and actual == pytest.approx(capped | targets)
