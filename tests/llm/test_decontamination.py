"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import itertools
import random

import pytest

from bylines.llm.decontamination import (
    Containment,
    drop_contaminated,
    find_contamination,
)
from bylines.sources.inline import inline_table
from tests.llm.corpus import (
    documents,
    replace_random_words,
    ngrams,
    prose,
    with_clashing_columns,
)
from tests.support.comparison import to_sorted_tuples


def make_benchmark_df(spark, rows: list[tuple]):
    return with_clashing_columns(inline_table(spark, rows, "item_id long, text string"))


@pytest.mark.parametrize("block_shingles", [Containment().block_shingles, 4_000])
def test_contamination_matches_brute_force_for_all_item_sizes(spark, block_shingles):
    rng = random.Random(0)
    common_prefix = "which of the following statements is true".split()
    items = [
        prose(rng, length) for length in (5, 6, 7, 9, 13, 20, 21, 37, 68, 140, 600) * 3
    ]
    items += [common_prefix + prose(rng, 12) for _ in range(20)]
    texts = []
    for item in rng.choices(items, k=300):
        leak = rng.choice(
            [
                item,
                replace_random_words(rng, item, 1),
                item[: len(item) * 5 // 6],
                common_prefix,
                [],
            ]
        )
        texts.append(
            prose(rng, rng.choice([0, 3, 700])) + leak + prose(rng, rng.choice([0, 90]))
        )

    def find_expected_matches(text: list[str]) -> list[tuple]:
        doc_shingles = set(ngrams(text, 5))
        containments = (
            len(doc_shingles.intersection(ngrams(item, 5))) / (len(item) - 4)
            for item in items
        )
        return [
            (item_id, containment)
            for item_id, containment in enumerate(containments)
            if containment >= 0.8
        ]

    result = find_contamination(
        documents(spark, list(enumerate(map(" ".join, texts)))),
        make_benchmark_df(spark, list(enumerate(map(" ".join, items)))),
        Containment(block_shingles=block_shingles),
    )
    expected = list(enumerate(map(find_expected_matches, texts)))
    assert to_sorted_tuples(result, "doc_id", "matches") == expected
    assert (
        sum(
            0.8 <= containment < 1
            for _, matches in expected
            for _, containment in matches
        )
        > 20
    )


def test_detects_scattered_item_at_containment_threshold(spark):
    rng = random.Random(3)
    items = [prose(rng, size + 4) for size in (10, 15, 20, 30) * 100]
    filler = prose(rng, 5_000)

    def scatter_item(item: list[str], num_parts: int) -> str:
        num_leaked_shingles = (len(item) - 4) * 4 // 5
        bounds = itertools.pairwise(
            num_leaked_shingles * part // num_parts for part in range(num_parts + 1)
        )
        segments = (
            item[begin : end + 4] + rng.choices(filler, k=130) for begin, end in bounds
        )
        return " ".join(
            itertools.chain(rng.choices(filler, k=rng.randrange(64, 130)), *segments)
        )

    texts = [scatter_item(item, num_parts) for item in items for num_parts in (2, 4, 8)]
    result = find_contamination(
        documents(spark, list(enumerate(texts))),
        make_benchmark_df(spark, list(enumerate(map(" ".join, items)))),
    )
    leaks = to_sorted_tuples(result.filter("contaminated"), "doc_id", "matches")
    assert all(matches == [(doc_id // 3, 0.8)] for doc_id, matches in leaks)
    assert len(leaks) == len(texts)


@pytest.mark.parametrize("lengths", [(1, 2, 3, 4), (2, 4, 5)])
def test_item_shorter_than_shingle_matches_only_in_full(spark, lengths):
    rng = random.Random(2)
    items = [prose(rng, length) for length in lengths * 2]
    variants = [
        variant
        for item in items
        for variant in (item, item[:-1], item[-1:], item[::-1])
    ]
    texts = variants + [
        prose(rng, 40) + variant + prose(rng, 9) for variant in variants
    ]
    result = find_contamination(
        documents(spark, list(enumerate(map(" ".join, texts)))),
        make_benchmark_df(spark, [*enumerate(map(" ".join, items)), (99, "?!")]),
    )
    assert to_sorted_tuples(result, "doc_id", "matches") == [
        (
            doc_id,
            [
                (i, 1.0)
                for i, item in enumerate(items)
                if (*item,) in ngrams(text, len(item))
            ],
        )
        for doc_id, text in enumerate(texts)
    ]


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    question = "What is the capital of Freedonia, then?"
    items = [
        (1, question),
        (1, question),
        (None, question),
        (2, None),
        (3, ""),
        (4, "too short"),
    ]
    long_text = " ".join([*prose(rng, 300_000), question])
    rows = [
        (None, question),
        (1, None),
        (2, ""),
        (3, "too short"),
        (3, "too short"),
        (4, long_text),
    ]
    docs = documents(spark, [*rows, (5, "WHAT is\nthe «capital» of Freedonia then")])
    result = find_contamination(docs, make_benchmark_df(spark, items))
    leak = (True, 1.0, [(None, 1.0), (1, 1.0)])
    clean = (False, 0.0, [])
    short_leak = (True, 1.0, [(4, 1.0)])
    assert to_sorted_tuples(result) == [
        *[(None, *leak), (1, *clean), (2, *clean), (3, *short_leak), (3, *short_leak)],
        *[(4, *leak), (5, *leak)],
    ]
    decontaminated = drop_contaminated(docs, make_benchmark_df(spark, items))
    assert to_sorted_tuples(decontaminated) == to_sorted_tuples(
        docs.filter("doc_id < 3")
    )
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == 7
