import random
from collections import Counter

import numpy as np
import pytest

from bylines.llm import hidden_sources
from bylines.llm.compact_windows import build_compact_windows, get_start_ranges
from bylines.llm.hashing import mix, multipliers
from bylines.llm.substring_dedup import remove_repeated_passages
from bylines.llm.words import HashedTokens
from tests.llm.corpus import documents, replace_random_words, ngrams, prose, split
from tests.support.comparison import to_sorted_tuples


def removed_spans(
    spark, texts: list[list[str]], partitions: int = 3
) -> list[list[tuple]]:
    docs = documents(spark, list(enumerate(map(" ".join, texts))), partitions)
    actual = to_sorted_tuples(
        remove_repeated_passages(docs), "doc_id", "text", "removed_spans"
    )
    for words, (_, text, spans) in zip(texts, actual, strict=True):
        remaining_words = [
            word
            for i, word in enumerate(words)
            if not any(a <= i < b for a, b in spans)
        ]
        assert split(text) == remaining_words
    return [list(map(tuple, spans)) for _, _, spans in actual]


@pytest.mark.parametrize("alphabet", [1, 3, 10**9])
def test_each_passage_maps_to_exactly_one_window_keyed_by_its_minhash(alphabet):
    hashes = mix(np.random.default_rng(0).integers(alphabet, size=900))
    texts = HashedTokens(hashes, np.array([0, 0, 19, 39, 500, 900]))
    ids = np.arange(5)
    windows = build_compact_windows(texts, ids, ids, length=20, hash_count=1)
    actual = [
        (window["row"], start, window["key"])
        for window, begin, end in zip(windows, *get_start_ranges(windows))
        for start in range(begin, end)
    ]
    permuted_hashes = np.split(hashes * multipliers(1), texts.offsets[1:-1])
    assert actual == [
        (row, start, mix(doc_hashes[start : start + 20].min(keepdims=True))[0])
        for row, doc_hashes in enumerate(permuted_hashes)
        for start in range(len(doc_hashes) - 19)
    ]
    assert len(windows) < 3 * 900 / 20


def test_removes_later_passages_only_if_length_and_similarity_thresholds_are_met(spark):
    rng = random.Random(1)
    a, b, c, d, e = (prose(rng, length) for length in (50, 49, 60, 60, 60))
    variants = [
        [word.upper() for word in a],
        b,
        [*c[:30], "replaced", *c[31:]],
        [*d[:30], "inserted", *d[30:]],
        [word if i % 15 else "replaced" for i, word in enumerate(e)],
    ]
    texts = [
        prose(rng, 70) + text + prose(rng, 70) for text in (a, b, c, d, e, *variants)
    ]
    expected = [[(70, 120)], [], [(70, 130)], [(70, 131)], []]
    assert removed_spans(spark, [*texts, prose(rng, 80) * 2]) == [[]] * 5 + expected + [
        []
    ]


def test_removes_all_exact_duplicate_passages_and_preserves_unique_text(spark):
    rng = random.Random(2)
    passage_pool = [prose(rng, rng.randint(10, 120)) for _ in range(12)] + [
        ["buy", "it", "now"] * 40
    ]
    # An earlier variant shares most of a passage's MinHashes but is below the similarity threshold.
    passage_pool += [
        replace_random_words(rng, passage, len(passage) // 20)
        for passage in passage_pool * 3
    ]
    texts = [
        sum(rng.choices(passage_pool, k=rng.randint(0, 4)), prose(rng, 30))
        for _ in range(250)
    ]
    actual = removed_spans(spark, texts)
    assert actual == removed_spans(spark, texts, partitions=11)

    seen_passages = set()
    seen_shingles = set()
    num_duplicates = 0
    for words, spans in zip(texts, actual):
        for start, passage in enumerate(ngrams(words, 50)):
            if passage in seen_passages:
                assert any(begin <= start <= end - 50 for begin, end in spans)
                num_duplicates += 1
        for begin, end in spans:
            is_seen = [
                shingle in seen_shingles for shingle in ngrams(words[begin:end], 5)
            ]
            assert begin >= 30 and end - begin >= 50 and np.mean(is_seen) >= 0.8
        seen_passages.update(ngrams(words, 50))
        seen_shingles.update(ngrams(words, 5))
    assert num_duplicates > 5_000


def test_recall_is_high_at_similarity_threshold(spark):
    rng = random.Random(3)
    originals = [prose(rng, 50) for _ in range(300)]
    near_duplicates = [
        [*text[:5], *replace_random_words(rng, text[5:45], 1), *text[45:]]
        for text in originals
    ]
    actual = removed_spans(
        spark, [prose(rng, 9) + text for text in originals + near_duplicates]
    )
    assert actual[:300] == [[]] * 300 and actual[300:].count([(9, 59)]) >= 297


def test_detects_near_duplicate_despite_earlier_partial_match(spark):
    rng = random.Random(5)
    originals = [prose(rng, 60) for _ in range(200)]
    prefixes = [text[:40] for text in originals]
    near_duplicates = [[*text[:30], *prose(rng, 1), *text[31:]] for text in originals]
    texts = [
        prose(rng, 30) + text + prose(rng, 30)
        for text in prefixes + originals + near_duplicates
    ]
    actual = removed_spans(spark, texts)
    assert actual[:400] == [[]] * 400 and actual[400:].count([(30, 90)]) >= 198


@pytest.mark.parametrize(
    ("layout", "side"), [("excerpts", None), ("variants", None), ("variants", 2_000)]
)
def test_near_duplicates_match_brute_force_despite_many_earlier_partial_matches(
    spark, monkeypatch, layout, side
):
    if side:
        monkeypatch.setattr(hidden_sources, "_WORDS_PER_SIDE", side)
        monkeypatch.setattr(hidden_sources, "_WORDS_PER_TILE", side)
    rng = random.Random(6)
    originals = [prose(rng, 60) for _ in range(100)]

    def replace_words_at(text: list[str], *positions: int) -> list[str]:
        return [
            prose(rng, 1)[0] if i in positions else word for i, word in enumerate(text)
        ]

    if layout == "excerpts":
        partial_matches = [
            part for text in originals for part in (text[:40], text[20:])
        ] * 3
    else:
        partial_matches = [
            replace_words_at(text, i, i + 12, i + 24)
            for text in originals
            for i in (12, 17, 22)
        ]
    passages = (
        partial_matches + originals + [replace_words_at(text, 30) for text in originals]
    )
    shingle_sets = [set(ngrams(passage, 5)) for passage in passages]
    expected = [
        (
            [(30, 90)]
            * any(
                len(shingles & other) >= 0.8 * len(shingles | other)
                for other in shingle_sets[:i]
            )
            if len(shingles) >= 46
            else []
        )
        for i, shingles in enumerate(shingle_sets)
    ]
    actual = removed_spans(
        spark, [prose(rng, 30) + text + prose(rng, 30) for text in passages]
    )
    assert actual.count([(30, 90)]) == expected.count([(30, 90)]) == 100
    assert actual == expected


def test_repeated_words_counts_words_in_passages_shared_across_documents(spark):
    rng = random.Random(7)
    passage_pool = [prose(rng, 150) for _ in range(25)]

    def make_excerpt() -> list[str]:
        start = rng.randrange(100)
        return (
            prose(rng, 70)
            + rng.choice(passage_pool)[start : start + rng.randint(30, 90)]
        )

    texts = [make_excerpt() + make_excerpt() for _ in range(60)]
    doc_freqs = Counter(
        passage for words in texts for passage in set(ngrams(words, 50))
    )
    starts_by_doc = (
        [i for i, p in enumerate(ngrams(words, 50)) if doc_freqs[p] > 1]
        for words in texts
    )
    expected = [
        len({start + i for start in starts for i in range(50)})
        for starts in starts_by_doc
    ]
    actual = remove_repeated_passages(
        documents(spark, list(enumerate(map(" ".join, texts))))
    )
    assert to_sorted_tuples(actual, "doc_id", "repeated_words") == list(
        enumerate(expected)
    )
    assert 10 < expected.count(0) < 50


def test_handles_edge_case_rows(spark):
    rng = random.Random(4)
    passage = "\n".join(prose(rng, 60, "äöü語"))
    long_text = " ".join(prose(rng, 200_000))
    rows = [(None, f"no id {passage}"), (1, None), (2, ""), (3, passage), (3, passage)]
    rows += [
        (4, f" a  {passage} \t b "),
        (5, long_text),
        (6, long_text),
        (7, "x " * 90_000),
        (8, "x " * 99),
    ]
    actual = remove_repeated_passages(documents(spark, rows))
    assert to_sorted_tuples(
        actual, "doc_id", "text", "repeated_words", "removed_words"
    ) == [
        *[
            (None, "no id ", 60, 60),
            (1, None, 0, 0),
            (2, "", 0, 0),
            *[(3, passage, 60, 0)] * 2,
        ],
        *[(4, " a  b ", 60, 60), (5, long_text, 200_000, 0), (6, "", 200_000, 200_000)],
        *[(7, "x " * 90_000, 99, 0), (8, "", 99, 99)],
    ]
