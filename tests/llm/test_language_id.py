import math
import random
from collections import Counter

import pytest

from bylines.llm import language_id
from bylines.llm.language_id import identify_languages, train_language_profiles
from tests.llm.corpus import documents, prose
from tests.support.comparison import to_sorted_tuples


@pytest.fixture(params=["one block", "a block for each language"])
def blocks(request, monkeypatch):
    if request.param != "one block":
        monkeypatch.setattr(language_id, "_BLOCK_CELLS", 1)


def test_score_matches_naive_bayes_posterior(spark, blocks):
    def char_ngrams(text: str) -> list[str]:
        padded = f" {text} "
        return [
            padded[end - n : end] for n in (1, 2) for end in range(2, len(padded) + 1)
        ]

    texts = {"aa": ["abba cab", "bab"], "bb": ["cacao bc"]}
    counts = {
        lang: Counter(sum(map(char_ngrams, samples), []))
        for lang, samples in texts.items()
    }
    vocab = set(counts["aa"] | counts["bb"])
    joint_scores = {
        lang: len(texts[lang])
        * math.prod(
            (freqs[g] + 1) / (freqs.total() + len(vocab))
            for g in char_ngrams("cab xc")
            if g in vocab
        )
        for lang, freqs in counts.items()
    }

    rows = [(0, text, lang) for lang, samples in texts.items() for text in samples]
    profiles = train_language_profiles(
        documents(spark, rows), longest_ngram=2, smoothing=1
    )
    actual = identify_languages(documents(spark, [(0, " Cab, xC!")]), profiles).first()
    assert actual.lang_pred == max(joint_scores, key=joint_scores.get)
    assert actual.score == pytest.approx(
        max(joint_scores.values()) / sum(joint_scores.values()), rel=1e-4
    )


def test_learns_hundreds_of_languages_with_full_bucket_count(spark):
    rng = random.Random(0)
    alphabets = {
        f"l{n}": "".join(chr(0x4E00 + 3 * n + i) for i in range(5)) for n in range(300)
    }

    def make_samples(length: int) -> list[tuple]:
        return [
            (0, " ".join(prose(rng, length, alphabet)), lang)
            for lang, alphabet in alphabets.items()
        ]

    profiles = train_language_profiles(documents(spark, make_samples(60)))
    assert (len(profiles.languages), len(profiles.is_seen)) == (300, 2**18)
    held_out = identify_languages(documents(spark, make_samples(10)), profiles)
    assert held_out.filter("lang = lang_pred").count() == 300


def test_handles_edge_case_rows(spark, blocks):
    train_rows = [
        (1, "abab baba", "ab"),
        (1, "abab baba", "ab"),
        (None, "xyxy yxyx", "xy"),
    ]
    train_rows += [(2, "qqq", None), (3, None, "zz"), (4, "12 !", "zz")]
    profiles = train_language_profiles(documents(spark, train_rows))
    assert profiles.languages == ["ab", "xy"]

    mixed_language_text = "abab " * 100_000 + "xyxy " * 300_000
    texts = [None, "", " \n", "12 + 3 = ½", "ABAB", mixed_language_text]
    docs = documents(spark, [(i, text, "misleading") for i, text in enumerate(texts)])
    actual = to_sorted_tuples(
        identify_languages(docs, profiles), "doc_id", "lang_pred", "score"
    )
    assert [row[1] for row in actual] == ["und", "und", "und", "und", "ab", "xy"]
    assert [row[2] for row in actual] == pytest.approx([0, 0, 0, 0, 1, 1], abs=1e-6)

    untrained = train_language_profiles(documents(spark, []))
    assert set(
        to_sorted_tuples(identify_languages(docs, untrained), "lang_pred", "score")
    ) == {("und", 0)}


def test_breaks_language_ties_alphabetically(spark, blocks):
    docs = documents(spark, [(1, "same", "b"), (2, "same", "a")])
    actual = identify_languages(docs, train_language_profiles(docs))
    assert to_sorted_tuples(actual, "lang_pred", "score") == [("a", 0.5)] * 2
