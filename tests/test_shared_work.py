"""Tests for mutual matches between byline authors and the researchers who claim their articles."""

import random

import pytest

from bylines.identity import shared_work
from tests.support.comparison import to_sorted_tuples
from tests.support.plans import count_shuffled_rows, stored_results

_AUTHORS_TYPE = (
    "array<struct<author_sid: string, author_full_name: string, orcid_id: string>>"
)


@pytest.fixture(scope="module")
def parties(spark):
    """Build inputs with short random names, so name collisions, ties and variants are common."""
    rng = random.Random(7)

    def make_name() -> str:
        return "".join(rng.choices("ab", k=rng.randint(1, 4)))

    def make_author() -> tuple:
        return f"a{rng.randrange(6)}", make_name(), rng.choice([None, "x", "y"])

    articles = [
        (f"d{n}", [make_author() for _ in range(rng.randint(1, 6))]) for n in range(150)
    ]
    claims = [(f"r{r}", doi) for doi, _ in articles for r in rng.sample(range(30), k=3)]
    profiles = [(f"r{r}", make_name()) for r in range(30) for _ in range(1 + r % 2)]
    return (
        spark.createDataFrame(articles, f"article_doi string, authors {_AUTHORS_TYPE}"),
        spark.createDataFrame(claims, "orcid_id string, article_doi string"),
        spark.createDataFrame(profiles, "orcid_id string, full_name string"),
    )


def test_names_of_untiled_articles_are_shuffled_once(spark, parties):
    with stored_results(spark) as steps:
        matches_df = shared_work.find_mutual_matches(*parties)
    assert matches_df.collect()
    assert 0 < count_shuffled_rows([matches_df]) <= steps[0].count()


@pytest.mark.parametrize("names_per_tile", [1, 8])
def test_tiled_and_untiled_articles_produce_same_matches(
    parties, monkeypatch, names_per_tile
):
    expected = sorted(
        to_sorted_tuples(shared_work.find_mutual_matches(*parties)), key=str
    )
    assert len({distance for *_, distance, _ in expected}) > 2
    monkeypatch.setattr(shared_work, "_NAMES_PER_TILE", names_per_tile)
    assert (
        sorted(to_sorted_tuples(shared_work.find_mutual_matches(*parties)), key=str)
        == expected
    )
