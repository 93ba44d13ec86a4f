"""Tests for duration and continuation metrics, which avoid exploding large teams into pairs."""

import datetime
import itertools
import random
import re

import pyarrow as pa
import pytest

from bylines.metrics import partnerships
from bylines.metrics.spans import collaboration_spans, spans_from_teams
from bylines.operators.pair_tallies import max_pair_counts
from bylines.sources.scratch import materialize
from tests.support.comparison import to_sorted_tuples
from tests.support.plans import plan, count_shuffled_rows, stored_results

Articles = list[tuple[int, set[int]]]


def make_authorships_df(spark, articles: Articles):
    start_date = datetime.date(2000, 1, 1)
    rows = [
        (f"{number:04d}", f"a{author}", start_date + datetime.timedelta(day))
        for number, (day, team) in enumerate(articles)
        for author in team
    ]
    table = pa.table(
        list(zip(*rows)), names=["article_sid", "author_sid", "publication_date"]
    )
    return spark.createDataFrame(table).selectExpr(
        "*", "'X' institution_sid", "false is_sole"
    )


def brute_force(articles: Articles) -> list[tuple]:
    def count_earlier_and_later(day: int, pair: tuple) -> tuple[int, int]:
        days = [other for other, team in articles if team.issuperset(pair)]
        return sum(other < day for other in days), sum(other > day for other in days)

    spans = []
    for number, (day, team) in enumerate(articles):
        counts = (
            count_earlier_and_later(day, pair)
            for pair in itertools.combinations(team, 2)
        )
        spans.append((f"{number:04d}", *map(max, zip((0, 0), *counts))))
    return [row for row in spans if any(row[1:])]


def nonzero_rows(df) -> list[tuple]:
    return [row for row in to_sorted_tuples(df) if any(row[1:])]


@pytest.fixture(scope="module")
def mixed() -> Articles:
    """Generate teams of mixed sizes, two groups with varying members, and one fixed core group."""
    rng = random.Random(0)
    teams = [
        set(rng.sample(range(45), rng.choice([1, 2, 3, 4, 9, 20]))) for _ in range(50)
    ]
    teams += [set(rng.sample(range(start, start + 16), 13)) for start in (40, 50) * 15]
    teams += [{70, 71, 72, 73, *rng.sample(range(66), 4)} for _ in range(12)]
    return [(rng.randrange(30), team) for team in teams]


@pytest.mark.parametrize(("large_team", "prolific"), [(1, 10_000), (5, 12), (128, 12)])
def test_spans_match_brute_force_for_every_plan(spark, mixed, large_team, prolific):
    teams_df = materialize(
        partnerships.build_teams(make_authorships_df(spark, mixed), prolific)
    )
    assert nonzero_rows(spans_from_teams(teams_df, large_team)) == brute_force(mixed)


def test_pairs_are_shuffled_by_numeric_keys_instead_of_string_ids(spark, mixed):
    query_plan = plan(collaboration_spans(make_authorships_df(spark, mixed)))
    shuffle_keys = set(re.findall(r"Exchange hashpartitioning\((\w+)", query_plan))
    assert "low_number" in shuffle_keys and "low_sid" not in shuffle_keys


def test_max_pair_counts_with_small_blocks_match_brute_force(spark, mixed):
    df = make_authorships_df(spark, mixed).toDF(
        "item", "member", "day", "place", "is_sole"
    )
    actual_df = (
        max_pair_counts(df, block_size=5).groupBy("item").max("earlier", "later")
    )
    assert nonzero_rows(actual_df) == brute_force(mixed)


def test_shuffle_volume_scales_near_linearly_with_recurring_team_size(spark):
    def measure_shuffle(size: int) -> int:
        """Count shuffled rows when each member misses 1-2 team articles and has two small ones."""
        rng = random.Random(size)
        absences = [rng.choices(range(30), k=2) for _ in range(size)]
        large = [
            (day, {a for a in range(size) if day not in absences[a]})
            for day in range(30)
        ]
        small = [
            (day, {author, -1 - author}) for author in range(size) for day in (5, 15)
        ]
        with stored_results(spark) as steps:
            spans_df = materialize(
                collaboration_spans(make_authorships_df(spark, large + small))
            )
        assert to_sorted_tuples(spans_df)[29] == ("0029", 28, 0)
        return count_shuffled_rows(steps)

    base_volume = measure_shuffle(1_000)
    doubled_team_volume = measure_shuffle(2_000)
    assert doubled_team_volume < 2.2 * base_volume < 30 * 1_000**2 / 10
