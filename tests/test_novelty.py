"""Tests for novelty metrics: institution pair counts against brute force, and shuffle volume."""

import datetime
import itertools
import random
from collections import Counter

import pyarrow as pa

from bylines.metrics.novelty import TeamHistory
from tests.support.comparison import to_sorted_tuples
from tests.support.plans import count_shuffled_rows
from tests.support.settings import changed_settings


def test_institution_pairs_require_two_distinct_authors_for_any_team_size(spark):
    rng = random.Random(0)
    sids = [f"member {number}" for number in range(150)]
    teams = [
        {
            f"author {n}": rng.sample(sids, rng.randint(1, 3))
            for n in rng.sample(range(130), size)
        }
        for size in (2, 3, 40, 120, 2, 9)
    ]
    authorships = [
        {
            "article_sid": str(number),
            "publication_date": datetime.date(2000 + number, 1, 1),
            "is_sole": False,
            "author_sid": author,
            "institution_sid": sid,
        }
        for number, team in enumerate(teams)
        for author, affiliations in team.items()
        for sid in affiliations
    ]
    expected = Counter()
    for number, team in enumerate(teams):
        for author, coauthor in itertools.permutations(team, 2):
            prior_count = sum(
                author in prior and coauthor in prior for prior in teams[:number]
            )
            for sid, other_sid in itertools.product(team[author], team[coauthor]):
                if sid != other_sid:
                    expected[str(number), sid, other_sid] += prior_count

    duplicated_df = spark.createDataFrame(
        pa.Table.from_pylist(authorships + authorships[::7])
    )
    actual = to_sorted_tuples(TeamHistory.of(duplicated_df).institution_pairs())
    assert actual == sorted((*pair, count) for pair, count in expected.items())


def test_repeat_collaborations_are_aggregated_by_article_before_next_shuffle(spark):
    num_articles, num_authors = 50, 20
    authorships_df = spark.range(num_articles * num_authors).selectExpr(
        f"string(id DIV {num_authors}) AS article_sid",
        f"date_add(DATE'2000-01-01', int(id DIV {num_authors})) AS publication_date",
        "false AS is_sole",
        f"string(id % {num_authors}) AS author_sid",
        "string(id % 2) AS institution_sid",
    )
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        index_df = TeamHistory.of(authorships_df).novelty_index()
        assert sorted(row.new_authors for row in index_df.collect()) == [0] * 49 + [
            num_authors - 1
        ]
    assert count_shuffled_rows([index_df]) < 3 * num_articles * num_authors
