"""Tests for incremental co-author graph and name match updates for a delivery's authors."""

import random

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from bylines.plans.update import DEFAULT_CUT
from bylines.queries.loading import name_match_changes
from bylines.sources.inline import inline_table
from bylines.sources.raw import source_path
from bylines.staging.authors import join_author_names
from tests.support.comparison import SqlBaseline, to_sorted_tuples
from tests.support.records import (
    NON_MEMBER_AFFILIATION,
    NORTH,
    api_record,
    article,
    author,
    registry_id,
)

NAMES = [
    f"{g} {f}"
    for g in ("Ada", "Ida", "A.")
    for f in ("Lindqvist", "Lindquist", "Okoro")
]


def random_articles(rng: random.Random, numbers: range, indexed: str) -> list[tuple]:
    """Generate articles with similar or empty author names. An ID may have several spellings."""

    def make_author() -> dict:
        orcid_id = registry_id(rng.randrange(40)) if rng.random() < 0.6 else None
        return author(
            rng.choice([*NAMES, ""]),
            rng.choice([NORTH, NON_MEMBER_AFFILIATION]),
            own_id=orcid_id,
        )

    teams = {n: [make_author() for _ in range(rng.randint(1, 4))] for n in numbers}
    return [
        article(f"10.1234/{n}", *team, indexed=indexed) for n, team in teams.items()
    ]


def random_researchers(rng: random.Random, numbers: range) -> list[tuple]:
    works = {
        n: [(f"10.1234/{doi}", "2020") for doi in rng.sample(range(34), 4)]
        for n in numbers
    }
    return [api_record(registry_id(n), rng.choice(NAMES), works[n]) for n in numbers]


def row_set(baseline: SqlBaseline, name: str) -> set[tuple]:
    return {tuple(row.values()) for row in baseline.rows(name)}


def test_name_match_changes_equal_diff_between_full_rebuilds(spark, sample, raw_tables):
    prior_dir = raw_tables()
    before_cutoff = pc.field("loaded_at") < DEFAULT_CUT
    for table, predicate in {
        "article_records": before_cutoff,
        "institutions": None,
    }.items():
        rows = pq.read_table(source_path(sample.data_dir, table), filters=predicate)
        pq.write_table(rows, source_path(prior_dir, table))
    before, after = (
        row_set(b, "match_by_neighborhood") for b in (SqlBaseline(prior_dir), sample)
    )
    expected = [(*row, "added") for row in after - before]
    expected += [(*row, "removed") for row in before - after]
    assert expected and to_sorted_tuples(
        name_match_changes(spark, sample.data_dir)
    ) == sorted(expected)


def test_only_patch_writes_track_changed_keys(spark, warehouse):
    table = warehouse.table("numbers")
    df = inline_table(spark, [(1,)], "n int")
    table.replace(df)
    table.patch(df, df)
    assert [table.patches_after(number) for number in range(3)] == [
        None,
        table.writes()[1:],
        [],
    ]
    table.append(df)
    assert table.patches_after(1) is None
