"""Test co-author neighborhoods, which use integer keys in place of author IDs."""

import itertools

from bylines.identity import neighborhood
from bylines.operators.key_sets import KeySet
from bylines.sources.inline import inline_table
from tests.support.comparison import to_sorted_tuples
from tests.support.plans import stored_results

NAMES = {
    "a": "Ada Lindqvist",
    "b": "Bo Okoro",
    "c": "Ida Lindqvist",
    "d": "Ada Lindquist",
}
MATCHES = [("a", other, NAMES["a"], NAMES[other], 1) for other in "cd"]


def make_names_and_edges(spark):
    pairs = list(itertools.combinations(NAMES, 2))
    return (
        inline_table(
            spark, NAMES.items(), "author_sid string, author_full_name string"
        ),
        inline_table(spark, pairs, "author_sid_a string, author_sid_b string"),
    )


def filter_neighborhood_name_steps(steps):
    return [step for step in steps if {"group", "id", "text"} <= set(step.columns)]


def test_neighborhoods_use_integer_keys_when_built_from_teams_or_edges(spark):
    names, edges = make_names_and_edges(spark)
    teams = inline_table(spark, [(list(NAMES),), (["a"],)] * 2, "team array<string>")
    for precomputed_edges in (None, edges):
        with stored_results(spark) as steps:
            assert (
                to_sorted_tuples(
                    neighborhood.find_candidates(teams, names, links=precomputed_edges)
                )
                == MATCHES
            )
        [neighborhoods_df] = filter_neighborhood_name_steps(steps)
        assert neighborhoods_df.select("group", "id").dtypes == [
            ("group", "bigint"),
            ("id", "bigint"),
        ]


def test_affected_author_pairs_are_compared_once_per_neighborhood(spark):
    names, edges = make_names_and_edges(spark)
    all_authors = KeySet.of(names.select("author_sid"))
    with stored_results(spark) as steps:
        actual = neighborhood.find_candidates_for_authors(
            all_authors, edges.union(edges), names
        )
    assert to_sorted_tuples(actual) == MATCHES
    [neighborhoods_df] = filter_neighborhood_name_steps(steps)
    assert neighborhoods_df.filter(neighborhoods_df["text"] == NAMES["a"]).count() == 3
