"""Test that authorship measures are joined in a single shuffle by article."""

import re
from collections import Counter

from bylines.operators.joins import join_within_group
from bylines.plans import tables
from bylines.plans.run import Run
from tests.support.plans import plan


def test_join_within_group_matches_left_joins(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (1, None, "x"), (2, "a", None)]
    df = spark.createDataFrame(
        [*rows, (None, "a", "x")], "g int, who string, place string"
    )
    people = [(1, "a", 5), (1, None, 6), (None, "a", 7), (3, "a", 8)]
    people = spark.createDataFrame(people, "g int, who string, age int")
    places = [(1, "x", False), (2, None, True)]
    places = spark.createDataFrame(places, "g int, place string, new boolean")
    result_df = join_within_group(df, "g", people, places)
    expected_df = df.join(people, ["g", "who"], "left").join(
        places, ["g", "place"], "left"
    )
    assert Counter(result_df.collect()) == Counter(
        expected_df.select(result_df.columns).collect()
    )
    assert plan(join_within_group(df, "g", people, places)).count("Exchange ") == 1


def test_measures_do_not_shuffle_authorships_by_article_and_author(spark, tiny):
    query_plan = plan(tables.resolved_measures(Run(spark, tiny.data_dir)))
    assert not re.search(
        r"Exchange hashpartitioning\(article_sid#\d+, author_sid", query_plan
    )
