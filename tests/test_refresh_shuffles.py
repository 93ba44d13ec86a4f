"""Tests that a refresh selects and validates rows by key without shuffling non-key columns."""

import pytest

from bylines.operators.checks import Expectations, audit_table
from bylines.plans import tables
from bylines.plans.run import Run
from tests.support.comparison import assert_same_rows
from tests.support.plans import shuffled_columns, stored_results


@pytest.mark.usefixtures("plans_for_large_tables")
def test_preparsed_articles_are_materialized_once_and_not_shuffled(spark, awkward):
    run = Run(spark, awkward.data_dir)
    with stored_results(spark) as steps:
        tables.parse_articles(run, tables.STAGING_FIELDS | tables.STAR_FIELDS)
    assert "authors array" not in shuffled_columns(steps)
    assert sum("authors" in step.columns for step in steps) == 1
    for builder in (tables.collaboration_flags, tables.article_attributes):
        assert_same_rows(builder(run), awkward.table(builder.__name__))


def test_row_with_multiple_foreign_key_violations_counts_as_one_orphan(spark):
    rows = [
        (1, "a", "x", "p"),
        (2, "b", "y", "p"),
        (3, "a", "y", "p"),
        (4, None, "x", "p"),
    ]
    columns = ("article_sid", "author_sid", "place")
    df = spark.createDataFrame(rows, ["id", *columns])
    targets = {"known": spark.createDataFrame([("a", "x", "p")] * 2, columns)}
    references = {column: ("known", column) for column in columns}
    result = audit_table(
        df, Expectations(["id"], ["article_sid"], references=references), targets
    )
    assert (result.row_count, result.orphan_rows) == (4, 2)
    failure_counts = {
        failure.column: failure.failed_rows for failure in result.failures
    }
    assert failure_counts == {"article_sid": 1, "author_sid": 2}
