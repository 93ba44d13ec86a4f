"""End-to-end refresh tests: task order, data quality checks, task switches and resuming."""

import logging
from unittest import mock

import pytest

from bylines.plans import refresh, tables
from bylines.plans.stored_run import FailedTestsError
from bylines.queries import sql
from bylines.sources.inline import inline_table
from bylines.sources.raw import SCHEMAS
from bylines.sources.store import MissingTableError
from bylines.star import dimensions
from tests.support.comparison import assert_same_rows, to_sorted_tuples
from tests.support.records import (
    NORTH,
    api_record,
    article,
    author,
    registry_id,
    write_tables,
)

ALL_TASKS_DISABLED = {task.__name__: "FALSE" for task in refresh.SWITCHABLE_TASKS}


def expected_row_count(baseline, name: str) -> int:
    if name == "fill_article_vectors":
        articles = baseline.rows("dim_article_without_language")
        return sum(not row["has_embedding"] for row in articles)
    baseline_tables = {
        "classify_article_language": "member_articles",
        "dim_article": "member_articles",
        "fact_collaboration": "resolved_collaborations",
    }
    fixed_counts = {"dim_date": 23_741, "dim_bands": 9}
    return (
        fixed_counts.get(name)
        or baseline.table(baseline_tables.get(name, name)).num_rows
    )


def patch_duplicate_institutions():
    build = dimensions.dim_institution
    return mock.patch.object(
        dimensions, "dim_institution", lambda df: build(df.union(df))
    )


def test_refresh_reruns_on_changed_input_and_stops_at_failed_check(
    spark, tmp_path, warehouse
):
    rows = [article(f"10.1/{n}", author("Ada One", NORTH)) for n in range(2)]
    refresh.full_refresh(
        spark, write_tables(tmp_path, article_records=rows[:1]), warehouse.root
    )
    with pytest.raises(
        FailedTestsError, match="dim_institution"
    ), patch_duplicate_institutions():
        refresh.full_refresh(
            spark, write_tables(tmp_path, article_records=rows), warehouse.root
        )
    assert warehouse.table("dim_article").read().count() == 2
    assert warehouse.table("classify_article_language").read().count() == 2
    assert warehouse.table("dim_institution").read().count() == 5
    assert warehouse.table("fact_collaboration").read().count() == 1


def test_next_refresh_uses_harvested_api_responses(spark, raw_tables, warehouse):
    data_dir = raw_tables(
        article_records=[article("10.1234/a", author("Ada One", NORTH))]
    )
    report = dict(refresh.full_refresh(spark, data_dir, warehouse.root).collect())
    assert (report["pending_doi_lookups"], report["match_by_shared_work"]) == (1, 0)

    responses = {
        "doi_lookups": ("10.1234/a", f'["{registry_id(1)}"]'),
        "researcher_api_records": api_record(
            registry_id(1), "Ada One", [("10.1234/a", "2020")]
        ),
    }
    for table, response in responses.items():
        warehouse.table(table).append(inline_table(spark, [response], SCHEMAS[table]))
    report = dict(refresh.full_refresh(spark, data_dir, warehouse.root).collect())
    assert (report["pending_doi_lookups"], report["match_by_shared_work"]) == (0, 1)
    assert to_sorted_tuples(warehouse.table("dim_author").read(), "orcid_id") == [
        (registry_id(1),)
    ]


def test_star_schema_can_reuse_stored_tables(spark, raw_tables, warehouse):
    data_dir = raw_tables(article_records=[article("10.1/a", author("Ada One", NORTH))])
    languages_df = inline_table(
        spark, [("10.1/a", "fr")], "article_doi string, language string"
    )
    warehouse.table("classify_article_language").append(languages_df)
    refresh.build_star_schema(spark, data_dir, warehouse.root, reuse_stored=True)
    assert to_sorted_tuples(warehouse.table("dim_article").read(), "language") == [
        ("fr",)
    ]


def test_staging_layer_is_fully_overwritten(spark, tiny, awkward, warehouse):
    refresh.build_staging_layer(spark, tiny.data_dir, warehouse.root)
    report = to_sorted_tuples(
        refresh.build_staging_layer(spark, awkward.data_dir, warehouse.root)
    )
    assert len(report) == 13
    for name, row_count in report:
        assert row_count == awkward.table(name).num_rows
        assert_same_rows(warehouse.table(name).read(), awkward.table(name))


def test_failed_table_is_reported_and_dependents_are_skipped(spark, tiny, warehouse):
    with patch_duplicate_institutions():
        rows = refresh.build_star_schema(spark, tiny.data_dir, warehouse.root).collect()
    report = {name: metrics for name, *metrics in rows}
    assert report["dim_institution"] == [22, 20, 0]
    assert (
        report["fact_collaboration"]
        == report["fact_collaboration_novelty"]
        == [None] * 3
    )
    unpublished = {name for name in report if not warehouse.table(name).exists()}
    assert unpublished == {
        "dim_institution",
        "fact_collaboration",
        "fact_collaboration_novelty",
    }


def test_missing_url_is_reported_as_non_blocking_failure(spark, raw_tables, warehouse):
    data_dir = raw_tables(article_records=[article("10.1/a", author("Ada One", NORTH))])
    results_df = refresh.check_star_schema(spark, data_dir, warehouse.root)
    failed_df = results_df.filter("failed_rows > 0")
    assert to_sorted_tuples(failed_df) == [("dim_article", "not_null", "url", 1, False)]
    check_types = {"not_null", "key", "unique", "accepted_values", "relationship"}
    assert {row.test for row in results_df.collect()} == check_types
    assert all(
        warehouse.table(builder.__name__).exists() for builder in tables.STAR_TABLES
    )


def test_incomplete_control_list_and_missing_input_raise_errors(spark, tiny, warehouse):
    with pytest.raises(refresh.ControlListError, match="select_member_articles"):
        refresh.run_switched_tasks(
            spark, tiny.data_dir, warehouse.root, {"other": "TRUE"}
        )
    switches = ALL_TASKS_DISABLED | {"author_components": "TRUE"}
    with pytest.raises(MissingTableError, match="match_by_neighborhood"):
        refresh.run_switched_tasks(spark, tiny.data_dir, warehouse.root, switches)
