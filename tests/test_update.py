"""Tests for harvesting stored registry responses and incrementally updating the warehouse."""

import json

import pytest

from bylines.plans.update import incremental_refresh, update_warehouse
from bylines.queries.loading import harvest_researcher_registry
from tests.support.comparison import to_sorted_tuples
from tests.support.interruption import Stopped, crash_after_writes
from tests.support.records import (
    NON_MEMBER_AFFILIATION,
    NORTH,
    api_record,
    article,
    author,
    registry_id,
)


def search_response(*orcid_ids: str | None, found: int | None = 1) -> str:
    hits = [{"orcid-identifier": {"path": orcid_id}} for orcid_id in orcid_ids]
    return json.dumps({"num-found": found, "result": hits})


def test_harvest_selects_max_parseable_response_per_pending_key(
    spark, raw_tables, warehouse
):
    dois = ["Hit", "hit", "zero", "error", "cut", "silent", "done"]
    data_dir = raw_tables(
        article_records=[article(doi, author("Ada One", NORTH)) for doi in dois],
        doi_lookups=[("done", '["older", "known"]')],
        researcher_api_records=[("known", "{}")],
        # The truncated responses are synthetic.
        registry_searches=[
            *[
                ("HIT", search_response("a")),
                ("hIt", search_response("b", None, "c", "b")),
            ],
            *[
                ("hit", '{"x'),
                ("zero", search_response("d", found=0)),
                ("error", '{"error": 1}'),
            ],
            *[("cut", "{"), ("cut", None), ("done", search_response("e"))],
        ],
        registry_researchers=[
            *[("b", '{"v": 1}'), ("b", '{"v": 2}'), ("b", '{"v": 3'), ("C", "{}")],
            *[("older", '{"error": 1}'), ("known", '{"v": 9}'), ("a", "{}")],
        ],
    )
    report_df = harvest_researcher_registry(spark, data_dir, warehouse.root)
    assert to_sorted_tuples(report_df) == [
        ("doi_lookups", 6, 4),
        ("researcher_api_records", 3, 2),
    ]
    ids_json = '["b","c","b"]'
    expected_lookups = [
        ("Hit", ids_json),
        ("error", "[]"),
        ("hit", ids_json),
        ("zero", "[]"),
    ]
    assert to_sorted_tuples(warehouse.table("doi_lookups").read()) == expected_lookups
    expected_records = [("b", '{"v": 2}'), ("older", '{"error": 1}')]
    assert (
        to_sorted_tuples(warehouse.table("researcher_api_records").read())
        == expected_records
    )

    rerun_df = harvest_researcher_registry(spark, data_dir, warehouse.root)
    assert to_sorted_tuples(rerun_df) == [
        ("doi_lookups", 2, 4),
        ("researcher_api_records", 1, 2),
    ]


def test_update_adds_new_rows_and_preserves_stored_vectors(
    spark, raw_tables, warehouse
):
    ada = author("Ada One", NORTH)
    late = {"indexed": "2023-12-01", "loaded": "2024-01-01"}
    tables = {
        "article_records": [
            article("10.1234/stays", ada),
            article("10.1234/leaves", author("Bo Two", NORTH)),
            article("10.1234/leaves", author("Bo Two", NON_MEMBER_AFFILIATION), **late),
            *(
                article(f"10.1234/new{n}", author("Cy Three", NORTH), **late)
                for n in range(2)
            ),
        ],
        "registry_searches": [("10.1234/stays", search_response(registry_id(1)))],
        "registry_researchers": [
            api_record(registry_id(1), "Ada One", [("10.1234/stays", None)])
        ],
    }
    report_df = incremental_refresh(spark, raw_tables(**tables), warehouse.root)
    # The harvested record gives Ada a new ID, so Ada's rows count as both removed and added.
    assert to_sorted_tuples(report_df) == [
        ("author_components", 0, 0, 0, 0),
        ("classify_article_language", 2, 4, 2, 0),
        ("dim_article", 2, 3, 2, 1),
        ("dim_author", 2, 2, 2, 2),
        ("fact_article", 2, 3, 2, 1),
        ("fact_author_collaborativeness", 0, 0, 0, 0),
        ("fact_collaboration", 2, 3, 3, 2),
        ("fact_collaboration_novelty", 0, 0, 0, 0),
        ("fill_article_vectors", 2, 4, 2, 0),
        ("match_by_shared_work", 0, 1, 1, 0),
        ("resolved_collaborations", 2, 3, 3, 2),
    ]

    tables["article_records"].append(article("10.1234/latest", ada, **late))
    data_dir = raw_tables(**tables)
    with pytest.raises(Stopped), crash_after_writes("resolved_collaborations"):
        update_warehouse(spark, data_dir, warehouse.root)
    assert warehouse.table("dim_article").read().count() == 3
    row_counts = to_sorted_tuples(
        update_warehouse(spark, data_dir, warehouse.root), "table_name", "rows_after"
    )
    assert {("dim_article", 4), ("fill_article_vectors", 5)} <= set(row_counts)
    rerun_df = incremental_refresh(spark, data_dir, warehouse.root)
    assert to_sorted_tuples(rerun_df) == [
        (name, count, count, 0, 0) for name, count in row_counts
    ]
