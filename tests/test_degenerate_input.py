"""Test that every query runs on tables that are empty or contain a single article."""

import pytest

from bylines.cli import QUERIES
from bylines.plans import refresh
from bylines.plans.validation import validate_raw_sources
from tests.support.background import running, get_selected_param_values
from tests.support.records import NORTH, article, author, vector, write_tables

# The full refresh builds all fact and resolved tables, so they need not run separately.
FUNCTIONS = {
    **{
        name: f
        for name, f in QUERIES.items()
        if not name.startswith(("fact_", "resolve", "dim_"))
    },
    "validate_raw_sources": validate_raw_sources,
    "full_refresh": refresh.full_refresh,
}
FIXED_ROW_COUNTS = {
    "check_not_null": 14,
    "check_relationships": 4,
    "collaboration_success_factors": 68,
    "harvest_researcher_registry": 2,
    "pending_work": 4,
    "publication_calendar": 3_448,
    "switched_refresh": 8,
    "full_refresh": 17,
}
TABLES = {
    "empty": {"institutions": [], "research_areas": []},
    "single": {
        "article_records": [
            article("10.1/a", author("Ada One", NORTH), author("Bo Two", NORTH))
        ],
        "article_vectors": [("10.1/a", vector(1))],
    },
}


@pytest.fixture(scope="module", params=TABLES)
def size(request):
    return request.param


@pytest.fixture(scope="module")
def results(request, spark, size, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp(size), **TABLES[size])
    queries = {
        name: FUNCTIONS[name]
        for name in sorted(get_selected_param_values(request, "name"))
    }
    with running(spark, data_dir, queries) as futures:
        yield futures


@pytest.mark.parametrize("name", sorted(FUNCTIONS))
def test_query_runs(name, size, results):
    count = results[name].result().count()
    if name in FIXED_ROW_COUNTS:
        assert count == FIXED_ROW_COUNTS[name]
    else:
        assert count <= (0 if size == "empty" else 2)
