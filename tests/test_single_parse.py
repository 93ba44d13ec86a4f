"""Tests that queries on resolved authors parse the researcher records only once."""

import pytest

from bylines.queries import curation, star
from tests.support.plans import plan, stored_results

pytestmark = pytest.mark.usefixtures("plans_for_large_tables")


def count_registry_parses(spark, query, data_dir: str) -> int:
    with stored_results(spark) as steps:
        steps.append(query(spark, data_dir))
    scans = (
        s for s in steps if any("researcher_api_records" in f for f in s.inputFiles())
    )
    return sum("record_json:string" in plan(step) for step in scans)


def test_collaborativeness_parses_registry_once(spark, tiny):
    assert (
        count_registry_parses(spark, star.fact_author_collaborativeness, tiny.data_dir)
        == 1
    )


def test_resolution_effect_parses_registry_once(spark, tiny):
    assert count_registry_parses(spark, curation.resolution_effect, tiny.data_dir) == 1
