"""Tests for the physical plan properties that determine performance at scale."""

import contextlib
import io
import random
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bylines.identity import neighborhood
from bylines.metrics import experience, partnerships
from bylines.operators.joins import lookup
from bylines.plans import tables
from bylines.plans.run import Run
from bylines.queries import identity, loading, quality, staging, streams
from bylines.sources.scratch import materialize
from bylines.staging.authors import select_teams
from tests.support.comparison import SqlBaseline, assert_same_rows, to_sorted_tuples
from tests.support.plans import plan, count_shuffled_rows, stored_results
from tests.support.records import (
    NON_MEMBER_AFFILIATION,
    NORTH,
    api_record,
    article,
    author,
    registry_id,
)
from tests.support.settings import changed_settings


def shuffles_json(rows: DataFrame) -> bool:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        rows.explain("formatted")
    pattern = r"Exchange\nInput .*record_json.*\nArguments: hashpartitioning"
    return bool(re.search(pattern, output.getvalue()))


def test_small_table_is_shuffled_only_to_repartition_across_cores(spark, tiny):
    query_plan = plan(staging.collaboration_flags(spark, tiny.data_dir))
    assert (query_plan.count("Exchange "), query_plan.count("from_json(")) == (1, 2)
    assert "Python" not in query_plan


@pytest.mark.usefixtures("plans_for_large_tables")
def test_json_is_shuffled_only_for_tied_records(spark, awkward):
    with stored_results(spark) as steps:
        steps.append(staging.collaboration_flags(spark, awkward.data_dir))
    [tie_break_df] = filter(shuffles_json, steps)
    before_any_shuffle = plan(tie_break_df).rpartition("Exchange hashpartitioning")[2]
    assert re.search(r"BroadcastHashJoin \[article_doi.* LeftSemi", before_any_shuffle)
    assert "ReadSchema: struct<doi:string,record_json:string>" in plan(steps[0])
    after_shuffle, before_shuffle = plan(steps[-1]).split("Exchange hashpartitioning")
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)
    assert "from_json(" not in after_shuffle + before_shuffle
    assert not any("Python" in plan(step) for step in steps)
    assert_same_rows(steps[-1], awkward.table("collaboration_flags"))


@pytest.mark.usefixtures("plans_for_large_tables", "plans_for_many_keys")
def test_dois_without_member_version_are_filtered_before_shuffle(spark, raw_tables):
    affiliations = {
        n: NORTH if n < 50 else NON_MEMBER_AFFILIATION for n in range(5_000)
    }
    records = [
        article(f"10.1/{n}", author("Ada One", affil))
        for n, affil in affiliations.items()
    ]
    records.append(
        article(
            "10.1/0", author("Ada One", NON_MEMBER_AFFILIATION), indexed="2024-01-01"
        )
    )
    with stored_results(spark) as steps:
        df = materialize(
            staging.collaboration_flags(spark, raw_tables(article_records=records))
        )
    assert df.count() == 49 and 100 < count_shuffled_rows(steps) < 500


def test_claims_with_exact_name_matches_skip_fuzzy_matching(spark, raw_tables):
    names = [f"Ada Number{number}" for number in range(600)]
    works = [("10.1234/big", "2020")]
    data_dir = raw_tables(
        article_records=[
            article("10.1234/big", *(author(name, NORTH) for name in names))
        ],
        researcher_api_records=[
            api_record(registry_id(n), names[n], works) for n in range(500)
        ],
    )
    with stored_results(spark) as steps:
        assert identity.match_by_shared_work(spark, data_dir).count() == 500
    names_df, unmatched_df = (
        df for df in steps if df.columns[-2:] == ["name", "own_orcid_id"]
    )
    assert (names_df.count(), unmatched_df.count()) == (1_100, 0)


def test_batch_semi_joins_lookups_and_delivery_is_materialized_once_before_merge(
    spark, tiny
):
    with stored_results(spark) as steps:
        streams.stream_lookup_requests(spark, tiny.data_dir)
    [lookup_df] = (
        df for df in steps if any("doi_lookups" in file for file in df.inputFiles())
    )
    assert re.search(r"BroadcastHashJoin \[article_doi.* LeftSemi", plan(lookup_df))

    with stored_results(spark) as steps:
        delivery_count = loading.merge_article_deliveries(spark, tiny.data_dir).count()
    assert sum("record_json" in step.columns for step in steps) == 2 * delivery_count


def test_key_checks_do_not_read_json(spark, tiny):
    assert "record_json" not in plan(quality.check_unique(spark, tiny.data_dir))


def test_joining_aggregates_on_hot_key_uses_skew_join(spark):
    settings = {
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "40",
    }
    skewed_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "md5(string(id)) AS payload"
    )
    with changed_settings(spark, settings):
        joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        summary_df = joined_df.groupBy("key").agg(F.max("payload"), F.max("count"))
        assert len(summary_df.collect()) == 20_001
        assert "skew=true" in plan(summary_df)


def test_hot_pair_plan_returns_same_counts(spark, awkward):
    authorships_df = materialize(staging.collaboration_flags(spark, awkward.data_dir))
    regular_df, hot_df = (
        partnerships.pair_counts(
            materialize(partnerships.build_teams(authorships_df, threshold))
        )
        for threshold in (10_000, 8)
    )
    assert "Join" in plan(hot_df) and "Join" not in plan(regular_df)
    columns = ("article_sid", "low_sid", "high_sid", "earlier", "later")
    assert to_sorted_tuples(hot_df, *columns) == to_sorted_tuples(regular_df, *columns)


def test_hot_author_plan_returns_same_experience(spark, awkward):
    authorships_df, names_df, claims_df, areas_df = Run(
        spark, awkward.data_dir
    ).keep_all(
        tables.collaboration_flags,
        tables.author_names,
        tables.researcher_claims,
        tables.member_areas,
    )
    assert (
        experience.contributions(authorships_df, 8).select("is_hot").distinct().count()
        == 2
    )
    overall_df = experience.author_experience(
        authorships_df, names_df, claims_df, hot_rows=8
    )
    assert_same_rows(overall_df, awkward.table("author_experience"))
    by_area_df = experience.topic_seeking(authorships_df, areas_df, hot_rows=8)
    assert_same_rows(by_area_df, awkward.table("topic_experience_seeking"))


def test_large_team_plan_returns_same_candidates(spark, raw_tables):
    rng = random.Random(5)
    authors = [
        author("".join(rng.choices("abc", k=rng.randrange(12))), NORTH)
        for _ in range(90)
    ]
    teams = [rng.sample(authors, size) for size in (2, 2, 2, 3, 3, 3, 4, 4, 5, 12, 30)]
    records = [
        article(f"10.1/{number}", *team)
        for number, team in enumerate(teams + teams[-2:])
    ]
    baseline = SqlBaseline(raw_tables(article_records=records))

    run = Run(spark, baseline.data_dir)
    bylines_df = run.keep(tables.member_bylines)
    names_df = run.keep(tables.author_names)
    all_df, named_df = (
        select_teams(bylines_df, with_unnamed) for with_unnamed in (True, False)
    )
    directed_df = neighborhood.find_candidates(all_df, names_df, large_team=3)
    assert_same_rows(directed_df, baseline.table("match_by_neighborhood"))
    undirected_df = neighborhood.find_undirected_candidates(
        named_df, names_df, large_team=3
    )
    assert_same_rows(undirected_df, baseline.table("match_by_neighborhood_undirected"))
    assert directed_df.count() > 100


def test_layer_parses_articles_once_and_prunes_columns_per_table(spark, tiny):
    run = Run(spark, tiny.data_dir)
    tables.parse_articles(run, tables.STAGING_FIELDS | tables.STAR_FIELDS)
    for builder in (
        tables.article_attributes,
        tables.reference_text,
        tables.language_inputs,
    ):
        query_plan = plan(builder(run))
        assert (
            "from_json(" not in query_plan
            and "Exchange" not in query_plan
            and "authors#" not in query_plan
        )
