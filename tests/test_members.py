"""Test that the compiled and join-based plans for matching member institutions agree."""

import random
from unittest import mock

import pytest

from bylines.operators import containment
from bylines.queries import curation, staging, streams
from bylines.sources.inline import inline_table
from bylines.staging import members
from bylines.staging.members import Members
from tests.support.background import running
from tests.support.brute_force import edit_distance
from tests.support.comparison import assert_same_rows, to_sorted_tuples

SCHEMA = "institution_sid string, institution_name string, pretty_name string"


@pytest.fixture(params=["compiled", "joined"])
def either_plan(request):
    if request.param == "joined":
        request.getfixturevalue("plans_for_many_members")


def match_members(institutions_df, texts) -> dict:
    texts_df = inline_table(institutions_df.sparkSession, zip(texts), "text string")
    return dict(Members(institutions_df).with_member(texts_df, "text").collect())


@pytest.mark.usefixtures("either_plan")
def test_matches_names_literally_and_breaks_ties_by_smallest_id(spark):
    names = [("B", "It's 100% (U)", "a\\b ${x}"), ("A", "Žan U.", "Zan U.")]
    names += [
        ("C", "Uni", "Uni"),
        ("D", "Uni Two", "Old Uni"),
        ("E", "😀\n大学", "Uni"),
    ]
    cases = {
        "at IT'S 100% (u)": "B",
        "a\\b ${x}": "B",
        "a\\b ${x}, ŽAN U.": "A",
        "Zan Ux": None,
    }
    cases |= {"Uni Two": "C", "Old Uni": "C", "😀😀\n大学!": "E", "": None, None: None}
    assert match_members(inline_table(spark, names, SCHEMA), cases) == cases


@pytest.mark.usefixtures("either_plan")
def test_empty_name_matches_any_text_and_empty_member_table_matches_nothing(spark):
    institutions_df = inline_table(spark, [("A", "x", "x"), ("B", "", "y")], SCHEMA)
    assert match_members(institutions_df, ["", "x", "z", None]) == {
        "": "B",
        "x": "A",
        "z": "B",
        None: None,
    }
    assert match_members(institutions_df.limit(0), ["x"]) == {"x": None}


def test_both_plans_agree_on_100_000_members_with_overlapping_names(spark, monkeypatch):
    institutions_df = spark.range(100_000).selectExpr(
        "format_string('M%05d', 99999 - id) AS institution_sid",
        "'Academy ' || id AS institution_name",
        "'College (' || id || ')' AS pretty_name",
    )
    # "Academy 99999" also matches academies 9, 99, 999 and 9999, which have larger IDs.
    cases = {
        "the ACADEMY 99999": "M00000",
        "college (0), college (7)": "M99992",
        "College 7": None,
    }
    numbers = random.Random(0).sample(range(200_000), 1_000)
    texts = [
        *cases,
        *(
            template.format(n)
            for n in numbers
            for template in ("Academy {}", "College ({})")
        ),
    ]
    with mock.patch.object(members, "_CompiledNames", side_effect=AssertionError):
        join_matches = match_members(institutions_df, texts)
    monkeypatch.setattr(members, "MAX_COMPILED_CHARACTERS", 10**7)
    assert (
        join_matches == match_members(institutions_df, texts)
        and cases.items() <= join_matches.items()
    )


def test_ngram_candidates_stay_selective_for_patterns_with_common_prefix(spark):
    patterns_df = spark.range(5_000).selectExpr(
        "'university of ' || md5(string(id)) AS pattern"
    )
    texts_df = patterns_df.selectExpr("'the state ' || pattern AS text")
    assert (
        containment.ngram_candidates(texts_df, patterns_df, edits=0, longest=8).count()
        == 5_000
    )


def test_edit_distance_join_matches_brute_force(spark):
    rng = random.Random(1)
    texts, patterns = (
        {"".join(rng.choices("ab😀", k=n % 17)) for n in range(170)} for _ in "tp"
    )
    texts |= {pattern[:3] + "x" + pattern[3:9] + pattern[10:] for pattern in patterns}
    pairs = (
        (text, name, edit_distance(text, name)) for text in texts for name in patterns
    )
    texts = inline_table(spark, zip(texts), "text string")
    result_df = containment.edit_distance_join(
        texts, inline_table(spark, zip(patterns), "pattern string"), 2
    )
    assert to_sorted_tuples(result_df) == sorted(pair for pair in pairs if pair[2] <= 2)


@pytest.mark.usefixtures("plans_for_many_members")
def test_queries_match_sql_baseline_with_join_based_plan(spark, awkward):
    queries = [staging.collaboration_flags, staging.flatten_article_authors]
    queries += [staging.researcher_employments, curation.near_miss_affiliations]
    queries += [streams.stream_lookup_requests]
    with running(
        spark, awkward.data_dir, {query.__name__: query for query in queries}
    ) as futures:
        for name, future in futures.items():
            assert_same_rows(future.result(), awkward.table(name))
