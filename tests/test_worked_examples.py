"""Small test cases with hand-computed results, independent of any reference implementation."""

import datetime

from pyspark.sql import functions as F

from bylines.identity import neighborhood
from bylines.metrics.experience import topic_seeking
from bylines.plans.validation import validate_raw_sources
from bylines.queries import curation, identity, metrics, reports, staging, star
from bylines.sources.inline import inline_table
from bylines.star import bands, dimensions
from tests.support.comparison import to_sorted_tuples
from tests.support.records import (
    NON_MEMBER_AFFILIATION,
    NORTH,
    SOUTH,
    api_record,
    article,
    author,
    broken_article,
    day,
    md5,
    registry_id,
)
from tests.support.settings import changed_settings


def test_duplicate_json_keys_are_parsed_with_default_session_config(spark, raw_tables):
    def make_record(doi: str, suffix: str) -> tuple:
        """Build a synthetic record with its closing brace replaced by `suffix`."""
        record_json = article(doi, author("Ada One", NORTH), publisher="Press")[1]
        return broken_article(doi, record_json[:-1] + suffix)

    data_dir = raw_tables(
        article_records=[
            make_record(
                "dates",
                ', "published": {"date-parts": [[1990]], "date-parts": [[2001]]}}',
            ),
            make_record("keys", ', "x": 1, "x": 2, "title": "not a list"}'),
            make_record("tail", '}],"is_whole":true} junk'),
        ]
    )

    def run(query, *columns: str) -> list[tuple]:
        with changed_settings(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
            return to_sorted_tuples(query(spark, data_dir), *columns)

    dates = [day("2001-01-01"), day("2020-01-01")]
    assert run(staging.article_dates, "published_date", "publication_date") == [
        *zip(dates, dates)
    ]
    assert run(staging.collaboration_flags, "publication_date") == [*zip(dates)]
    attributes = run(
        staging.article_attributes, "publication_date", "publisher", "title"
    )
    assert attributes == [(date, "Press", None) for date in dates]
    assert run(validate_raw_sources, "status", "row_count") == [
        ("ok", 2),
        ("unreadable", 1),
    ]


def test_max_record_json_breaks_ties_regardless_of_membership(
    spark, raw_tables, request
):
    def make_ties(doi: str, *affiliations: str) -> list[tuple]:
        authors = (
            author(f"Ada Name{rank}", name) for rank, name in enumerate(affiliations)
        )
        return [article(doi, author_entry) for author_entry in authors] * 2

    stale = article("won", author("Ada Name9", NORTH), indexed="2021-01-01")
    records = [
        *make_ties("won", NORTH, NON_MEMBER_AFFILIATION, SOUTH),
        *make_ties("lost", NORTH, NON_MEMBER_AFFILIATION),
        stale,
    ]
    data_dir = raw_tables(article_records=records)
    small_plan_df = staging.collaboration_flags(spark, data_dir)
    request.getfixturevalue("plans_for_large_tables")
    for flags_df in (small_plan_df, staging.collaboration_flags(spark, data_dir)):
        assert to_sorted_tuples(flags_df, "article_sid", "institution_sid") == [
            (md5("won"), "SOUTH")
        ]


def test_only_current_record_determines_article_membership(spark, raw_tables):
    data_dir = raw_tables(
        article_records=[
            article(
                "10.1/A",
                author("Ada One", NORTH),
                indexed="2022-01-01",
                loaded="2024-01-01",
            ),
            article(
                "10.1/a",
                author("Ada One", NON_MEMBER_AFFILIATION),
                indexed="2023-01-01",
            ),
        ]
    )
    assert to_sorted_tuples(staging.select_member_articles(spark, data_dir)) == [
        ("10.1/A",)
    ]
    assert staging.collaboration_flags(spark, data_dir).count() == 0


def test_novelty_index_with_two_prior_coauthors_and_one_new_author(spark, raw_tables):
    first, second, new_author = sorted(["Ada One", "Bo Two", "Cy Three"], key=md5)
    coauthors = author(first, NORTH), author(second, SOUTH)
    data_dir = raw_tables(
        article_records=[
            article("earlier", *coauthors, published="2019"),
            article("same-day", *coauthors, published="2020"),
            article(
                "joint",
                *coauthors,
                author(new_author, NON_MEMBER_AFFILIATION),
                author("Di Nowhere"),
            ),
        ]
    )
    rows = {
        row.article_sid: row[1:]
        for row in metrics.novelty_index(spark, data_dir).collect()
    }
    # One repeat pair and two new pairs, at both the author and the institution level.
    assert rows[md5("joint")] == (2.5, 2.5, 1, 2, 2, 2, 2.5 * 3.5 / 2)
    assert rows[md5("earlier")] == (1, 1, 1, 1, 1, 1, 2)


def test_exactly_two_stddevs_below_mean_is_not_topic_seeking(spark):
    def make_team(name: str, prior_counts: list[int]) -> list[tuple]:
        rows = []
        for i, count in enumerate(prior_counts):
            sid = f"{name}{i}"
            rows += [
                (f"{sid}-{n}", sid, day("2010-01-01"), False) for n in range(count)
            ]
            rows.append((name, sid, day("2020-01-01"), False))
        return rows

    # The first team's prior article counts have mean 4 and standard deviation 2.
    rows = make_team("border", [0, 4, 4, 4, 4, 6, 6]) + make_team(
        "clear", [0, 5, 5, 5, 5, 5, 5]
    )
    authorships_df = spark.createDataFrame(
        rows,
        "article_sid string, author_sid string, publication_date date, is_sole boolean",
    )
    areas_df = authorships_df.selectExpr(
        "article_sid", "'one' AS research_area_sid"
    ).distinct()
    novices_df = topic_seeking(authorships_df, areas_df).filter(
        "author_sid IN ('border0', 'clear0')"
    )
    assert to_sorted_tuples(novices_df, "article_sid", "is_seeking") == [
        ("border", False),
        ("clear", True),
    ]


def test_misspelled_name_resolves_to_registry_id_and_employer_at_publication(
    spark, raw_tables
):
    member_author = author("Bo Two", NORTH)
    record = api_record(
        registry_id(1),
        "Adelheid Oneworth",
        works=[("10.1234/in", "2020"), ("10.1234/out", "2020")],
        jobs=[(SOUTH, "2015", "2019-03-10")],
    )
    data_dir = raw_tables(
        article_records=[
            article(
                "10.1234/in",
                member_author,
                author("Adelheid Onewroth"),
                published="2020-03-31",
            ),
            article(
                "10.1234/out",
                member_author,
                author("A. Oneworth"),
                published="2020-04-01",
            ),
        ],
        researcher_api_records=[record],
    )
    resolved_df = identity.resolved_collaborations(spark, data_dir).filter(
        "NOT is_first_author"
    )
    assert to_sorted_tuples(
        resolved_df, "publication_date", "author_sid", "institution_sid"
    ) == [
        (day("2020-03-31"), md5(registry_id(1)), "SOUTH"),
        (day("2020-04-01"), md5(registry_id(1)), "n/a"),
    ]
    months_df = identity.affiliation_months(spark, data_dir, as_of=day("2020-03-01"))
    assert to_sorted_tuples(months_df, "month_start") == [
        (day("2020-01-01"),),
        (day("2020-02-01"),),
    ]


def test_sole_author_resolved_to_two_ids_has_collaboration_duration(spark, raw_tables):
    works = [("10.1234/first", "2010"), ("10.1234/second", "2020")]
    data_dir = raw_tables(
        article_records=[
            article(doi, author("Ada One", NORTH), published=y) for doi, y in works
        ],
        researcher_api_records=[
            api_record(registry_id(n), "Ada One", works) for n in (1, 2)
        ],
    )
    columns = ("publication_date", "is_sole", "author_count", "collaboration_duration")
    assert to_sorted_tuples(
        star.fact_article(spark, data_dir), *columns, "novelty_index"
    ) == [
        (day("2010-01-01"), True, 2, 0, 0),
        (day("2020-01-01"), True, 2, 1, 0),
    ]


def test_author_resolves_to_best_supported_id_among_own_candidates_only(spark):
    components = [(sid, "a") for sid in "abcd"] + [(sid, "x") for sid in "xy"]
    matches = [
        ("b", "1"),
        ("b", "2"),
        ("c", "3"),
        ("x", "1"),
        ("x", "4"),
        ("outside", "2"),
    ]
    resolved_df = neighborhood.resolve_identities(
        inline_table(spark, components, "author_sid string, component_sid string"),
        inline_table(
            spark, [("a", "1"), ("d", None)], "author_sid string, orcid_id string"
        ),
        inline_table(spark, matches * 2, "old_author_sid string, orcid_id string"),
    )
    assert to_sorted_tuples(resolved_df) == [
        *[("a", md5("1"), "1", 2), ("b", md5("1"), "1", 2), ("c", md5("3"), "3", 1)],
        *[
            ("d", md5("a"), None, None),
            ("x", md5("4"), "4", 1),
            ("y", md5("x"), None, None),
        ],
    ]


def test_shared_work_precision_and_resolution_effect(spark, raw_tables):
    ada = author("Ada One", NORTH, own_id=registry_id(1))
    works = [("10.1234/a", "2020")]
    data_dir = raw_tables(
        article_records=[
            article("10.1234/a", ada, author("Bo Two"), author("Ada Ones", NORTH))
        ],
        researcher_api_records=[
            api_record(registry_id(1), "Ada One", works),
            api_record(registry_id(2), "ADA ONE", works),
            api_record(registry_id(3), "Bob Two", works, [(SOUTH, "2019", None)]),
        ],
    )
    # "Ada Ones" is unmatched because its nearest researchers match another author more closely.
    expected_precision = [(0, 2, 2, 1, 0.5), (1, 1, 0, 0, None)]
    assert (
        to_sorted_tuples(curation.shared_work_precision(spark, data_dir))
        == expected_precision
    )
    expected_effect = [
        ("NORTH", 1, 2, 1, 2),
        ("SOUTH", 0, 0, 1, 1),
        ("n/a", 1, 1, 0, 0),
    ]
    assert (
        to_sorted_tuples(curation.resolution_effect(spark, data_dir)) == expected_effect
    )


def test_weekly_counts_include_very_old_and_undated_articles(spark, raw_tables):
    ada = author("Ada One", NORTH)
    undated = article(
        "undated", ada, published="0", indexed="unknown", loaded="2024-01-01"
    )
    data_dir = raw_tables(
        article_records=[article("old", ada, published="1965-01-05"), undated]
    )
    weeks_df = reports.publication_calendar(spark, data_dir)
    assert to_sorted_tuples(
        weeks_df.filter("article_count > 0"), *weeks_df.columns[:3]
    ) == [
        ("1965 W1", day("1965-01-03"), 1),
        ("n/a", None, 1),
    ]
    assert weeks_df.filter("year(first_day) = 1967").count() == 53


def test_nested_and_overlapping_employments_do_not_duplicate_months(spark, raw_tables):
    jobs = [
        (NORTH, "2000", "2001-06"),
        (NORTH, "2000-03", "2000-04"),
        (NORTH, "2002-06", "2002"),
    ]
    researcher = api_record(
        registry_id(1), "Ada One", [("10.1234/a", "2000-02-15")], jobs
    )
    months_df = identity.affiliation_months(
        spark, raw_tables(researcher_api_records=[researcher])
    )
    # The range runs from the first work in February 2000 to twelve months after January 2002.
    assert to_sorted_tuples(months_df, "month_start") == [
        (datetime.date(2000 + month // 12, month % 12 + 1, 1),)
        for month in range(1, 37)
    ]


def test_detects_misspelled_affiliation_overlooked_article_and_duplicate_ids(
    spark, raw_tables
):
    misspelled = "Dept. of Ice, North Pole Univrsity"
    works = [("10.1234/a", "2020")]
    data_dir = raw_tables(
        article_records=[
            article("10.1234/a", author("Ada One", misspelled, NON_MEMBER_AFFILIATION))
        ],
        researcher_api_records=[
            api_record(registry_id(1), "Ada One", works, [(NORTH, "2019", None)]),
            api_record(registry_id(2), "ADA ONE", works, [(SOUTH, "2021", None)]),
            api_record(registry_id(3), "Ada One", [("10.1234/b", "2020")]),
        ],
    )
    assert to_sorted_tuples(curation.near_miss_affiliations(spark, data_dir)) == [
        (misspelled, 1, "NORTH", 1)
    ]
    overlooked_df = curation.overlooked_member_articles(spark, data_dir)
    assert to_sorted_tuples(overlooked_df) == [
        ("10.1234/a", "NORTH", day("2020-01-01"), 1)
    ]
    duplicates_df = curation.duplicate_researcher_ids(spark, data_dir)
    assert to_sorted_tuples(duplicates_df) == [
        (registry_id(n), registry_id(1), 2) for n in (1, 2)
    ]


def test_dim_date_covers_every_day_and_starts_weeks_on_sunday(spark):
    def make_expected_row(date: datetime.date) -> tuple:
        year, week = date.year, int(date.strftime("%U"))
        months = (
            *map(date.strftime, ("%Y %B", "%Y %B", "%Y %m")),
            year * 12 + date.month - 1,
        )
        return (
            date,
            year,
            *months,
            f"{year} W{week}",
            f"{year} {week}",
            year * 52 + week - 1,
        )

    dates = [day("1970-01-01") + datetime.timedelta(offset) for offset in range(23_741)]
    assert dates[-1] == day("2034-12-31")
    assert to_sorted_tuples(dimensions.dim_date(spark)) == [
        make_expected_row(date) for date in dates
    ]


def test_experience_bands_change_at_three_and_ten_articles(spark):
    banded_df = spark.range(11).select(
        "id", bands.band_for_count("experience", F.col("id"))
    )
    joined_df = banded_df.join(
        bands.dim_bands(spark), F.expr("author_experience_sid = band_sid")
    )
    assert [index for _, index in to_sorted_tuples(joined_df, "id", "sort_index")] == [
        1
    ] * 3 + [2] * 7 + [3]
