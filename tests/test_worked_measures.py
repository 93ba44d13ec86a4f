"""Check keyword trends, correlations and topic metrics against hand-computed values."""

import math

import pytest

from bylines.content.trends import compute_keyword_trends
from bylines.learning.factors import compute_correlations
from bylines.queries import content
from bylines.sources.inline import inline_table
from tests.support.comparison import to_sorted_tuples
from tests.support.records import NORTH, article, author, md5, vector


def test_keyword_trends_compare_shares_across_two_time_windows(spark):
    earlier = [(2014, "old even"), (2016, "old"), (2016, "old")]
    recent = [(2017, "new even"), (2019, "new even old"), *[(2018, "new")] * 4]
    outside_windows = [(2013, "new"), (2020, "old new even own"), (2020, "")]
    rows = [(str(i), *row) for i, row in enumerate(outside_windows + earlier + recent)]
    texts_df = inline_table(
        spark, rows, "article_doi string, year int, embedding_input string"
    )
    trends = {
        sid: values
        for sid, *values in to_sorted_tuples(compute_keyword_trends(texts_df))
    }
    # "old" goes from 1 to 1/6, "new" from 0 to 1, "even" stays at 1/3, and "own" has no trend.
    assert trends[md5("1")] == [3, pytest.approx((-5 / 7 + 1 + 0) / 3), ["new"]]
    assert trends[md5("0")] == trends[md5("2")] == trends[md5("4")] == [0, None, []]


def test_pearson_spearman_and_within_year_correlations(spark):
    rows = [
        ("a", "2001-01-01", 0.1, False, 7, 1),
        ("b", "2001-12-31", 0.1 + 1e-13, True, 7, 0),
    ]
    rows += [
        ("c", "2002-01-01", 0.7, False, 7, 13),
        ("d", "2002-01-01", 0.7, True, 7, 10),
    ]
    schema = "article_sid string, publication_date date, age double, flag boolean, same int, y long"
    corr_df = compute_correlations(
        inline_table(spark, rows, schema), ["age", "flag", "same"], ["y"]
    )
    # After mean-centering, y is -5, -6, 7, 4 and its ranks are -0.5, -1.5, 1.5, 0.5. Centered
    # within each year, y is 0.5, -0.5, 1.5, -1.5.
    y_norm, sqrt5 = math.sqrt(126), math.sqrt(5)
    assert to_sorted_tuples(corr_df) == [
        pytest.approx(("age", "y", 4, 11 / y_norm, 2 / sqrt5, None)),
        pytest.approx(("flag", "y", 4, -2 / y_norm, -1 / sqrt5, -2 / sqrt5)),
        ("same", "y", 4, None, None, None),
    ]


def test_topic_metrics_handle_same_day_articles_and_zero_centroids(spark, raw_tables):
    ada, bo, cy = (author(name, NORTH) for name in ("Ada One", "Bo Two", "Cy Three"))
    works = {
        "a": ([ada], "2001", [5]),
        "b": ([bo], "2001", [3, 4]),
        "up": ([cy], "2001", [0, 2]),
        "down": ([cy], "2002", [0, -9]),
        "joint": ([ada, bo, cy], "2005", [0, 1]),
        "same day": ([ada], "2005", [0, 0, 1]),
        "later": ([ada], "2006", [4, 3]),
        "last": ([cy], "2007", [1]),
    }
    data_dir = raw_tables(
        article_records=[
            article(doi, *team, published=y) for doi, (team, y, _) in works.items()
        ],
        article_vectors=[
            (doi, vector(*components)) for doi, (_, _, components) in works.items()
        ],
    )
    # Cy's earlier vectors sum to zero once normalized, and Bo has no later articles.
    [topic_fit] = to_sorted_tuples(content.team_topic_fit(spark, data_dir))
    assert topic_fit == pytest.approx((md5("joint"), 2, 0.6, 0.6))
    influence_rows = to_sorted_tuples(
        content.research_direction_influence(spark, data_dir)
    )
    assert {sid: values for sid, *values in influence_rows} == {
        md5("joint"): pytest.approx([1, 0, 0.6, 0.6]),
        md5("same day"): pytest.approx([1, 0, 0, 0]),
        md5("down"): pytest.approx([1, -1, -math.sqrt(0.5), 1 - math.sqrt(0.5)]),
    }
