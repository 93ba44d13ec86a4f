"""Test the query plan that compares an author's experience with their team's."""

import datetime
import re

from bylines.metrics import experience
from tests.support.plans import plan


def test_authorship_deduplication_and_area_join_share_one_shuffle(spark):
    day = datetime.date(2020, 1, 1)
    authorships_df = spark.createDataFrame(
        [
            ("ada", "one", day, False),
            ("ada", "one", day, False),
            ("bo", "one", day, False),
        ],
        "author_sid string, article_sid string, publication_date date, is_sole boolean",
    )
    areas_df = spark.createDataFrame(
        [("one", "x")], "article_sid string, research_area_sid string"
    )
    result_df = experience.topic_seeking(authorships_df, areas_df)
    assert not re.search(
        r"Exchange hashpartitioning\(author_sid#\d+, article_sid", plan(result_df)
    )
    assert sorted(row.author_sid for row in result_df.collect()) == ["ada", "bo"]
