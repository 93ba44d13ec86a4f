"""Test cross-member partner search against a brute-force comparison of author profiles."""

import datetime
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from bylines.content.counterparts import find_cross_member_partners
from bylines.operators.vector_index import IndexConfig
from bylines.queries import content
from tests.support.brute_force import normalize_rows
from tests.support.comparison import to_sorted_tuples
from tests.support.plans import count_shuffled_rows, stored_results
from tests.support.records import (
    EAST,
    NON_MEMBER_AFFILIATION,
    NORTH,
    SOUTH,
    article,
    author,
    md5,
    vector,
)


def verify_and_measure_gaps(
    result_df, collaborations: list[dict], vectors: dict[str, list]
) -> np.ndarray:
    """Verify result keys and similarities, and return each row's gap to the best similarity."""
    articles, affiliations = defaultdict(set), {}
    for row in sorted(collaborations, key=lambda r: r["institution_sid"], reverse=True):
        sid, day = row["author_sid"], row["publication_date"]
        articles[sid].add(row["article_sid"])
        if (
            row["institution_sid"] not in ("n/a", "OTHER")
            and day >= affiliations.get(sid, (day,))[0]
        ):
            affiliations[sid] = day, row["institution_sid"]
    author_sids = [
        sid for sid in affiliations if sid != "n/a" and articles[sid] & vectors.keys()
    ]
    unit_vectors = dict(zip(vectors, normalize_rows(list(vectors.values()))))
    profiles = normalize_rows(
        [sum(unit_vectors.get(a, 0) for a in articles[sid]) for sid in author_sids]
    )

    candidates = defaultdict(dict)
    for sid, cosines in zip(author_sids, profiles @ profiles.T):
        for other, cosine in zip(author_sids, cosines):
            if affiliations[other][1] != affiliations[sid][1] and articles[
                sid
            ].isdisjoint(articles[other]):
                candidates[sid, affiliations[other][1], affiliations[sid][1]][
                    other
                ] = cosine
    rows = to_sorted_tuples(result_df)
    assert [row[:3] for row in rows] == sorted(candidates)
    assert [r[4] for r in rows] == pytest.approx(
        [candidates[r[:3]][r[3]] for r in rows], abs=1e-8
    )
    return np.array([max(candidates[row[:3]].values()) - row[4] for row in rows])


def test_index_recall_with_member_specific_topics(spark):
    rng = np.random.default_rng(0)
    day = datetime.date(2020, 1, 1)
    topics = rng.normal(size=(30, 32))
    embeddings = [
        topics[n % 3 * 8 + rng.integers(14)] + rng.normal(size=32) / 2
        for n in range(1_200)
    ]
    authorships = [(md5(str(n)), f"a{n}", f"M{n % 3}", day) for n in range(1_200)]
    authorships += [("large", f"a{n}", f"M{n % 3}", day) for n in range(1_000)]
    columns = ["article_sid", "author_sid", "institution_sid", "publication_date"]
    collaborations = pa.table(list(zip(*authorships)), names=columns)
    vectors = pa.table(
        {"article_doi": list(map(str, range(1_200))), "vector": embeddings}
    )

    inputs = map(spark.createDataFrame, (collaborations, vectors))
    result_df = find_cross_member_partners(
        *inputs, IndexConfig(vectors_per_cell=20, samples_per_centre=10)
    )
    vectors_by_sid = {md5(str(i)): embedding for i, embedding in enumerate(embeddings)}
    assert (
        np.mean(
            verify_and_measure_gaps(
                result_df, collaborations.to_pylist(), vectors_by_sid
            )
            <= 0.02
        )
        >= 0.9
    )


def test_search_shuffles_few_rows_with_many_cells_and_coauthors(spark):
    """Authors on a team share a profile, so their nearest neighbours are all co-authors."""
    embeddings = np.random.default_rng(1).normal(size=(12, 32))
    day = datetime.date(2020, 1, 1)
    authorships = [(md5(str(n // 50)), f"a{n}", f"M{n % 2}", day) for n in range(600)]
    columns = ["article_sid", "author_sid", "institution_sid", "publication_date"]
    collaborations = pa.table(list(zip(*authorships)), names=columns)
    vectors = pa.table(
        {"article_doi": list(map(str, range(12))), "vector": list(embeddings)}
    )

    inputs = map(spark.createDataFrame, (collaborations, vectors))
    with stored_results(spark) as intermediate_dfs:
        result_df = find_cross_member_partners(
            *inputs, IndexConfig(vectors_per_cell=20)
        ).checkpoint()
    vectors_by_sid = {md5(str(i)): embedding for i, embedding in enumerate(embeddings)}
    assert (
        np.mean(
            verify_and_measure_gaps(
                result_df, collaborations.to_pylist(), vectors_by_sid
            )
            <= 0.02
        )
        >= 0.9
    )
    assert max(df.count() for df in intermediate_dfs) <= 600
    assert count_shuffled_rows(intermediate_dfs) < 30 * 600


def test_uses_latest_member_affiliation_and_excludes_coauthors_and_zero_profiles(
    spark, raw_tables
):
    ada = "Ada One"
    bo = "Bo Two"
    cy = "Cy Three"
    di = "Di Four"
    ed = "Ed Five"
    records = [
        article("early", author(ada, EAST), published="2001"),
        article(
            "moved", author(ada, SOUTH, NORTH), author(bo, SOUTH), published="2002"
        ),
        article(
            "abroad",
            author(ada, NON_MEMBER_AFFILIATION),
            author("", EAST),
            published="2003",
        ),
        *[
            article("b", author(bo, SOUTH)),
            article("c", author(cy, SOUTH), author("", NORTH)),
        ],
        article("up", author(di, EAST)),
        article("down", author(di, EAST), author(ed, NON_MEMBER_AFFILIATION)),
    ]
    directions = {
        "early": [9],
        "abroad": [0, 1],
        "b": [1, 1],
        "c": [1],
        "up": [2],
        "down": [-7],
    }
    vectors = [(doi, vector(*components)) for doi, components in directions.items()]
    data_dir = raw_tables(article_records=records, article_vectors=vectors)
    assert set(to_sorted_tuples(content.cross_member_partners(spark, data_dir))) == {
        (md5(ada), "SOUTH", "NORTH", md5(cy), 0.707106781),
        (md5(cy), "NORTH", "SOUTH", md5(ada), 0.707106781),
    }
