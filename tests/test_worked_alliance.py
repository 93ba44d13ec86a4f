"""Check fact tables and reports for a four-article alliance against hand-computed values.

Ada (North) and Bo (South) co-author "old" in 1999 and "pair" in 2010. In 2020 Bo is first author of
"trio", with Cy, from a non-member institution, and Ada, who also lists Cy's affiliation. Ada is the
sole author of "solo" in 2021. Ada's registry record lists "pair" and three earlier external works.
"""

import pytest

from bylines.queries import metrics, quality, reports, star
from tests.support.background import running
from tests.support.comparison import to_sorted_tuples
from tests.support.records import (
    NON_MEMBER_AFFILIATION,
    NORTH,
    SOUTH,
    api_record,
    article,
    author,
    md5,
    registry_id,
    vector,
    write_tables,
)

NAMES = ("Adelheid Oneworth", "Bartholomew Twain", "Cyprian Thring")
ADA = md5(registry_id(1))
BO = md5(NAMES[1])
CY = md5(NAMES[2])
DOIS = [f"10.1234/{name}" for name in ("old", "pair", "trio", "solo")]
OLD, PAIR, TRIO, SOLO = map(md5, DOIS)

# This is Ada and Bo's third collaboration, and it accounts for two of the three institution pairs.
# Cy has the highest ID, and so is the only author who counts as new.
TRIO_NOVELTY = (1 / 3 + 1 + 1) * (1 + 1 / 3 + 1 / 3 + 1) / 2
PAIR_NOVELTY = 1 / 2 * (1 + 1 / 2) / 2


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    assert ADA < BO < CY
    old, pair, trio, solo = DOIS
    ada = author(NAMES[0], NORTH, own_id=registry_id(1))
    bo = author(NAMES[1], SOUTH)
    dual_affiliated = author(
        NAMES[0], NORTH, NON_MEMBER_AFFILIATION, own_id=registry_id(1)
    )
    cy = author(NAMES[2], NON_MEMBER_AFFILIATION)
    trio_refs = [{"DOI": pair}]
    works = [
        (pair, "2010"),
        *((f"10.1234/outside{year}", f"200{year}") for year in (1, 2, 3)),
    ]
    areas = {"A1": vector(1), "A2": vector(0, 1), "B1": vector(0, 0, 1)}
    data_dir = write_tables(
        tmp_path_factory.mktemp("alliance"),
        article_records=[
            article(old, ada, bo, published="1999", cited=2),
            article(pair, ada, bo, published="2010", cited=6),
            article(
                trio,
                bo,
                dual_affiliated,
                cy,
                published="2020",
                cited=12,
                reference=trio_refs,
            ),
            article(solo, ada, published="2021", cited=None),
        ],
        researcher_api_records=[api_record(registry_id(1), NAMES[0], works)],
        doi_lookups=[(pair, f'["{registry_id(1)}", "{registry_id(2)}"]')],
        open_access_records=[(trio.upper(), "{}")],
        article_vectors=[
            (doi, areas[code]) for doi, code in zip(DOIS, ("A1", "A1", "B1", "A2"))
        ],
        exemplar_vectors=[(code, None, embedding) for code, embedding in areas.items()]
        * 3,
    )
    queries = (
        *(star.fact_article, star.fact_collaboration, quality.pending_work),
        *(metrics.citation_attribution, metrics.normalized_citations),
        *(reports.member_partnerships, reports.research_area_totals),
    )
    with running(
        spark, data_dir, {query.__name__: query for query in queries}
    ) as futures:
        yield lambda name: futures[name].result()


def test_fact_collaboration(result):
    affiliations = [(ADA, "NORTH"), (ADA, "OTHER"), (BO, "SOUTH"), (CY, "OTHER")]
    citations = {
        "article": [0, 0, 12, 0],
        "author": [12] * 4,
        "institution": [12, 12, 12, 0],
    }
    expected = {
        "author_sid": [ADA, ADA, BO, CY],
        "research_area_sid": [md5("B1")] * 4,
        "author_experience_sid": [md5("Mid-career author")] * 2
        + [md5("Early-career author")] * 2,
        "collaboration_type_sid": [md5("External collaboration")] * 4,
        "collaboration_duration_sid": [md5("New partnership")] * 4,
        **{f"{level}_citations": counts for level, counts in citations.items()},
        **{
            f"normalized_{level}_citations": counts
            for level, counts in citations.items()
        },
        "is_new_author_collaboration": [True] * 4,
        "is_new_institution_collaboration": [True, True, False, True],
        "is_relevant": [False] * 4,
        "is_first_author": [False, False, True, False],
        "is_seeking": [False] * 4,
        "pk_collaboration": [
            md5(TRIO + sid + institution) for sid, institution in affiliations
        ],
    }
    fact_df = result("fact_collaboration")
    trio_df = fact_df.filter(fact_df.article_sid == TRIO).orderBy(
        "author_sid", "institution_sid"
    )
    assert fact_df.count() == 9
    assert trio_df.select(*expected).toArrow().to_pydict() == expected


def test_citations_are_attributed_and_normalized_by_area_size(result):
    attributed = [
        *[(OLD, ADA, "NORTH", 2, 2, 2), (OLD, BO, "SOUTH", 0, 2, 2)],
        *[(PAIR, ADA, "NORTH", 6, 6, 6), (PAIR, BO, "SOUTH", 0, 6, 6)],
        *[(TRIO, ADA, "NORTH", 0, 12, 12), (TRIO, ADA, "OTHER", 0, 12, 12)],
        *[(TRIO, BO, "SOUTH", 12, 12, 12), (TRIO, CY, "OTHER", 0, 0, 12)],
        (SOLO, ADA, "NORTH", None, 0, 0),
    ]
    halved = [(*row[:3], *(count / 2 for count in row[3:])) for row in attributed[:4]]
    assert to_sorted_tuples(result("citation_attribution")) == sorted(attributed)
    assert to_sorted_tuples(result("normalized_citations")) == sorted(
        halved + attributed[4:]
    )


def test_member_partnerships(result):
    assert to_sorted_tuples(result("member_partnerships")) == [
        ("NORTH", "SOUTH", 1999, 1, 1, 2, 1),
        ("NORTH", "SOUTH", 2010, 1, 0, PAIR_NOVELTY, 2),
        ("NORTH", "SOUTH", 2020, 1, 0, pytest.approx(TRIO_NOVELTY), 3),
    ]


def test_research_area_totals(result):
    assert to_sorted_tuples(result("research_area_totals")) == [
        ("all", "all", 4, 3, 3 / 4, 20),
        ("area", "A1", 2, 2, 1, 8),
        ("area", "A2", 1, 1, 0, 0),
        ("area", "B1", 1, 3, 1, 12),
        ("branch", "N", 4, 3, 3 / 4, 20),
        ("subbranch", "A", 3, 2, 2 / 3, 8),
        ("subbranch", "B", 1, 3, 1, 12),
    ]


def test_pending_work(result):
    assert to_sorted_tuples(result("pending_work")) == [
        ("article_vectors", 4, 0),
        ("doi_lookups", 4, 3),
        ("open_access_records", 4, 3),
        ("researcher_api_records", 2, 1),
    ]
