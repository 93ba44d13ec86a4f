"""A small synthetic corpus with a high rate of edge cases.

Low-cardinality names, dates and titles produce frequent ties, name collisions and citation cycles.
The data is skewed: one author appears on a third of the articles and one DOI accounts for a third
of the rows. Some JSON is deliberately malformed.
"""

import json
import math
import random
from pathlib import Path

from tests.support import records
from tests.support.records import (
    EAST,
    NON_MEMBER_AFFILIATION,
    NORTH,
    SOUTH,
    registry_id,
    vector,
)

_GIVEN_NAMES = ["Ana", "Anna", "A.", "Žan", "Zan", "Bo", "Maximiliane", "ana", ""]
_FAMILY_NAMES = ["Novak", "Nowak", "Novák", "Li", "Lindqvist-Berg", "Lindquist-Berg"]
_NAMES = [
    f"{given} {family}".strip() for given in _GIVEN_NAMES for family in _FAMILY_NAMES
]
_AFFILIATIONS = [
    NORTH,
    f"Dept. X, {SOUTH.upper()}",
    EAST,
    f"{NORTH} / {EAST}",
    NON_MEMBER_AFFILIATION,
    "",
    None,
]
_MISSPELLED_AFFILIATIONS = [
    "Dept. Y; Universite du Sud ",
    "Norht Pole University",
    "Eest College",
    "Pol Un",
]
_PUBLICATION_DATES = [
    "1999-12-31",
    "2000",
    "2015-6",
    "2015-06-01",
    "2020-02-29",
    "2021-02-29",
    "2022-12-31",
]
_INDEX_DATES = [
    "2021-01-01",
    "2022-11-30",
    "2023-03-01",
    "2023-03-31",
    "2025-01-01",
    "2023-13-01",
]
_TITLES = [
    ["Editorial"],
    ["Editorial"],
    ["editorial"],
    ["On rings"],
    ["Sur les anneaux"],
    [""],
    [],
]
_ABSTRACTS = [None, "", "Rings and fields of rings.", "Les anneaux et les corps"]
_MALFORMED_RECORDS = [
    None,
    "",
    "null",
    "[]",
    '{"DOI": "10.1/cut',
    '{"DOI": "x"} tail',
    "<html>busy</html>",
]
_INVALID_VECTORS = [
    None,
    [],
    [1.0],
    vector(),
    vector(math.nan, 1),
    vector(math.inf),
    [None] + [1.0] * 31,
]


def write_edge_case_tables(folder: Path, seed: int = 7, num_articles: int = 120) -> str:
    rng = random.Random(seed)
    dois = [f"10.1234/a{number}" for number in range(num_articles)]
    dois_by_name: dict[str, list[str]] = {}

    def randomize_case(doi: str) -> str:
        return doi.upper() if rng.random() < 0.2 else doi

    def make_author(doi: str) -> dict:
        name_index = rng.randrange(len(_NAMES))
        name = "" if rng.random() < 0.07 else _NAMES[name_index]
        dois_by_name.setdefault(name, []).append(doi)
        orcid_id = registry_id(name_index // 2) if rng.random() < 0.2 else None
        return records.author(
            name, *rng.choices(_AFFILIATIONS, k=rng.randrange(4)), own_id=orcid_id
        )

    def make_reference() -> dict:
        title = rng.choice(rng.choice(_TITLES) or [None])
        doi = rng.choice([randomize_case(rng.choice(dois)), None, "10.9/x"])
        return {"DOI": doi, "article-title": title}

    def make_article(doi: str) -> tuple:
        authors = [
            make_author(doi) for _ in range(rng.choice([0, 1, 1, 2, 2, 3, 4, 9]))
        ]
        if rng.random() < 1 / 3:
            authors.insert(rng.randrange(2), records.author("Sky Consortium", NORTH))
        return records.article(
            randomize_case(doi),
            *authors,
            published=rng.choice(_PUBLICATION_DATES),
            indexed=rng.choice(_INDEX_DATES),
            loaded=rng.choice(
                ["2022-12-31T23:59:59", "2023-01-01", "2023-04-30T23:00"]
            ),
            cited=rng.choice([0, 3, 250, "12", "unknown", None]),
            publisher_id=rng.choice([1, 1, 2, None]),
            title=rng.choice(_TITLES),
            abstract=rng.choice(_ABSTRACTS),
            language=rng.choice(["en", "fr", "EN", None]),
            reference=rng.choice(
                [None, [], [{}], *([make_reference() for _ in range(4)],) * 3]
            ),
        )

    def make_researcher(build_record, number: int, name: str) -> tuple:
        claimed_dois = dois_by_name.get(name, [])[:4] + rng.sample(dois, 1)
        dates = [None, *_PUBLICATION_DATES]
        works = [
            (f"https://doi.example/{randomize_case(doi)}", rng.choice(dates))
            for doi in claimed_dois
        ]
        jobs = [
            (rng.choice(_AFFILIATIONS), *rng.choices(dates, k=2))
            for _ in range(rng.randrange(4))
        ]
        return build_record(registry_id(number), name, works, jobs)

    def make_embedding() -> list[float] | None:
        return (
            rng.choice(_INVALID_VECTORS)
            if rng.random() < 0.15
            else vector(*rng.choices(range(3), k=3))
        )

    article_rows = [
        make_article(doi) for doi in dois + rng.choices(dois, k=num_articles // 2)
    ]
    article_rows += [
        records.broken_article(rng.choice(dois), text) for text in _MALFORMED_RECORDS
    ]
    article_rows += article_rows[:1] * (len(article_rows) // 2)
    # Assigning two IDs to the same name creates ties that matching cannot resolve.
    researchers = [
        (number // 2, name) for number, name in enumerate(_NAMES) if number % 3
    ]
    researchers += [
        (number + 100, name) for number, name in rng.sample(researchers, 12)
    ]
    oa_responses = [{"is_oa": True}, {"is_oa": False}, {"is_oa": None}, {"error": True}]
    oa_responses.append(
        {"doi": "x", "is_oa": True, "best_oa_location": {"url_for_pdf": "x.pdf"}}
    )
    id_lists = [
        "[]",
        "null",
        "{}",
        "[",
        f'["{registry_id(1)}", null, "{registry_id(999)}", " "]',
    ]
    areas = ["A1", "A1", "A2", "B1", "unlisted"]
    misspelled_row = records.article(
        "10.1234/typos", records.author("Bo Li", *_MISSPELLED_AFFILIATIONS)
    )
    return records.write_tables(
        folder,
        article_records=[*rng.sample(article_rows, len(article_rows)), misspelled_row],
        researcher_api_records=[
            make_researcher(records.api_record, *r) for r in researchers
        ]
        + [(registry_id(1), text) for text in _MALFORMED_RECORDS[1:]],
        researcher_dump_records=[
            make_researcher(records.dump_record, *r) for r in researchers[::3]
        ]
        + [(registry_id(2), text) for text in _MALFORMED_RECORDS],
        doi_lookups=[(randomize_case(doi), rng.choice(id_lists)) for doi in dois[::2]],
        open_access_records=[
            (
                randomize_case(doi),
                rng.choice(
                    [*map(json.dumps, oa_responses), rng.choice(_MALFORMED_RECORDS)]
                ),
            )
            for doi in rng.choices(dois, k=num_articles)
        ],
        article_vectors=[
            (randomize_case(doi), make_embedding())
            for doi in rng.choices([*dois, "x"], k=num_articles * 2)
        ],
        area_exemplars=[(rng.choice(areas), *row[:2]) for row in article_rows[170:190]],
        exemplar_vectors=[
            (rng.choice(areas), None, make_embedding()) for _ in range(25)
        ],
    )
