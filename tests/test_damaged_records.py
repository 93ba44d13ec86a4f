"""Test parsing of sample records with random values replaced by malformed ones.

The corruption is synthetic. Spark's output must match the plain Python parser row for row.
"""

import json
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from bylines.queries import staging
from bylines.sources.raw import SCHEMAS, source_path
from bylines.staging.references import REFERENCE_LABELS
from tests.support import plain_reading as plain
from tests.support.plain_reading import at, children, get_list, text
from tests.support.records import write_tables

JUNK_VALUES = [
    None,
    "",
    "junk",
    "12",
    0,
    7,
    -3,
    2.5,
    10**15,
    True,
    [],
    [None],
    ["x"],
    [[3]],
    {},
    {"a": 1},
]
DOI = r"10\.\d{4,9}/[-._;()/:A-Za-z0-9]+"


def corrupt_value(value, rng: random.Random):
    draw = rng.random()
    if draw < 0.025:
        return rng.choice(JUNK_VALUES)
    if draw < 0.035:
        return value[0] if type(value) is list and value else [value]
    if type(value) is dict:
        return {key: corrupt_value(child, rng) for key, child in value.items()}
    return (
        [corrupt_value(child, rng) for child in value] if type(value) is list else value
    )


@pytest.fixture(scope="module")
def tables(sample):
    rng = random.Random(11)
    rows = {
        name: pq.read_table(source_path(sample.data_dir, name)).to_pylist()
        for name in SCHEMAS
    }
    for row in (row for table in rows.values() for row in table):
        if record := plain.parse_record(row.get("record_json")):
            json_options = {
                "ensure_ascii": rng.random() < 0.5,
                "indent": rng.choice([None, 1]),
            }
            row["record_json"] = json.dumps(corrupt_value(record, rng), **json_options)
    return rows


@pytest.fixture(scope="module")
def rows_of(spark, tables, tmp_path_factory):
    """Run a query on the corrupted tables and return a Counter of rows, optionally projected."""
    rows = {
        name: [tuple(row.values()) for row in table] for name, table in tables.items()
    }
    data_dir = write_tables(tmp_path_factory.mktemp("damaged"), **rows)

    def run_query(query, *columns):
        return Counter(
            map(tuple, query(spark, data_dir).select(*columns or "*").collect())
        )

    return run_query


@pytest.fixture(scope="module")
def member_articles(tables):
    columns = ("institution_name", "pretty_name")
    names = [
        row[column].lower() for row in tables["institutions"] for column in columns
    ]

    def is_member_article(record):
        affiliations = (
            aff
            for a in get_list(record, "author")
            for aff in get_list(a, "affiliation")
        )
        return any(
            name in (text(aff, "name") or "").lower()
            for aff in affiliations
            for name in names
        )

    latest_records = plain.current_records(tables["article_records"])
    articles = {
        doi: record
        for doi, record in latest_records.items()
        if is_member_article(record)
    }
    assert len(articles) > 500
    return articles


def parse_researchers(
    rows: list[dict], root: str, id_path: str
) -> list[tuple[str, dict]]:
    records = (at(plain.parse_record(row["record_json"]), root) for row in rows)
    return [(text(r, id_path), r) for r in records if text(r, id_path) is not None]


@pytest.fixture(autouse=True, params=["small", "large"])
def table_size(request):
    if request.param == "large":
        request.getfixturevalue("plans_for_large_tables")


def test_dates(rows_of, tables):
    assert rows_of(staging.article_dates) == Counter(
        (
            doi,
            plain.parse_article_date(record.get("published")),
            plain.parse_article_date(record.get("indexed")),
            plain.parse_publication_date(record),
        )
        for doi, record in plain.current_records(tables["article_records"]).items()
    )


def test_authors(rows_of, member_articles):
    def parse_author(author):
        given = text(author, "given")
        family = text(author, "family")
        return (
            ("" if given is None else f"{given} ") + (family or ""),
            plain.first_match(r"\d{4}-\d{4}-\d{4}-\d{4}", text(author, "ORCID")),
            bool(at(author, "authenticated-orcid", bool)),
        )

    columns = [
        "article_doi",
        "author_index",
        "author_full_name",
        "orcid_id",
        "is_authenticated",
    ]
    actual = rows_of(
        staging.flatten_article_authors, *columns, "affiliation_name", "cited_count"
    )
    assert actual == Counter(
        (doi, index, *parse_author(author), affiliation, plain.cited_count(record))
        for doi, record in member_articles.items()
        for index, author in enumerate(get_list(record, "author"))
        for affiliation in {
            text(entry, "name") for entry in get_list(author, "affiliation")
        }
        or [None]
    )


def test_attributes(rows_of, member_articles):
    paths = {
        "url": "URL",
        "funder": "funder.0.name",
        "title": "title.0",
        "abstract": "abstract",
    }

    def count_references(record):
        return (
            None if at(record, "reference", list) is None else len(record["reference"])
        )

    assert rows_of(
        staging.article_attributes, "article_doi", *paths, "reference_count"
    ) == Counter(
        (
            doi,
            *(text(record, path) for path in paths.values()),
            count_references(record),
        )
        for doi, record in member_articles.items()
    )


def test_references(rows_of, member_articles):
    assert rows_of(staging.article_references) == Counter(
        (doi, index, *(text(reference, field) for field in REFERENCE_LABELS))
        for doi, record in member_articles.items()
        for index, reference in list(enumerate(get_list(record, "reference")))
        or [(None, None)]
    )


def test_works(rows_of, tables):
    expected = set()

    def add_expected_works(orcid_id, external_ids, prefix, summaries, date_path):
        for external_id in external_ids:
            doi = plain.first_match(
                DOI, text(external_id, f"{prefix}external-id-value")
            )
            if doi and text(external_id, f"{prefix}external-id-type") == "doi":
                for summary in summaries or [None]:
                    expected.add(
                        (
                            orcid_id,
                            doi.lower(),
                            plain.parse_registry_date(summary, date_path),
                        )
                    )

    api_records = parse_researchers(
        tables["researcher_api_records"], "", "orcid-identifier.path"
    )
    for orcid_id, record in api_records:
        for work in children(record, "activities-summary.works.group"):
            ids = children(work, "external-ids.external-id")
            add_expected_works(
                orcid_id,
                ids,
                "",
                children(work, "work-summary"),
                "publication-date.{}.value",
            )

    dump_id_path = "common:orcid-identifier.common:path"
    dump_works_path = "activities:activities-summary.activities:works.activities:group"
    dump_records = parse_researchers(
        tables["researcher_dump_records"], "record:record", dump_id_path
    )
    for orcid_id, record in dump_records:
        for work in children(record, dump_works_path):
            ids = children(work, "common:external-ids.common:external-id")
            summaries = children(work, "work:work-summary")
            add_expected_works(
                orcid_id, ids, "common:", summaries, "common:publication-date.common:{}"
            )

    actual = rows_of(
        staging.researcher_works, "orcid_id", "article_doi", "publication_date"
    )
    assert actual.keys() == expected


def test_open_access(rows_of, tables):
    def parse_status(record):
        url = text(record, "best_oa_location.url_for_pdf")
        return "n/a" if url is None else url, bool(at(record, "is_oa", bool))

    assert rows_of(staging.open_access_status) == Counter(
        (row["doi"], *parse_status(plain.parse_record(row["record_json"])))
        for row in tables["open_access_records"]
    )
