"""Builders for raw test tables. All people and places are fictional."""

import datetime
import hashlib
import json
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from bylines.sources.raw import RESPONSE_SCHEMAS, SCHEMAS, source_path

NORTH = "North Pole University"
SOUTH = "Université du Sud"
EAST = "St. East (Old) College"
NON_MEMBER_AFFILIATION = "Elsewhere Labs"

DEFAULT_TABLES = {
    "institutions": [
        ("NORTH", NORTH, "Polar Uni", "Northland", "English", "XN"),
        ("SOUTH", SOUTH, "L'Uni Sud", "Southland", "French", "XS"),
        ("EAST", EAST, "East College", "Eastland", "English", "XE"),
    ],
    "research_areas": [
        ("A1", "Algebra", "A", "Mathematics", "N", "Natural sciences"),
        ("A2", "Analysis", "A", "Mathematics", "N", "Natural sciences"),
        ("B1", "Botany", "B", "Biology", "N", "Natural sciences"),
    ],
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def write_tables(folder: Path, **tables: list[tuple] | None) -> str:
    """Write all raw tables. Omitted tables are empty unless listed in ``DEFAULT_TABLES``.

    A table passed as None is skipped so that it can be populated with ``add_file``.
    """
    for name in SCHEMAS | RESPONSE_SCHEMAS:
        if (rows := (DEFAULT_TABLES | tables).get(name, [])) is not None:
            write_file(source_path(str(folder), name), name, rows)
    return str(folder)


def add_file(data_dir: str, table: str, name: str, rows: list[tuple]) -> Path:
    """Add a Parquet file to a raw table stored as a directory."""
    path = Path(source_path(data_dir, table), f"{name}.parquet")
    path.parent.mkdir(exist_ok=True)
    write_file(path, table, rows)
    return path


def corrupt_files(*files: Path) -> None:
    """Overwrite files with zeros so that reads fail, preserving their sizes and timestamps."""
    for file in files:
        file_stat = file.stat()
        file.write_bytes(bytes(file_stat.st_size))
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def write_file(path: str | Path, table: str, rows: list[tuple]) -> None:
    columns = (
        column.split() for column in (SCHEMAS | RESPONSE_SCHEMAS)[table].split(", ")
    )
    schema = pa.schema((name, _ARROW_TYPES[sql_type]) for name, sql_type in columns)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def registry_id(number: int) -> str:
    return f"0000-0000-0000-{number:04d}"


def author(name: str, *affiliations: str | None, own_id: str | None = None) -> dict:
    given, _, family = name.rpartition(" ")
    return {
        "given": given or None,
        "family": family or None,
        "ORCID": own_id and f"https://people.example/{own_id}",
        "affiliation": [{"name": affiliation} for affiliation in affiliations],
    }


def article(
    doi: str,
    *authors: dict,
    published: str = "2020-01-01",
    indexed: str = "2023-03-15",
    loaded: str | None = None,
    cited: int | str | None = 0,
    publisher_id: int | None = 1,
    **fields,
) -> tuple:
    """Build an ``article_records`` row."""
    record = {
        "DOI": doi,
        "author": authors,
        "published": {"date-parts": [[int(part) for part in published.split("-")]]},
        "indexed": {"date-time": f"{indexed}T12:00:00Z"},
        "is-referenced-by-count": cited,
        **fields,
    }
    return (
        doi,
        json.dumps(record),
        publisher_id,
        datetime.datetime.fromisoformat(loaded or indexed),
    )


def broken_article(doi: str, text: str | None, loaded: str = "2024-01-01") -> tuple:
    return doi, text, 1, datetime.datetime.fromisoformat(loaded)


def api_record(
    orcid_id: str, name: str, works=(), jobs=(), modified: str | None = "2022-01-01"
) -> tuple:
    """Build an API-format researcher row; works are (doi, date), jobs (employer, start, end)."""

    def wrap_value(value):
        return value and {"value": value}

    def format_date(text):
        return text and dict(
            zip(("year", "month", "day"), map(wrap_value, text.split("-")))
        )

    given, _, family = name.rpartition(" ")
    modified_ms = modified and (day(modified) - day("1970-01-01")).days * 86_400_000
    groups = [
        {
            "external-ids": {
                "external-id": [{"external-id-type": "doi", "external-id-value": doi}]
            },
            "work-summary": [{"publication-date": format_date(published)}],
        }
        for doi, published in works
    ]
    summaries = [
        {
            "organization": {"name": employer},
            "start-date": format_date(start),
            "end-date": format_date(end),
        }
        for employer, start, end in jobs
    ]
    record = {
        "orcid-identifier": {"path": orcid_id},
        "person": {
            "name": {
                "given-names": wrap_value(given),
                "family-name": wrap_value(family),
            }
        },
        "history": {"last-modified-date": wrap_value(modified_ms)},
        "activities-summary": {
            "works": {"group": groups},
            "employments": {
                "affiliation-group": [
                    {"summaries": [{"employment-summary": s} for s in summaries]}
                ]
            },
        },
    }
    return orcid_id, json.dumps(record)


def dump_record(orcid_id: str, name: str, works=(), jobs=()) -> tuple:
    """Build a researcher row in bulk dump format, where single-element lists are unwrapped."""

    def unwrap_singleton(entries):
        return entries[0] if len(entries) == 1 else entries

    def format_date(text):
        return text and dict(
            zip(("common:year", "common:month", "common:day"), text.split("-"))
        )

    given, _, family = name.rpartition(" ")
    groups = [
        {
            "common:external-ids": {
                "common:external-id": {
                    "common:external-id-type": "doi",
                    "common:external-id-value": doi,
                }
            },
            "work:work-summary": {"common:publication-date": format_date(published)},
        }
        for doi, published in works
    ]
    summaries = [
        {
            "employment:employment-summary": {
                "common:organization": {"common:name": employer},
                "common:start-date": format_date(start),
                "common:end-date": format_date(end),
            }
        }
        for employer, start, end in jobs
    ]
    names = {
        "personal-details:given-names": given,
        "personal-details:family-name": family,
    }
    record = {
        "common:orcid-identifier": {"common:path": orcid_id},
        "person:person": {"person:name": names},
        "activities:activities-summary": {
            "activities:works": {"activities:group": unwrap_singleton(groups)},
            "activities:employments": {
                "activities:affiliation-group": unwrap_singleton(summaries)
            },
        },
    }
    return orcid_id, json.dumps({"record:record": record})


def vector(*values: float) -> list[float]:
    """Zero-pad ``values`` to the external model's embedding dimension."""
    return [*map(float, values), *[0.0] * (32 - len(values))]
