"""A plain Python reference implementation of record parsing, independent of the library."""

import contextlib
import datetime
import json
import re

UNKNOWN_DATE = datetime.date(2030, 1, 1)
_DATE_FIELDS = (
    "posted",
    "accepted",
    "submitted",
    "reviewed",
    "assertion",
    "published",
    "indexed",
)
_PARSE_ERRORS = (TypeError, ValueError, OverflowError)


def parse_record(record_json: str | None) -> dict | None:
    with contextlib.suppress(*_PARSE_ERRORS):
        return at(json.loads(record_json), "", dict)


def at(value, path: str, expected_type: type | None = None):
    """Return the value at a path like ``title.0``, or None if missing or of the wrong type."""
    for key in filter(None, path.split(".")):
        if key.isdigit():
            value = (
                dict(enumerate(value)).get(int(key)) if type(value) is list else None
            )
        else:
            value = value.get(key) if type(value) is dict else None
    return value if expected_type in (None, type(value)) else None


def text(value, path: str) -> str | None:
    return at(value, path, str)


def get_list(value, path: str) -> list:
    return at(value, path, list) or []


def children(value, path: str) -> list:
    single_child = at(value, path, dict)
    return get_list(value, path) if single_child is None else [single_child]


def parse_iso_date(value: str | None) -> datetime.date | None:
    with contextlib.suppress(*_PARSE_ERRORS):
        timestamp = datetime.datetime.fromisoformat(value)
        return (timestamp - (timestamp.utcoffset() or datetime.timedelta())).date()


def date_from_epoch_millis(milliseconds: int | None) -> datetime.date | None:
    with contextlib.suppress(*_PARSE_ERRORS):
        return datetime.date(1970, 1, 1) + datetime.timedelta(
            milliseconds // 86_400_000
        )


def date_from_parts(year, month, day) -> datetime.date | None:
    with contextlib.suppress(*_PARSE_ERRORS):
        return datetime.date(
            int(year), *(1 if p is None else int(p) for p in (month, day))
        )


def parse_article_date(date_field) -> datetime.date:
    return (
        parse_iso_date(text(date_field, "date-time"))
        or date_from_epoch_millis(at(date_field, "timestamp", int))
        or date_from_parts(
            *(at(date_field, f"date-parts.0.{part}", int) for part in range(3))
        )
        or UNKNOWN_DATE
    )


def parse_publication_date(record: dict) -> datetime.date:
    return min(parse_article_date(record.get(field)) for field in _DATE_FIELDS)


def parse_registry_date(value, path: str) -> datetime.date | None:
    year, month, day = (
        text(value, path.format(part)) for part in ("year", "month", "day")
    )
    return date_from_parts(year, month, None if month is None else day)


def cited_count(record: dict) -> int | None:
    count = record.get("is-referenced-by-count")
    return (
        int(count)
        if type(count) in (int, str) and re.fullmatch(r"-?\d+", str(count))
        else None
    )


def first_match(pattern: str, value: str | None) -> str | None:
    match = re.search(pattern, value or "", re.ASCII)
    return match and match[0]


def current_records(rows: list[dict]) -> dict[str, dict]:
    """Return the latest record per lowercased DOI by index date, then by greatest JSON string."""
    valid_rows = [row for row in rows if parse_record(row["record_json"]) is not None]

    def sort_key(row: dict) -> tuple:
        return (
            parse_article_date(parse_record(row["record_json"]).get("indexed")),
            row["record_json"],
        )

    return {
        r["doi"].lower(): parse_record(r["record_json"])
        for r in sorted(valid_rows, key=sort_key)
    }
