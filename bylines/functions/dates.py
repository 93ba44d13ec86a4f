"""JSON readers for the date formats used in the source data.

Dates are in UTC regardless of the session time zone, and are limited to the years 1 to 9999.
Invalid dates parse to null instead of raising an error.
"""

from bylines.functions.json import Node, Reader, objects_at_paths

# Sentinel for unknown dates. It is in the future so that known dates sort before it.
UNKNOWN_DAY = "DATE'2030-01-01'"

# ISO 8601 extended format, with and without a UTC offset.
_DAY = r"\d{4}-\d\d-\d\d"
_TIME = r"[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
_ZONED = rf"^{_DAY}{_TIME}(Z|[+-]\d\d(:?\d\d)?)\z"
_UNZONED = rf"^{_DAY}({_TIME})?\z"

# Epoch milliseconds at the start of the year 1 and at the end of the year 9999.
_FIRST_MILLISECOND = -62_135_596_800_000
_LAST_MILLISECOND = 253_402_300_799_999
_MILLISECONDS_PER_DAY = 86_400_000


def iso_day(path: str) -> Reader:
    """Read a date from an ISO 8601 string. Timestamps without an offset are treated as UTC."""
    with_seconds = "regexp_replace(iso, '^(.{16})([Z+-])', '$1:00$2')"
    zoned = _epoch_to_date_sql(
        f"unix_millis(try_cast({with_seconds} AS TIMESTAMP_LTZ))"
    )
    unzoned = "CAST(try_cast(iso AS TIMESTAMP_NTZ) AS DATE)"
    date_sql = (
        f"CASE WHEN iso RLIKE r'{_ZONED}' THEN {zoned} "
        f"WHEN iso RLIKE r'{_UNZONED}' AND iso >= '0001' THEN {unzoned} END"
    )
    return lambda node: _let("iso", node.at(path).as_text(), date_sql)


def epoch_day(path: str) -> Reader:
    """Read a date from an integer Unix timestamp in milliseconds."""
    return lambda node: _epoch_to_date_sql(node.at(path).exactly("BIGINT"))


def parts_day(path: str) -> Reader:
    """Read a date from ``[[year, month, day]]``. A missing month or day defaults to 1."""

    def reader(node: Node) -> str:
        year, month, day = (
            node.at(f"{path}[0][{i}]").exactly("BIGINT") for i in range(3)
        )
        return _make_date_sql(year, f"coalesce({month}, 1)", f"coalesce({day}, 1)")

    return reader


def article_day(path: str = "") -> Reader:
    """Read the first valid format in an article date object, falling back to ``UNKNOWN_DAY``."""
    parsers = (iso_day("date-time"), epoch_day("timestamp"), parts_day("date-parts"))

    def reader(node: Node) -> str:
        candidates = ", ".join(parser(node.at(path)) for parser in parsers)
        return f"coalesce({candidates}, {UNKNOWN_DAY})"

    return reader


def earliest_article_day(*paths: str) -> Reader:
    """Read the earliest ``article_day`` among the date objects at ``paths``."""
    read_dates = objects_at_paths(paths, article_day())

    def reader(node: Node) -> str:
        # Treat non-object values as unknown dates.
        padded = f"concat({read_dates(node)}, array({UNKNOWN_DAY}))"
        return f"array_min(slice({padded}, 1, {len(paths)}))"

    return reader


def registry_day(path_template: str) -> Reader:
    """Read the start date of the period given by numeric year, month and day strings.

    ``path_template`` has a ``{}`` placeholder for the part name. The day is ignored if the month
    is missing.
    """

    def reader(node: Node) -> str:
        parts = (
            node.at(path_template.format(part)) for part in ("year", "month", "day")
        )
        year, month, day = (part.exactly("STRING") for part in parts)
        day_of_month = f"IF({month} IS NULL, '1', coalesce({day}, '1'))"
        return _make_date_sql(year, f"coalesce({month}, '1')", day_of_month)

    return reader


def _epoch_to_date_sql(milliseconds: str) -> str:
    date_sql = f"date_from_unix_date(CAST(floor(ms / {_MILLISECONDS_PER_DAY}) AS INT))"
    in_range = f"ms >= {_FIRST_MILLISECOND} AND ms <= {_LAST_MILLISECOND}"
    return _let("ms", milliseconds, f"IF({in_range}, {date_sql}, NULL)")


def _make_date_sql(year: str, month: str, day: str) -> str:
    year, month, day = (f"try_cast({part} AS INT)" for part in (year, month, day))
    midnight = f"try_make_timestamp_ntz(yyyy, {month}, {day}, 0, 0, 0)"
    return _let(
        "yyyy", year, f"IF(yyyy >= 1 AND yyyy <= 9999, CAST({midnight} AS DATE), NULL)"
    )


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
