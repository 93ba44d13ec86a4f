"""Reference implementations of the queries, in plain DuckDB SQL over the raw tables.

The statements follow the definitions literally, with self-joins over all pairs, and share no code
with the Spark jobs. They produce the expected results for tests and are not meant for large data.
Each file is named after the table it computes and may reference the others by name.

Metrics read ``authorships``. Requesting ``resolved_<metric>`` rewrites the same statement to read
``resolved_authorships`` instead.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*.sql")}
_TABLE_NAME_PATTERN = re.compile(r"(?<=FROM |JOIN )\w+")
_RESOLVED_PREFIX = "resolved_"

NAMES = frozenset(_SQL_FILES)


def statement(name: str) -> str:
    """Return the SELECT that computes ``name`` from raw tables and other statements."""
    if name in _SQL_FILES:
        return _SQL_FILES[name].read_text(encoding="utf-8")

    def add_prefix(match: re.Match) -> str:
        is_metric = match[0] in _SQL_FILES and "authorships" in lineage(match[0])
        return _RESOLVED_PREFIX + match[0] if is_metric else match[0]

    return _TABLE_NAME_PATTERN.sub(
        add_prefix, statement(name.removeprefix(_RESOLVED_PREFIX))
    )


def lineage(name: str) -> list[str]:
    """Return ``name`` and all statements it depends on, in topological order."""
    tables = _TABLE_NAME_PATTERN.findall(statement(name))
    inputs = [
        t
        for t in tables
        if t in _SQL_FILES or t.removeprefix(_RESOLVED_PREFIX) in _SQL_FILES
    ]
    return list(
        dict.fromkeys([*(step for table in inputs for step in lineage(table)), name])
    )


def build_standalone_sql(name: str) -> str:
    """Build a single query that computes ``name`` from raw tables, with dependencies as CTEs."""
    ctes = (f"{step} AS MATERIALIZED (\n{statement(step)})" for step in lineage(name))
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
