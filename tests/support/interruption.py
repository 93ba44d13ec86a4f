"""Simulate a job crash after a table is written but before it is published."""

import itertools
from unittest import mock

from bylines.sources.store import Table


class Stopped(Exception):
    """Raised to simulate a job crash."""


def crash_after_writes(table_name: str, after_writes: int = 0):
    """Return a patch that publishes a table's first ``after_writes`` writes, then raises."""
    original_publish = Table.publish
    write_counter = itertools.count()

    def publish_or_crash(table: Table, draft) -> None:
        if (
            table.path.endswith(f"/{table_name}")
            and next(write_counter) >= after_writes
        ):
            raise Stopped(table_name)
        original_publish(table, draft)

    return mock.patch.object(Table, "publish", publish_or_crash)
