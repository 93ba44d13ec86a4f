"""Merges deliveries into the stored table of current article records."""

import logging
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bylines.operators.joins import broadcast_if_small
from bylines.operators.key_sets import KeySet
from bylines.sources.inline import inline_table
from bylines.sources.scratch import materialize
from bylines.sources.store import Table, UpsertTable
from bylines.staging.articles import (
    RECORD_PRECEDENCE,
    current_records,
    parse_dated_versions,
)

TABLE = "current_records"

log = logging.getLogger(__name__)


class MergeCounts(NamedTuple):
    """Counts of valid rows delivered, articles by merge outcome, and table rows after the merge."""

    delivered: int
    inserted: int
    updated: int
    unchanged: int
    table_rows: int


def current_record_table(table: Table) -> UpsertTable:
    """Wrap ``table`` as an upsert table keyed by DOI. Stale versions never replace newer ones."""
    return UpsertTable(table, ["article_doi"], RECORD_PRECEDENCE)


def merge_delivery(
    raw: DataFrame, target: Table, existing_count: int | None = None
) -> MergeCounts:
    """Upsert a delivery's new articles and newer versions of existing ones, in a single write.

    ``existing_count`` is the table's article count before the merge; it is computed if omitted.
    """
    version = F.struct(*RECORD_PRECEDENCE)
    by_article = parse_dated_versions(raw).groupBy("article_doi")
    max_versions = by_article.agg(
        F.max(version).alias("best"), F.count("*").alias("rows")
    )
    latest = materialize(max_versions.select("article_doi", "best.*", "rows"))
    article_count, delivered = latest.selectExpr(
        "count(*)", "coalesce(sum(rows), 0)"
    ).first()
    latest = latest.drop("rows")

    stored = target.read() if target.exists() else latest.limit(0)
    existing = current_records(
        KeySet(latest.select("article_doi"), article_count).narrow(stored)
    )
    joined = latest.join(
        existing.select("article_doi", version.alias("held")), "article_doi"
    )
    matched = materialize(
        joined.select("article_doi", (version > F.col("held")).alias("is_newer"))
    )
    updated, unchanged = matched.selectExpr(
        "count_if(is_newer)", "count_if(NOT is_newer)"
    ).first()
    if existing_count is None:
        existing_count = stored.select("article_doi").distinct().count()

    stale = broadcast_if_small(matched.filter("NOT is_newer"), unchanged)
    current_record_table(target).upsert(latest.join(stale, "article_doi", "left_anti"))
    inserted = article_count - updated - unchanged
    counts = MergeCounts(
        delivered, inserted, updated, unchanged, existing_count + inserted
    )
    log.info("Merged into %s: %s", target.path, counts)
    return counts


def yearly_deliveries(raw: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(year, records)`` for each calendar year of ``loaded_at``, oldest first."""
    for (year,) in sorted(raw.select(F.year("loaded_at")).distinct().collect()):
        # Unlike a filter on year(), a range is pushed down, so Parquet skips other years' row groups.
        start = F.expr(f"make_timestamp_ntz({year}, 1, 1, 0, 0, 0)")
        end = start + F.make_ym_interval(F.lit(1))
        yield year, raw.filter(
            (F.col("loaded_at") >= start) & (F.col("loaded_at") < end)
        )


def merge_yearly_deliveries(raw: DataFrame, target: Table) -> DataFrame:
    """Merge the records loaded in each calendar year, oldest first, and return counts by year."""
    report, row_count = [], None
    for year, delivery in yearly_deliveries(raw):
        counts = merge_delivery(delivery, target, row_count)
        row_count = counts.table_rows
        if counts.delivered:
            report.append((year, *counts))
    schema = ", ".join(
        ["delivery_year int", *(f"{name} bigint" for name in MergeCounts._fields)]
    )
    return inline_table(raw.sparkSession, report, schema)
