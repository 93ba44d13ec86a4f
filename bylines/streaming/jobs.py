"""Streaming jobs whose results are independent of arrival order, batch boundaries and restarts.

Record versions can arrive years late and must still be counted, so no job sets a watermark.
Per-article state lives in stored tables, which each micro-batch queries by its own keys. As a
result, duplicates are merged before any shuffle, and no task holds the history of a hot key.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from bylines.content import areas
from bylines.operators.key_sets import KeySet
from bylines.operators.pairs import explode_pairs
from bylines.operators.ranking import first_per_key
from bylines.sources.scratch import materialize
from bylines.sources.store import Table, UpsertTable, Warehouse
from bylines.staging import articles
from bylines.staging.authors import distinct_author_ids
from bylines.staging.members import Members
from bylines.staging.records import with_parsed_fields

LATE_AFTER_DAYS = 30
UNKNOWN_PUBLISHER = -1

CURRENT_ARTICLES = "current_articles"
MONTHLY_INTAKE = "monthly_intake"
PAIR_TOTALS = "pair_totals"


class StreamJob(NamedTuple):
    """A configured stream writer and a ``read`` function that returns its current result."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()


def lookup_requests(
    records: DataFrame, members: Members, lookups: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Append one request for each member DOI that has not been looked up in the registry."""
    target = warehouse.table("lookup_requests")
    looked_up_dois = lookups.selectExpr("lower(doi) AS article_doi")

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        dois = KeySet.of(
            articles.parse_member_versions(batch, members).select("article_doi")
        )
        requests = dois.keys.join(
            dois.narrow(looked_up_dois), "article_doi", "left_anti"
        )
        _append_new_rows(
            target, requests.withColumn("article_sid", F.md5("article_doi"))
        )

    writer = _checkpointed_writer(
        records.select("doi", "record_json"), warehouse, "lookup_requests"
    )
    return StreamJob(writer.foreachBatch(append_batch), target.read)


def current_articles(records: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Upsert each article's current record, with its publication date and citation count."""
    key = ["article_doi"]
    precedence = articles.RECORD_PRECEDENCE
    target = UpsertTable(warehouse.table(CURRENT_ARTICLES), key, precedence)
    parsed = articles.parse_versions(records, index_date=articles.INDEX_DATE)
    versions = with_parsed_fields(parsed, **articles.FACT_FIELDS).select(
        *key, *precedence, *articles.FACT_FIELDS
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        target.upsert(
            first_per_key(batch, key, [F.desc(column) for column in precedence])
        )

    writer = _checkpointed_writer(versions, warehouse, CURRENT_ARTICLES)
    return StreamJob(writer.foreachBatch(upsert_batch), target.read)


def monthly_intake(records: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Count parseable records and late arrivals per index month and publisher."""
    loaded_date = F.to_date("loaded_at")
    totals = (
        articles.parse_dated_versions(records)
        .fillna({"publisher_id": UNKNOWN_PUBLISHER})
        .groupBy(F.trunc("index_date", "month").alias("index_month"), "publisher_id")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(F.datediff(loaded_date, "index_date") > LATE_AFTER_DAYS).alias(
                "late_count"
            ),
            F.max(loaded_date).alias("last_loaded_date"),
        )
    )
    target = _intake_table(warehouse)

    # Each batch emits absolute totals rather than deltas, so replaying it is idempotent.
    def upsert_batch(updated_totals: DataFrame, batch_id: int) -> None:
        target.upsert(
            updated_totals.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )

    writer = _checkpointed_writer(totals, warehouse, MONTHLY_INTAKE).outputMode(
        "update"
    )
    return StreamJob(
        writer.foreachBatch(upsert_batch), lambda: read_monthly_intake(warehouse)
    )


def read_monthly_intake(warehouse: Warehouse) -> DataFrame:
    """Return the latest totals written by ``monthly_intake``."""
    return _intake_table(warehouse).read().drop("batch_id")


def pair_totals(
    records: DataFrame, members: Members, warehouse: Warehouse
) -> StreamJob:
    """Maintain the article count and the first and last date for each pair of named co-authors.

    The state holds each article's distinct dates and author lists rather than its pairs. Only
    versions that differ in those are exploded into pairs, and each batch appends its increments.
    """
    totals = warehouse.table(PAIR_TOTALS)
    state = warehouse.table("paired_versions")

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        versions = articles.parse_member_versions(
            batch, members, **articles.BYLINE_FIELDS
        )
        keyed = articles.with_surrogate_keys(versions)
        author_ids = distinct_author_ids(with_nameless=False).alias("team")
        incoming = materialize(
            keyed.select("article_doi", "publication_date", author_ids).distinct()
        )
        stored = state.read() if state.exists() else incoming.limit(0)
        existing = materialize(KeySet(incoming.select("article_doi")).narrow(stored))
        new_versions = materialize(
            incoming.join(existing, incoming.columns, "left_anti")
        )
        prior_versions = existing.join(new_versions, "article_doi", "left_semi")
        # Writes are labeled with the batch id, so a replayed batch skips those it has completed.
        for table, rows in (
            (totals, _pair_increments(new_versions, prior_versions)),
            (state, new_versions),
        ):
            if table.label() != str(batch_id):
                table.append(rows, str(batch_id))
        totals.compact(_aggregate_by_pair)
        state.compact()

    writer = _checkpointed_writer(
        records.select("doi", "record_json"), warehouse, PAIR_TOTALS
    )
    return StreamJob(
        writer.foreachBatch(append_batch), lambda: read_pair_totals(warehouse)
    )


def read_pair_totals(warehouse: Warehouse) -> DataFrame:
    """Aggregate the increments written by ``pair_totals`` into one row per pair."""
    return _aggregate_by_pair(warehouse.table(PAIR_TOTALS).read())


def research_areas(
    vectors: DataFrame, exemplars: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Classify incoming vectors and append each distinct (article, research area) pair."""
    target = warehouse.table("arriving_research_areas")
    classify = areas.build_classifier(exemplars)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        _append_new_rows(target, classify(batch.distinct()).drop("votes").distinct())

    writer = _checkpointed_writer(
        areas.filter_valid_vectors(vectors), warehouse, "arriving_research_areas"
    )
    return StreamJob(writer.foreachBatch(append_batch), target.read)


def _intake_table(warehouse: Warehouse) -> UpsertTable:
    key = ["index_month", "publisher_id"]
    return UpsertTable(warehouse.table(MONTHLY_INTAKE), key, ["batch_id"])


def _checkpointed_writer(
    stream: DataFrame, warehouse: Warehouse, name: str
) -> DataStreamWriter:
    return stream.writeStream.option(
        "checkpointLocation", f"{warehouse.root}/{name}_progress"
    )


def _append_new_rows(target: Table, df: DataFrame) -> None:
    target.append_missing(materialize(df), df.columns)
    target.compact()


def _pair_increments(new_versions: DataFrame, prior_versions: DataFrame) -> DataFrame:
    """Compute per-pair increments, using every new date but counting each DOI only once per pair."""
    versions = new_versions.selectExpr("*", "true AS is_new").union(
        prior_versions.selectExpr("*", "false")
    )
    pairs = explode_pairs(versions, "team")
    by_article = pairs.groupBy("low", "high", "article_doi").agg(
        F.bool_and("is_new").cast("bigint").alias("article_count"),
        F.min("publication_date").alias("first_date"),
        F.max("publication_date").alias("last_date"),
    )
    column_mapping = {"low": "author_sid_a", "high": "author_sid_b"}
    return _aggregate_by_pair(by_article.withColumnsRenamed(column_mapping))


def _aggregate_by_pair(parts: DataFrame) -> DataFrame:
    return parts.groupBy("author_sid_a", "author_sid_b").agg(
        F.sum("article_count").alias("article_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
