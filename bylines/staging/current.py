"""Deduplicate article versions to one typed row per article, with only the requested fields."""

import threading
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bylines.functions import json
from bylines.operators.joins import broadcast_if_small, lookup
from bylines.operators.key_sets import KeySet
from bylines.operators.places import (
    ROW_POSITION_COLUMNS,
    filter_by_row_position,
    with_row_position,
)
from bylines.operators.ranking import first_per_key
from bylines.sources.scratch import (
    HIGH_COMPRESSION_CODEC,
    materialize_parquet,
    materialize_with_count,
)
from bylines.staging import articles
from bylines.staging.members import Members
from bylines.staging.records import (
    needs_repartition,
    repartition_if_needed,
    parse_valid_records,
    with_parsed_fields,
)

Fields = Mapping[str, json.Reader]

# Columns that are always included, regardless of the requested fields.
_BASE_COLUMNS = ("article_doi", "article_sid", "index_date", "is_member_article")


class CurrentArticles:
    """Resolves the current record of each article from a raw table of versions.

    Versions are parsed map-side, and only the parsed fields are shuffled for deduplication. Unless
    a job requests non-member articles, only their index date and affiliations are parsed, and DOIs
    with no member version are filtered out before the shuffle. The raw JSON is shuffled only for
    the few articles whose latest records tie.

    A table of a few megabytes must be repartitioned for parallelism anyway. It is repartitioned by
    DOI, so no further shuffle is needed.
    """

    def __init__(self, raw: DataFrame, matcher: Members):
        self._raw = raw.select(
            "doi", F.lower("doi").alias("article_doi"), "record_json"
        )
        self._members = matcher
        self._parsed_members: list[DataFrame] = []
        self._parsed_outside: list[DataFrame] = []
        self._versions: DataFrame | None = None
        self._tie_losers: dict[bool, DataFrame] = {}
        self._breaking_ties = threading.Lock()

    def of_members(self, fields: Fields) -> DataFrame:
        """Return member articles with the requested ``fields``."""
        df = _find_table_with_fields(self._parsed_members, fields) or self._current(
            fields, None
        )
        return df.filter("is_member_article").select(*_BASE_COLUMNS, *fields)

    def outside(self, fields: Fields) -> DataFrame:
        """Return non-member articles with the requested ``fields``."""
        return self.of_anyone(fields).filter("NOT is_member_article")

    def of_anyone(self, fields: Fields) -> DataFrame:
        """Return all articles with the requested ``fields``."""
        df = _find_table_with_fields(self._parsed_outside, fields) or self._current(
            fields, fields
        )
        return df.select(*_BASE_COLUMNS, *fields)

    def member_dois(self) -> DataFrame:
        """Return the distinct unnormalized DOIs that have a member affiliation in any version."""
        if self._versions is None:
            return (
                articles.parse_member_versions(self._raw, self._members)
                .select("doi")
                .distinct()
            )
        return self._versions.filter("is_member_article").select("doi").distinct()

    def parse_ahead(
        self, fields: Fields, non_member_fields: Fields | None = None
    ) -> None:
        """Parse the ``fields`` needed by several downstream tables in a single pass.

        The result is materialized as scratch Parquet, so each consumer reads only its own columns.
        Non-member articles are included only if ``non_member_fields`` requests some of the fields.
        For large tables, all versions are written once and the current ones are selected by row
        position, which avoids shuffling the parsed fields.
        """
        if (
            non_member_fields
            and _find_table_with_fields(self._parsed_outside, non_member_fields) is None
        ):
            df = self._stored(fields, non_member_fields)
            self._parsed_outside.append(df.select(*_BASE_COLUMNS, *non_member_fields))
            self._parsed_members.append(df)
        elif _find_table_with_fields(self._parsed_members, fields) is None:
            self._parsed_members.append(self._stored(fields, None))

    def _stored(self, fields: Fields, non_member_fields: Fields | None) -> DataFrame:
        """Return the current records, backed by scratch Parquet for repeated reads."""
        if needs_repartition(self._raw):
            current = self._current(fields, non_member_fields)
            filtered = (
                current if non_member_fields else current.filter("is_member_article")
            )
            return materialize_parquet(filtered, HIGH_COMPRESSION_CODEC)
        versions = with_row_position(self._store_versions(fields, non_member_fields))
        version_metadata = versions.select(
            *_BASE_COLUMNS, "digest", *ROW_POSITION_COLUMNS
        )
        latest = self._latest(version_metadata, of_anyone=non_member_fields is not None)
        return filter_by_row_position(versions, latest).select(*_BASE_COLUMNS, *fields)

    def _current(self, fields: Fields, non_member_fields: Fields | None) -> DataFrame:
        """Return all current member articles, plus all others if ``non_member_fields`` is given."""
        if needs_repartition(self._raw):
            current = self._parse(
                articles.current_records(self._deliveries(non_member_fields)), fields
            )
        else:
            versions = self._store_versions(fields, non_member_fields)
            current = self._latest(versions, of_anyone=non_member_fields is not None)
        return current.select(*_BASE_COLUMNS, *fields)

    def _deliveries(self, non_member_fields: Fields | None) -> DataFrame:
        base_fields = {
            "index_date": articles.INDEX_DATE,
            "affiliations": articles.AFFILIATIONS,
        }
        return parse_valid_records(
            repartition_if_needed(self._raw, "article_doi"),
            **base_fields | dict(non_member_fields or {}),
        )

    def _store_versions(
        self, fields: Fields, non_member_fields: Fields | None
    ) -> DataFrame:
        records = self._deliveries(non_member_fields).withColumn(
            "digest", articles.record_digest()
        )
        parsed = self._parse(records, fields).select(
            *_BASE_COLUMNS, "doi", "digest", *fields
        )
        self._versions = versions = materialize_parquet(parsed, HIGH_COMPRESSION_CODEC)
        return versions

    def _latest(self, versions: DataFrame, of_anyone: bool) -> DataFrame:
        """Return the latest version per DOI. Unless ``of_anyone``, prune non-member-only DOIs."""
        if not of_anyone:
            member_dois = KeySet.of(
                versions.filter("is_member_article").select("article_doi")
            )
            versions = member_dois.narrow(versions)
        with self._breaking_ties:
            superseded = self._tie_losers.get(True) or self._tie_losers.get(of_anyone)
            superseded = self._tie_losers[of_anyone] = superseded or self._break_ties(
                versions
            )
        candidates = lookup(versions, superseded, ["article_doi", "digest"], "anti")
        return first_per_key(candidates, ["article_doi"], [F.desc("index_date")])

    def _parse(self, records: DataFrame, fields: Fields) -> DataFrame:
        """Parse the ``fields`` missing from ``records``; they stay null for non-member articles."""
        flagged = articles.with_membership(records, self._members)
        parsed = flagged.withColumn("article_sid", F.md5("article_doi"))
        if missing_fields := {
            name: reader
            for name, reader in fields.items()
            if name not in records.columns
        }:
            member_json = F.when(F.col("is_member_article"), F.col("record_json"))
            parsed = with_parsed_fields(
                parsed.withColumn("record_json", member_json), **missing_fields
            )
        if "authors" in fields:
            return articles.with_institutions(
                articles.with_surrogate_keys(parsed), self._members
            )
        return parsed

    def _break_ties(self, versions: DataFrame) -> DataFrame:
        """Return the DOI and ``digest`` of superseded versions of articles tied on latest date."""
        tied_articles = (
            versions.groupBy("article_doi")
            .agg(articles.has_conflicting_versions())
            .filter("is_tied")
        )
        records = KeySet.of(tied_articles.select("article_doi")).keep(self._raw)
        precedence = [F.desc(column) for column in articles.RECORD_PRECEDENCE]
        rank = F.dense_rank().over(
            Window.partitionBy("article_doi").orderBy(*precedence)
        )
        ranked = articles.parse_dated_versions(records.distinct()).withColumn(
            "place", rank
        )
        superseded = ranked.filter("place > 1").select(
            "article_doi", articles.record_digest()
        )
        return broadcast_if_small(*materialize_with_count(superseded))


@dataclass(frozen=True)
class ParsedArticles:
    """Substitute for ``CurrentArticles`` backed by deduplicated, fully parsed ``rows``."""

    rows: DataFrame

    def of_members(self, fields: Fields) -> DataFrame:
        return self.rows.filter("is_member_article").select(*_BASE_COLUMNS, *fields)

    def outside(self, fields: Fields) -> DataFrame:
        return self.rows.filter("NOT is_member_article").select(*_BASE_COLUMNS, *fields)

    def parse_ahead(
        self, fields: Fields, non_member_fields: Fields | None = None
    ) -> None:
        """No-op: all fields are already parsed."""


def _find_table_with_fields(
    tables: list[DataFrame], fields: Fields
) -> DataFrame | None:
    return next(
        (table for table in tables if fields.keys() <= set(table.columns)), None
    )
