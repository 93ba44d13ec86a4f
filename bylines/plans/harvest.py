"""Requests pending DOIs and ids from the researcher registry and stores the responses."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bylines.functions import json
from bylines.sources.inline import inline_table
from bylines.sources.registry import Registry
from bylines.sources.scratch import materialize
from bylines.sources.store import Table, Warehouse
from bylines.staging.records import parse_valid_records

# The raw tables that a harvest extends, by appending to warehouse tables of the same names.
RESPONSE_TABLES = ("doi_lookups", "researcher_api_records")

log = logging.getLogger(__name__)


def pending_dois(member_dois: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the member DOIs that have not been looked up, using exact string matching."""
    return member_dois.join(lookups.select("doi"), "doi", "left_anti")


def listed_ids(lookups: DataFrame) -> DataFrame:
    """Return the distinct researcher ids found by the DOI lookups."""
    responses = lookups.selectExpr("orcid_id_array AS record_json")
    id_lists = parse_valid_records(responses, ids=json.items("", json.text()))
    return id_lists.select(F.explode("ids").alias("orcid_id")).dropna().distinct()


def pending_ids(lookups: DataFrame, records: DataFrame) -> DataFrame:
    """Return the ``listed_ids`` with no stored response. An error counts as a response."""
    return listed_ids(lookups).join(
        records.select("orcid_id").distinct(), "orcid_id", "left_anti"
    )


def get_stored_responses(ids: DataFrame, records: DataFrame) -> DataFrame:
    """Return one stored record for each of ``ids``, deduplicated by maximum ``record_json``."""
    deduplicated = records.groupBy("orcid_id").agg(
        F.max("record_json").alias("record_json")
    )
    return deduplicated.join(ids, "orcid_id", "left_semi")


@dataclass(frozen=True)
class StagedLoad:
    """Appends responses to ``target`` through the ``stage`` table, at most one per ``key``.

    Responses are slow to fetch, so each batch is persisted to the staging table before any further
    processing. If a load is interrupted, the next one neither loses nor duplicates staged rows.
    """

    target: Table
    stage: Table
    key: str

    @classmethod
    def into(cls, warehouse: Warehouse, name: str, key: str) -> "StagedLoad":
        return cls(warehouse.table(name), warehouse.table(f"{name}_stage"), key)

    def load(
        self,
        keys: DataFrame,
        fetch: Callable[[DataFrame], DataFrame],
        batches: int,
        stop_after: int | None = None,
    ) -> int:
        """Call ``fetch`` for the ``keys`` missing from the target, and return their count.

        The keys are hash-partitioned into ``batches``. If ``stop_after`` is set, only that many
        batches are fetched, and the rest are left for the next load.
        """
        if self.stage.exists() and not self.stage.read().isEmpty():
            self._move_stage_to_target()
        batch_col = F.pmod(F.xxhash64(self.key), F.lit(batches))
        missing = materialize(self.target.missing(keys, [self.key]))
        missing_count = missing.count()
        log.info("%s: %d keys are pending", self.target.path, missing_count)
        if missing_count == 0 and self.target.exists():
            return 0
        for batch_id in range(batches if missing_count else 1)[:stop_after]:
            self.stage.replace(fetch(missing.filter(batch_col == batch_id)))
            self._move_stage_to_target()
        return missing_count

    def _move_stage_to_target(self) -> None:
        staged = self.stage.read()
        self.target.append_missing(staged, [self.key])
        self.stage.replace(staged.limit(0))


def harvest(
    registry: Registry,
    member_dois: DataFrame,
    lookups: DataFrame,
    records: DataFrame,
    warehouse: Warehouse,
    batches: int = 10,
) -> DataFrame:
    """Fetch the researcher ids for every pending DOI, then the record for every pending id.

    ``lookups`` and ``records`` are the existing responses. New ones are appended to the warehouse's
    ``doi_lookups`` and ``researcher_api_records``, so no key is requested twice, and the next
    refresh of that warehouse uses them. Returns a report with the number of keys ``requested`` by
    this run and of rows ``stored`` by all runs.
    """
    lookup_load = StagedLoad.into(warehouse, "doi_lookups", "doi")
    doi_count = lookup_load.load(
        pending_dois(member_dois, lookups), registry.look_up_dois, batches
    )

    record_load = StagedLoad.into(warehouse, "researcher_api_records", "orcid_id")
    all_lookups = lookups.unionByName(lookup_load.target.read())
    id_count = record_load.load(
        pending_ids(all_lookups, records), registry.fetch_records, batches
    )

    report = [
        ("doi_lookups", doi_count, lookup_load.target.read().count()),
        ("researcher_api_records", id_count, record_load.target.read().count()),
    ]
    schema = "table_name string, requested bigint, stored bigint"
    return inline_table(warehouse.spark, report, schema)
