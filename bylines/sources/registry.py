"""DataFrame-based client interface for the researcher registry."""

from typing import Protocol

from pyspark.sql import DataFrame


class Registry(Protocol):
    """Interface for the harvest job's two lookups. Each returns at most one row per key."""

    def look_up_dois(self, dois: DataFrame) -> DataFrame:
        """Add ``orcid_id_array``, a JSON array of the ORCID IDs that claim each ``doi``."""

    def fetch_records(self, orcid_ids: DataFrame) -> DataFrame:
        """Add ``record_json``: the registry's record or error response for each ``orcid_id``."""
