"""Access to stored tables by name, from Python or SQL."""

from pyspark.sql import DataFrame

from bylines.plans import archive, deliveries, index_months
from bylines.sources.inline import inline_table
from bylines.sources.store import Warehouse
from bylines.streaming import jobs


def read_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a stored table, excluding rows superseded by later loads or upserts."""
    table = warehouse.table(name)
    if name == archive.TABLE:
        return archive.VersionArchive(table).read()
    if name == index_months.TABLE:
        return index_months.MonthlyArchive(table).read()
    if name in (deliveries.TABLE, jobs.CURRENT_ARTICLES):
        return deliveries.current_record_table(table).read()
    if name == jobs.MONTHLY_INTAKE:
        return jobs.read_monthly_intake(warehouse)
    if name == jobs.PAIR_TOTALS:
        return jobs.read_pair_totals(warehouse)
    return table.read()


def create_views(warehouse: Warehouse) -> None:
    """Register every stored table as a temporary view of the same name."""
    for name in warehouse.table_names():
        read_table(warehouse, name).createOrReplaceTempView(name)


def storage_overview(warehouse: Warehouse) -> DataFrame:
    """Count each table's active folders and the superseded ones that a retention job may delete."""
    tables = {name: warehouse.table(name) for name in warehouse.table_names()}
    rows = [(name, len(t.writes()), len(t.superseded())) for name, t in tables.items()]
    schema = "table_name string, folders_in_use int, superseded_folders int"
    return inline_table(warehouse.spark, rows, schema)
