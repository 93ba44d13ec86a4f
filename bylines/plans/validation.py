"""Validate raw JSON records and quarantine the invalid ones."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bylines.functions import json
from bylines.sources.raw import read_source, verify_schemas
from bylines.sources.store import Warehouse
from bylines.staging.records import with_parsed_fields
from bylines.staging.researchers import API_DIALECT, DUMP_DIALECT

# The id field in each source's JSON payload.
PAYLOAD_ID_FIELDS = {
    "article_records": json.text("DOI"),
    "researcher_api_records": API_DIALECT["orcid_id"],
    "researcher_dump_records": DUMP_DIALECT["orcid_id"],
    "open_access_records": json.text("doi"),
    "area_exemplars": json.text("DOI"),
}


def with_status(raw_df: DataFrame, id_reader: json.Reader) -> DataFrame:
    """Add a validation ``status`` column: ``missing``, ``unreadable``, ``no_id`` or ``ok``."""
    status = (
        F.when(F.isnull("record_json"), "missing")
        .when(F.isnull("is_readable"), "unreadable")
        .when(F.isnull("inner_id"), "no_id")
        .otherwise("ok")
    )
    parsed_df = with_parsed_fields(
        raw_df, is_readable=json.constant("true"), inner_id=id_reader
    )
    return parsed_df.select(*raw_df.columns, status.alias("status"))


def validate_raw_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the rows of each JSON source by status, and quarantine those that are not ``ok``.

    Invalid rows overwrite the ``quarantine`` table, each with its source, its status, and its other
    columns as JSON. A missing or mistyped column raises ``SchemaError`` before any data is read.
    """
    verify_schemas(spark, data_dir, PAYLOAD_ID_FIELDS)
    invalid_dfs, baseline_dfs = [], []
    for table, id_reader in PAYLOAD_ID_FIELDS.items():
        df = read_source(spark, data_dir, table)
        name_col = F.lit(table).alias("table_name")
        other_columns = F.to_json(F.struct(*df.drop("record_json").columns)).alias(
            "other_columns"
        )
        invalid_df = with_status(df, id_reader).filter("status != 'ok'")
        invalid_dfs.append(
            invalid_df.select(name_col, "status", other_columns, "record_json")
        )
        baseline_dfs.append(
            df.select(name_col, F.lit("ok").alias("status"), F.lit(1).alias("rows"))
        )

    quarantine = Warehouse(spark, output_dir).table("quarantine")
    quarantine.replace(reduce(DataFrame.union, invalid_dfs))

    # Count every row as ok, then adjust for quarantined rows to avoid parsing the JSON twice.
    adjustments_df = quarantine.read().selectExpr(
        "table_name", "stack(2, status, 1, 'ok', -1)"
    )
    return (
        reduce(DataFrame.union, [*baseline_dfs, adjustments_df])
        .groupBy("table_name", "status")
        .agg(F.sum("rows").alias("row_count"))
        .filter("row_count > 0")
    )
