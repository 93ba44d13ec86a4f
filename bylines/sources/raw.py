"""Raw input tables and their declared schemas.

Each table is a Parquet file or directory at ``<data_dir>/<table>.parquet``.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "article_records": (
        "doi string, record_json string, publisher_id bigint, loaded_at timestamp_ntz"
    ),
    "researcher_api_records": "orcid_id string, record_json string",
    "researcher_dump_records": "orcid_id string, record_json string",
    "doi_lookups": "doi string, orcid_id_array string",
    "open_access_records": "doi string, record_json string",
    "article_vectors": "doi string, embedding array<double>",
    "area_exemplars": "area_code string, doi string, record_json string",
    "exemplar_vectors": "area_code string, doi string, embedding array<double>",
    "research_areas": (
        "area_code string, area_name string, subbranch_code string, subbranch_name string, "
        "branch_code string, branch_name string"
    ),
    "institutions": (
        "institution_sid string, institution_name string, pretty_name string, country string, "
        "main_language string, country_iso2 string"
    ),
}

# Researcher registry responses by lookup key. Only the harvest job reads these tables.
RESPONSE_SCHEMAS = {
    "registry_searches": "doi string, record_json string",
    "registry_researchers": "orcid_id string, record_json string",
}


class SchemaError(ValueError):
    """Raised when a declared column of a raw table is missing or has the wrong type."""


def source_path(data_dir: str, table: str) -> str:
    """Return the path of a raw table."""
    return f"{data_dir}/{table}.parquet"


def read_source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return read_with_schema(spark, table, [source_path(data_dir, table)])


def read_with_schema(
    spark: SparkSession, table: str, paths: Iterable[str]
) -> DataFrame:
    """Read ``paths`` with the declared schema of a raw table."""
    return spark.read.schema((SCHEMAS | RESPONSE_SCHEMAS)[table]).parquet(*paths)


def verify_schemas(spark: SparkSession, data_dir: str, tables: Iterable[str]) -> None:
    """Validate ``tables``, raising a ``SchemaError`` that lists any missing or mistyped columns.

    Spark reads a missing column as nulls, so jobs that write results call this first.
    """
    errors = []
    for table in tables:
        actual_types = dict(spark.read.parquet(source_path(data_dir, table)).dtypes)
        for field in StructType.fromDDL(SCHEMAS[table]):
            expected = field.dataType.simpleString()
            actual = actual_types.get(field.name, "missing")
            if actual != expected:
                errors.append(
                    f"{table}.{field.name} should be {expected} but is {actual}"
                )
    if errors:
        raise SchemaError("; ".join(errors))
