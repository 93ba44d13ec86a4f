"""Spark session setup for the CLI and tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Size estimates are far too low after an explode, so broadcast only on AQE runtime statistics.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "16m",
    # Prefer a shuffled hash join to a sort-merge join when every partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A refresh generates a few thousand classes, and the codegen cache holds only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "10000",
    # No job adds session artifacts, and the isolated class loader slows down every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Spark regenerates the plan description after every stage, so simple mode is much cheaper.
    "spark.sql.ui.explainMode": "simple",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``DEFAULT_SPARK_CONF``, overridden by ``settings``."""
    builder = SparkSession.builder.appName("bylines")
    return builder.config(map={**DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()
