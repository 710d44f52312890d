"""SparkSession configuration for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Joins rely on AQE to split skewed partitions and choose broadcasts from runtime statistics.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A migration generates hundreds of classes, more than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Lets a load write its accepted and quarantine partitions concurrently, without sorting first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Spark builds a plan description on every AQE replan, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resource settings come from ``spark-submit``."""
    builder = SparkSession.builder.appName("staffloom")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
