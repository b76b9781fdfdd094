"""Spark session builder and default configuration for the jobs."""

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Without this, a long-running stream accumulates checkpoint files from every batch on shared storage.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Unlike legacy INT96, this encoding has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Wide feature sets exceed the default cache size of 100 generated classes, causing recompilation in every task.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site costs milliseconds per column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Job results do not depend on these settings, so any session can be used."""
    builder = SparkSession.builder.appName("tickertone").config(
        map=SPARK_CONFIG | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
