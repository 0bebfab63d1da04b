"""Spark session setup, with settings tuned for the jobs.

The library gives the same results on any session; these settings only affect speed and memory.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These can only be set before a session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Each micro-batch generates the same classes, which exceed the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Otherwise each session gets its own class loader and recompiles the generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Values passed to spark-submit override these defaults.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, has no statistics, so date filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("paceline")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    # By default, Spark launches one listing task per directory regardless of the core count.
    listing_tasks = str(spark.sparkContext.defaultParallelism)
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks
    }
    set_defaults(spark, DEFAULT_SETTINGS | listing_settings)
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting that is not already set on the session."""
    current_settings = spark.conf.getAll
    for name, value in settings.items():
        if name not in current_settings:
            spark.conf.set(name, value)
