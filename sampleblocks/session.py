"""SparkSession setup for the CLI. Library functions accept any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.app.name": "sampleblocks",
    "spark.ui.enabled": "false",
    # Capturing the Python call site costs milliseconds per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs with many steps exceed the default codegen cache of 100 classes, causing repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # For a store of about 100 blocks, listing on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
}


def build_session(conf_overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session or create one. Master, memory and checkpoint directory come from ``spark-submit``."""
    builder = SparkSession.builder.config(
        map={**DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()
