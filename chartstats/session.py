"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A job has dozens of stages. Caching their generated classes avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Avoid the overhead of plan descriptions and call-site capture, which are never displayed.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let Spark clean up this run's checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def start_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("chartstats")
    return builder.config(map={**_SETTINGS, **(overrides or {})}).getOrCreate()
