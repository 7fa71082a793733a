"""Spark session setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Delete checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One workflow compiles far more stages than the default cache size of 100, many repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site makes every column expression ten times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on ``master``, defaulting to the master passed to ``spark-submit``.

    The library itself works with any session and does not depend on these defaults.
    """
    builder = SparkSession.builder.appName("clickflow").config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
