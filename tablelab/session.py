"""Default SparkSession for callers that do not provide their own."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loading ICU tables takes seconds per executor, and Java's built-in case mapping is sufficient.
    "spark.sql.icu.caseMappings.enabled": "false",
    # A study compiles several hundred generated classes and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on ``cores`` local threads, or on the ``spark-submit`` master."""
    builder = SparkSession.builder.appName("tablelab").config(map=_SETTINGS)
    if cores is not None:
        builder = builder.master(f"local[{cores}]").config(
            "spark.sql.shuffle.partitions", cores
        )
    return builder.config(map=dict(settings or {})).getOrCreate()
