"""SparkSession setup for Starloom's entry points. Jobs also run on any caller-provided session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Use a shuffled hash join when a dimension's partitions are this small, to avoid sorting the fact table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording the Python call site of every column expression takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single load generates more classes than the default cache size of 100, causing repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. Master, memory and ``spark.checkpoint.dir`` come from ``settings`` or the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
