"""SparkSession setup for the CLI. Library functions use the caller's session and leave it unchanged."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Iterative jobs plan the same steps repeatedly. Cache the generated code, share it between
    # the planner and tasks, and skip recording the Python call site of every column.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Keep streaming state off-heap in RocksDB; each micro-batch reads and checkpoints only the keys it touches.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("keyflow").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
