"""Spark session setup for the CLI."""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Stages and micro-batches repeat the same plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Write accepted and quarantined rows concurrently to avoid sorting audio data before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Streaming state is never evicted, so store it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session with ``overrides`` applied on top of the default configuration."""
    return (
        SparkSession.builder.appName("speechtables")
        .config(map=DEFAULT_SPARK_CONF | (overrides or {}))
        .getOrCreate()
    )
