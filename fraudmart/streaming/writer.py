"""Shared helpers for configuring and starting streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# State that is never evicted must stay off the JVM heap, and each batch must checkpoint only its own changes.
_ROCKSDB_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Use one state store per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def week_partition_expr(timestamp_column: str) -> str:
    """Return a SQL expression that maps ``timestamp_column`` to a weekly partition."""
    return f"floor(unix_date(to_date({timestamp_column})) / 7)"


def build_checkpointed_writer(
    stream: DataFrame, target: str, name: str, interval: str | None
) -> DataStreamWriter:
    """Build a stream writer that stores its checkpoint under ``target``.

    With a trigger ``interval`` such as ``"5 minutes"``, the query runs until stopped. Without one, it processes
    all available data and then terminates, which suits scheduled runs.
    """
    writer = stream.writeStream.option(
        "checkpointLocation", f"{target}/_checkpoints/{name}"
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def start_with_rocksdb_state(
    spark: SparkSession, writer: DataStreamWriter
) -> StreamingQuery:
    """Start a query, using RocksDB unless a state store provider is already set, then restore the session config."""
    unset_keys = [key for key in _ROCKSDB_SETTINGS if spark.conf.get(key, None) is None]
    override_keys = unset_keys if _STATE_STORE_PROVIDER_KEY in unset_keys else []
    for key in override_keys:
        spark.conf.set(key, _ROCKSDB_SETTINGS[key])
    try:
        return writer.start()
    finally:
        for key in override_keys:
            spark.conf.unset(key)
