"""Run streaming queries with the `availableNow` trigger and state store settings suited to their state size."""

from __future__ import annotations

import threading
from enum import Enum, auto

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
SMALL_STATE_PARTITIONS = 16

_start_lock = threading.Lock()


class StateSize(Enum):
    """Expected size of a streaming query's state."""

    NONE = auto()
    # A few thousand keys. Partitions are capped because Spark commits one state store per shuffle partition per batch.
    SMALL = auto()
    # State grows with the data, so it is kept off-heap in RocksDB unless the session config overrides this.
    LARGE = auto()


def _get_state_settings(spark: SparkSession, state_size: StateSize) -> dict[str, str]:
    if state_size is StateSize.SMALL:
        return {
            _SHUFFLE_PARTITIONS_KEY: str(
                min(
                    int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), SMALL_STATE_PARTITIONS
                )
            )
        }
    if state_size is StateSize.LARGE:
        return {
            key: spark.conf.get(key, value) for key, value in _ROCKSDB_SETTINGS.items()
        }
    return {}


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, state_size: StateSize
) -> StreamingQuery:
    """Start the query with temporary session config overrides.

    A query copies the session config at startup, so the original values can be restored immediately.
    """
    with _start_lock:
        settings = _get_state_settings(spark, state_size)
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            return writer.start()
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def run_available_now(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    state_size: StateSize = StateSize.NONE,
) -> None:
    """Process all new data since the checkpoint, then stop. Query failures propagate to the caller."""
    _start_query(
        spark,
        writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True),
        state_size,
    ).awaitTermination()
