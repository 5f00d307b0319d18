"""Helpers for starting streaming queries.

Every ``start_*`` function in this package takes a trigger ``interval``. If set, the query runs at
that interval until stopped; if None, it processes all available data and terminates. Checkpoints
are stored in the target table's directory, so the two stay in sync and a restarted query resumes
where it stopped.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.lake import Lake
from tillhouse.sources.location import Location

StreamStarter = Callable[[Lake, timedelta | None], StreamingQuery]

DEFAULT_TRIGGER_INTERVAL = timedelta(seconds=30)

# Applied to this package's streams only, and only for keys not already set on the session.
_STREAM_DEFAULTS = {
    # Keep state off the heap, and checkpoint only what changed.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The state row count is only used for metrics and costs an extra lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Results are emitted as they change, so no-data micro-batches would produce no output.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_MAX_BATCH_PARTITIONS = 100_000
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_settings_lock = threading.Lock()


def start(
    writer: DataStreamWriter, table_dir: Location, interval: timedelta | None
) -> StreamingQuery:
    """Start or resume a streaming query, with its checkpoint under ``table_dir``."""
    if interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{interval.total_seconds():.3f} seconds"
        )
    conf = table_dir.spark.conf
    with _settings_lock:
        unset_keys = [key for key in _STREAM_DEFAULTS if conf.get(key, None) is None]
        try:
            for key in unset_keys:
                conf.set(key, _STREAM_DEFAULTS[key])
            return writer.start(checkpointLocation=str(table_dir / "_checkpoint"))
        finally:
            for key in unset_keys:
                conf.unset(key)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    table_dir: Location,
    interval: timedelta | None,
) -> StreamingQuery:
    """Start a stream that calls ``process_batch`` with each non-empty micro-batch and its ID.

    Each batch is fully materialised once. This commits its state however much the callback reads,
    and gives Spark size statistics, so that a small batch is broadcast in joins.

    Spark disables adaptive query execution (AQE) for stateful streams and then ignores a table's
    rebalance hint, so every task would write a file to every date partition. The session's AQE
    setting is restored while the callback runs, after the stateful operators have been planned.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Coalescing discards the sort order of an aggregation, which Spark fails to cache.
        cached_df = batch_df.coalesce(_MAX_BATCH_PARTITIONS).persist()
        conf = batch_df.sparkSession.conf
        original_aqe = conf.get(_AQE_ENABLED_KEY)
        try:
            if cached_df.count():
                conf.set(_AQE_ENABLED_KEY, table_dir.spark.conf.get(_AQE_ENABLED_KEY))
                process_batch(cached_df, batch_id)
        finally:
            conf.set(_AQE_ENABLED_KEY, original_aqe)
            cached_df.unpersist()

    return start(
        stream_df.writeStream.outputMode("update").foreachBatch(run_batch),
        table_dir,
        interval,
    )


def start_upsert_stream(
    updates: DataFrame, table: KeyedTable, interval: timedelta | None
) -> StreamingQuery:
    """Start a stream that upserts the changed rows of an aggregation into a table."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, revision=batch_id)

    return start_foreach_batch(updates, upsert_batch, table.location, interval)
