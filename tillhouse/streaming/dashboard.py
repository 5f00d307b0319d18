"""The real-time dashboard: counts of pushed events per feed, event type and 15-minute window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.functions.dates import tumbling_window_start
from tillhouse.functions.parsing import read_timestamp, upper_label
from tillhouse.plans.messages import DECODED, decode_messages
from tillhouse.sources.archive import MESSAGE_SCHEMA, read_messages
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.lake import Lake
from tillhouse.sources.table import Table
from tillhouse.streaming.ingest import arrival_waves
from tillhouse.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    start,
    start_foreach_batch,
)
from tillhouse.streaming.tallies import store_batch_and_read_window

COUNT_WINDOW = timedelta(minutes=15)
MAX_MESSAGE_DELAY = timedelta(minutes=20)


def message_inbox_table(lake: Lake) -> Table:
    """Return the inbox table that the message bus appends to, creating it if needed."""
    inbox = lake.table("inbox", "event_messages")
    inbox.declare(StructType.fromDDL(MESSAGE_SCHEMA))
    return inbox


def event_counts(lake: Lake) -> KeyedTable:
    """Return the dashboard's event counts table."""
    schema = (
        "feed string, event_type string, window_start timestamp, window_end timestamp, "
        "event_count bigint"
    )
    return lake.current("event_counts", ["feed", "event_type", "window_start"], schema)


def uncounted_messages(lake: Lake) -> Table:
    """Return the table of messages excluded from the dashboard, with their rejection reasons."""
    return lake.table("rejects", "uncounted_messages")


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and add a rejection ``reason``, which is null for valid messages."""
    occurred_at = col("occurred_at")
    enqueued_at = col("enqueued_at")
    reason = (
        when(col("outcome") != DECODED, col("outcome"))
        .when(col("event_id").isNull(), "no_event_id")
        .when(col("event_type").isNull(), "no_event_type")
        .when(occurred_at.isNull(), "no_readable_time")
        .when(enqueued_at < occurred_at, "early")
        .when(enqueued_at > occurred_at + MAX_MESSAGE_DELAY, "late")
    )
    return (
        decode_messages(messages)
        .withColumn("event_type", upper_label("event_type"))
        .withColumn("occurred_at", read_timestamp("occurred_at"))
        .withColumn("reason", reason)
    )


def start_event_counts(
    lake: Lake, interval: timedelta | None = DEFAULT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Start a stream that updates the dashboard's distinct event counts from the message inbox.

    Messages are counted by their own timestamps, regardless of when their file arrives. Each
    micro-batch stores its event IDs and recomputes the counts of the affected windows.
    """
    table = event_counts(lake)
    valid_events = (
        validate_messages(message_inbox_table(lake).read_stream())
        .filter(col("reason").isNull())
        .withColumn("window_start", tumbling_window_start("occurred_at", COUNT_WINDOW))
        .select(*table.key, "event_id")
    )

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts = (
            store_batch_and_read_window(
                lake, "counted_events", batch_df, "window_start"
            )
            .groupBy(*table.key)
            .agg(count("*").alias("event_count"))
            .join(batch_df.select(*table.key).distinct(), list(table.key), "left_semi")
            .withColumn("window_end", col("window_start") + COUNT_WINDOW)
        )
        table.upsert(counts, revision=batch_id)

    return start_foreach_batch(valid_events, upsert_counts, table.location, interval)


def start_uncounted_messages(
    lake: Lake, interval: timedelta | None = DEFAULT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Start a stream that appends invalid inbox messages to the rejected messages table."""
    table = uncounted_messages(lake)
    messages = message_inbox_table(lake).read_stream()
    rejected = validate_messages(messages).filter(col("reason").isNotNull())
    writer = table.append_stream(rejected.select(*messages.columns, "reason"))
    return start(writer, table.location, interval)


def stream_event_counts(
    spark: SparkSession, data_dir: str, waves: int = 2
) -> DataFrame:
    """Replay the archived messages and return the dashboard's distinct event counts."""
    lake = Lake(spark)
    for wave_df in arrival_waves(read_messages(spark, data_dir), "enqueued_at", waves):
        message_inbox_table(lake).append(wave_df)
        for query in [
            start_event_counts(lake, None),
            start_uncounted_messages(lake, None),
        ]:
            query.awaitTermination()
    return event_counts(lake).read()
