"""Live views of online orders: current status and shipping SLA alerts.

Order events can arrive months late and must still be processed, so no watermark can evict state.
Each order has one small aggregate in the on-disk state store, and a micro-batch updates only the
orders it contains.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse import labels
from tillhouse.feeds import ORDER_EVENTS
from tillhouse.operators.frames import union_all
from tillhouse.plans.bronze import load_log_dir
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.lake import INGESTED_AT, Lake
from tillhouse.streaming.ingest import clean_events, replay_feed
from tillhouse.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    start_foreach_batch,
    start_upsert_stream,
)

SHIPPING_SLA = timedelta(hours=48)
RESOLVING_EVENT_TYPES = (
    labels.ORDER_SHIPPED,
    labels.ORDER_DELIVERED,
    labels.ORDER_CANCELLED,
)

_UNRESOLVED_ORDER_SCHEMA = (
    "order_id string, customer_id string, placed_at timestamp, deadline timestamp, "
    "resolved_at timestamp"
)


def _read_dated_events(lake: Lake) -> DataFrame:
    return clean_events(lake, ORDER_EVENTS).filter(col("occurred_at").isNotNull())


def order_status(lake: Lake) -> KeyedTable:
    """Return the table that holds each order's latest event."""
    schema = (
        "order_id string, customer_id string, status string, last_event_id string, "
        "last_event_type string, last_event_at timestamp, event_count bigint"
    )
    return lake.current("order_status", ["order_id"], schema)


def start_order_status(
    lake: Lake, interval: timedelta | None = DEFAULT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Track each order's latest event by event time, so late arrivals never revert its status.

    Ties are broken by the later lifecycle step, then by the greater event ID.
    """
    event = struct(
        col("occurred_at").alias("last_event_at"),
        array_position(lit(list(labels.ORDER_STEPS)), col("event_type")).alias(
            "finality"
        ),
        col("event_id").alias("last_event_id"),
        col("event_type").alias("last_event_type"),
        "customer_id",
        "status",
    )
    latest_events = (
        _read_dated_events(lake)
        .groupBy("order_id")
        .agg(F.max(event).alias("latest"), count("*").alias("event_count"))
        .select("order_id", "latest.*", "event_count")
        .drop("finality")
    )
    return start_upsert_stream(latest_events, order_status(lake), interval)


def pending_orders_table(lake: Lake) -> KeyedTable:
    """Return the table of unresolved orders still within the SLA (at most two days of orders)."""
    return lake.current("waiting_orders", ["order_id"], _UNRESOLVED_ORDER_SCHEMA)


def shipping_alerts(lake: Lake) -> KeyedTable:
    """Return the table of orders that breached the shipping SLA, including those resolved since."""
    return lake.current("shipping_alerts", ["order_id"], _UNRESOLVED_ORDER_SCHEMA)


def start_shipping_alerts(
    lake: Lake, interval: timedelta | None = DEFAULT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Alert on orders that were neither shipped nor cancelled within 48 hours of being placed.

    An alert is resolved by a later shipment, and retracted if a late-arriving event shows that the
    SLA was met. The current time is the latest landing time, taken from the bronze load log so that
    it also advances when a load has no new records.
    """
    event_type = col("event_type")
    occurred_at = col("occurred_at")
    placed_event = struct(occurred_at, "event_id", "customer_id")
    events = _read_dated_events(lake).select(
        "order_id",
        when(event_type == labels.ORDER_PLACED, placed_event).alias("placing"),
        when(event_type.isin(*RESOLVING_EVENT_TYPES), occurred_at).alias("settled_at"),
        col(INGESTED_AT).alias("landed_until"),
    )
    log_reader = lake.spark.readStream.schema("landed_until timestamp")
    heartbeats = log_reader.json(f"{load_log_dir(lake, ORDER_EVENTS)}/*.json").select(
        "landed_until"
    )
    # Rows with a null order_id track the landing time high-water mark, emitted in every batch.
    progress = (
        union_all([events, events.select("landed_until"), heartbeats])
        .groupBy("order_id")
        .agg(
            F.min("placing").alias("placing"),
            F.min("settled_at").alias("settled_at"),
            F.max("landed_until").alias("landed_until"),
        )
    )
    process_batch = partial(_update_alerts, lake)
    return start_foreach_batch(
        progress, process_batch, shipping_alerts(lake).location, interval
    )


def _update_alerts(lake: Lake, progress: DataFrame, revision: int) -> None:
    now_micros = progress.agg(unix_micros(F.max("landed_until"))).first()[0]
    is_overdue = coalesce(unix_micros("deadline") < lit(now_micros), lit(False))
    updates = progress.filter(col("placing").isNotNull()).select(
        "order_id",
        "placing.customer_id",
        col("placing.occurred_at").alias("placed_at"),
        (col("placing.occurred_at") + SHIPPING_SLA).alias("deadline"),
        col("settled_at").alias("resolved_at"),
    )
    met_sla = coalesce(col("resolved_at") <= col("deadline"), lit(False))
    alerts_table = shipping_alerts(lake)
    pending_table = pending_orders_table(lake)
    pending_orders = pending_table.read()
    timed_out = pending_orders.filter(is_overdue).join(updates, "order_id", "left_anti")

    # Deadlines only move earlier, so alerts due before the earliest of these cannot be retracted.
    on_time_orders = updates.filter(met_sla & is_overdue)
    min_deadline_micros = on_time_orders.agg(unix_micros(F.min("deadline"))).first()[0]
    is_recent = col("deadline") >= timestamp_micros(
        lit(min_deadline_micros).cast("long")
    )
    retracted_alerts = alerts_table.read(
        matching=on_time_orders.select("order_id"), where=is_recent
    )
    # Write alerts first, so a retried batch still finds their orders in the pending table.
    alerts_table.upsert(
        updates.filter(~met_sla & is_overdue).unionByName(timed_out),
        retracted_alerts,
        revision,
    )
    no_longer_pending = pending_orders.join(
        updates.filter(met_sla | is_overdue), "order_id", "left_semi"
    )
    pending_table.upsert(
        updates.filter(~met_sla & ~is_overdue),
        no_longer_pending.unionByName(timed_out),
        revision,
    )


def stream_order_status(
    spark: SparkSession, data_dir: str, waves: int = 2
) -> DataFrame:
    """Replay the archived order events and return each order's current status."""
    lake = Lake(spark)
    replay_feed(lake, data_dir, ORDER_EVENTS, waves, start_order_status)
    return order_status(lake).read()


def stream_unshipped_orders(
    spark: SparkSession, data_dir: str, waves: int = 2
) -> DataFrame:
    """Replay the archived order events and return both open and resolved shipping alerts."""
    lake = Lake(spark)
    replay_feed(lake, data_dir, ORDER_EVENTS, waves, start_shipping_alerts)
    return shipping_alerts(lake).read()
