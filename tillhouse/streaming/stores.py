"""A live view of how many people are in each store."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import StreamingQuery

from tillhouse.feeds import FOOTFALL
from tillhouse.functions.dates import date_key, tumbling_window_start
from tillhouse.labels import STORE_ENTRY, STORE_EXIT
from tillhouse.operators.frames import union_all
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.lake import Lake
from tillhouse.streaming.ingest import clean_events, replay_feed
from tillhouse.streaming.runner import DEFAULT_TRIGGER_INTERVAL, start_foreach_batch

OCCUPANCY_WINDOW = timedelta(minutes=15)

_STORE_DAY_KEY = ["store_id", "date_key"]


def store_occupancy(lake: Lake) -> KeyedTable:
    """Return the table of entries, exits and occupancy per store and 15-minute window."""
    schema = (
        "store_id string, date_key int, window_start timestamp, entries bigint, exits bigint, "
        "occupancy bigint"
    )
    return lake.current("store_occupancy", [*_STORE_DAY_KEY, "window_start"], schema)


def start_store_occupancy(
    lake: Lake, interval: timedelta | None = DEFAULT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Track occupancy as entries minus exits since midnight; missed entries can make it negative.

    A late event changes all later windows of its day, so each micro-batch is merged with the stored
    windows of every affected store and date (at most 96 each). The table is the only stream state.
    """
    table = store_occupancy(lake)
    door_events = (
        clean_events(lake, FOOTFALL)
        .filter(
            col("event_type").isin(STORE_ENTRY, STORE_EXIT)
            & col("occurred_at").isNotNull()
        )
        .select(
            "store_id",
            date_key("occurred_at").alias("date_key"),
            tumbling_window_start("occurred_at", OCCUPANCY_WINDOW).alias(
                "window_start"
            ),
            (col("event_type") == STORE_ENTRY).cast("long").alias("entries"),
            (col("event_type") == STORE_EXIT).cast("long").alias("exits"),
        )
    )

    def upsert_occupancy(batch_df: DataFrame, batch_id: int) -> None:
        date_keys = batch_df.agg(collect_set("date_key")).first()[0]
        existing_df = table.read(
            batch_df.select(*_STORE_DAY_KEY).distinct(), col("date_key").isin(date_keys)
        )
        cumulative_window = Window.partitionBy(*_STORE_DAY_KEY).orderBy("window_start")
        occupancy_df = (
            union_all([batch_df, existing_df])
            .groupBy(*table.key)
            .agg(F.sum("entries").alias("entries"), F.sum("exits").alias("exits"))
            .withColumn(
                "occupancy",
                F.sum(col("entries") - col("exits")).over(cumulative_window),
            )
        )
        table.upsert(occupancy_df, revision=batch_id)

    return start_foreach_batch(door_events, upsert_occupancy, table.location, interval)


def stream_store_occupancy(
    spark: SparkSession, data_dir: str, waves: int = 2
) -> DataFrame:
    """Replay the archived door sensor events and return store occupancy per 15-minute window."""
    lake = Lake(spark)
    replay_feed(lake, data_dir, FOOTFALL, waves, start_store_occupancy)
    return store_occupancy(lake).read().drop("date_key")
