"""Detect feed outages, using the scheduler log to distinguish missed deliveries from empty ones."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    floor,
    lead,
    lit,
    map_from_arrays,
    timestamp_seconds,
    try_element_at,
    unix_seconds,
    when,
)

from tillhouse.feeds import FEEDS, LANDED_AT, Feed, IngestionRoute
from tillhouse.operators.frames import union_all
from tillhouse.quality.deliveries import DELIVERY_INTERVALS
from tillhouse.sources.archive import read_deliveries, read_delivery_log

# Offset from midnight of each route's first scheduled delivery of the day.
SCHEDULE_OFFSETS = {
    IngestionRoute.BATCH: timedelta(hours=6),
    IngestionRoute.API: timedelta(0),
    IngestionRoute.EVENTS: timedelta(0),
}
SUCCEEDED = "succeeded"


def find_outages(
    attempts_df: DataFrame, deliveries: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Find each feed's runs of consecutive missed deliveries, up to the log's last scheduled time.

    The log can be wrong, so a delivery counts as successful if an attempt succeeded or rows landed.
    The ``cause`` is ``source_down`` if all of a run's deliveries were attempted,
    ``scheduler_halted`` if none was, and otherwise ``mixed``. Each feed's window partition holds at
    most one row per scheduled time.
    """
    cadence = _seconds_by_feed(DELIVERY_INTERVALS)
    offset = _seconds_by_feed(SCHEDULE_OFFSETS)

    def epoch_to_slot(epoch_seconds: Column) -> Column:
        return floor((epoch_seconds - offset) / cadence)

    def slot_to_timestamp(slot: Column) -> Column:
        return timestamp_seconds(slot * cadence + offset)

    log_df = attempts_df.select(
        "feed", "scheduled_at", col("status").eqNullSafe(SUCCEEDED)
    )
    landing_dfs = [
        df.select(lit(feed.name), LANDED_AT, lit(True))
        for feed, df in deliveries.items()
    ]
    status_df = union_all(
        df.toDF("feed", "moment", "made") for df in [log_df, *landing_dfs]
    )
    log_end = attempts_df.agg(unix_seconds(F.max("scheduled_at"))).first()[0]
    slot = col("slot")
    is_delivered = col("made")
    last_slot = epoch_to_slot(lit(log_end).cast("long"))

    # Gaps and islands: each "stretch" groups a successful delivery with the missed ones after it.
    next_success_slot = lead("first_slot").over(
        Window.partitionBy("feed").orderBy("stretch")
    )
    missed = col("last_missed") - col("first_missed") + 1
    failed = col("failed_deliveries")
    cause = when(failed == missed, "source_down").when(failed == 0, "scheduler_halted")
    return (
        status_df.groupBy("feed", epoch_to_slot(unix_seconds("moment")).alias("slot"))
        .agg(bool_or(is_delivered).alias("made"))
        .filter(slot <= last_slot)
        .withColumn(
            "stretch",
            count_if(is_delivered).over(Window.partitionBy("feed").orderBy(slot)),
        )
        .groupBy("feed", "stretch")
        .agg(
            F.min(slot).alias("first_slot"),
            (F.min(slot) + count_if(is_delivered)).alias("first_missed"),
            count_if(~is_delivered).alias("failed_deliveries"),
        )
        .withColumn("last_missed", coalesce(next_success_slot - 1, last_slot))
        .withColumn("ongoing", next_success_slot.isNull())
        .filter(missed > 0)
        .select(
            "feed",
            slot_to_timestamp(col("first_missed")).alias("first_missed_at"),
            slot_to_timestamp(col("last_missed")).alias("last_missed_at"),
            missed.alias("missed_deliveries"),
            failed,
            cause.otherwise("mixed").alias("cause"),
            col("ongoing").alias("is_ongoing"),
        )
    )


def _seconds_by_feed(duration_by_route: Mapping[IngestionRoute, timedelta]) -> Column:
    seconds = [int(duration_by_route[feed.route].total_seconds()) for feed in FEEDS]
    seconds_map = map_from_arrays(lit([feed.name for feed in FEEDS]), lit(seconds))
    return try_element_at(seconds_map, "feed")


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's outages and whether the source or the scheduler was down."""
    deliveries = {feed: read_deliveries(spark, data_dir, feed) for feed in FEEDS}
    return find_outages(read_delivery_log(spark, data_dir), deliveries)
