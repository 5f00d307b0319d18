"""Monitor feed deliveries for late-arriving records, delivery gaps and failed API pulls."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lead,
    lit,
    size,
    timestamp_seconds,
    to_date,
    unix_seconds,
    when,
)

from tillhouse import feeds
from tillhouse.feeds import LANDED_AT, Feed, IngestionRoute
from tillhouse.functions.dates import as_utc, seconds_between, tumbling_window_start
from tillhouse.operators.frames import union_all
from tillhouse.plans.pulls import MAX_PAGES, resolve_pagination
from tillhouse.plans.silver import read_silver
from tillhouse.session import materialize
from tillhouse.sources.archive import read_deliveries, read_responses
from tillhouse.sources.lake import INGESTED_AT, INGESTION_DATE

# Expected delivery interval for each ingestion route.
DELIVERY_INTERVALS = {
    IngestionRoute.BATCH: timedelta(days=1),
    IngestionRoute.API: timedelta(hours=1),
    IngestionRoute.EVENTS: timedelta(minutes=15),
}
# Event-time column for each feed that has one.
EVENT_TIME_COLUMNS = {
    feeds.SALES: "transaction_date",
    feeds.INVENTORY: "snapshot_date",
    feeds.ORDERS: "order_date",
    **dict.fromkeys(feeds.EVENT_FEEDS, "occurred_at"),
}


def landing_deadline(event_time: Column, route: IngestionRoute) -> Column:
    """Return the SLA deadline for landing a record with the given event time.

    Batch records are due at 06:30 the next day, API records at 15 minutes past the next hour, and
    events within 20 minutes.
    """
    day, hour = timedelta(days=1), timedelta(hours=1)
    if route is IngestionRoute.BATCH:
        return tumbling_window_start(event_time, day) + (
            day + timedelta(hours=6, minutes=30)
        )
    if route is IngestionRoute.API:
        return tumbling_window_start(event_time, hour) + (hour + timedelta(minutes=15))
    return event_time + timedelta(minutes=20)


def summarize_landing_delays(silver_df: DataFrame, feed: Feed) -> DataFrame:
    """Return late and early record counts and the maximum delay per landing date.

    A record is early if it landed before its event time. Records with no event time are ignored.
    """
    event_time = col("moment")
    landed_at = col(INGESTED_AT)
    return (
        silver_df.withColumn("moment", col(EVENT_TIME_COLUMNS[feed]).cast("timestamp"))
        .groupBy(
            lit(feed.name).alias("feed"), col(INGESTION_DATE).alias("landing_date")
        )
        .agg(
            count(event_time).alias("records"),
            count_if(landed_at > landing_deadline(event_time, feed.route)).alias(
                "late_records"
            ),
            count_if(landed_at < event_time).alias("early_records"),
            F.max(seconds_between(event_time, landed_at)).alias("max_delay_seconds"),
        )
        .filter(col("records") > 0)
    )


def find_delivery_gaps(
    deliveries: Mapping[Feed, DataFrame], as_of: datetime | None = None
) -> DataFrame:
    """Find runs of scheduled slots with no rows, from each feed's first delivery up to ``as_of``.

    ``as_of`` defaults to the latest landing time of any feed. A gap that extends to that slot is
    flagged ``is_ongoing``. Rows alone cannot distinguish an empty delivery from a missed one; use
    ``tillhouse.quality.outages`` for that. Each feed's window partition holds only its distinct
    slots, at most 96 per day.
    """
    landings_df = union_all(
        df.select(
            lit(feed.name).alias("feed"),
            lit(int(DELIVERY_INTERVALS[feed.route].total_seconds())).alias("cadence"),
            unix_seconds(LANDED_AT).alias("second"),
        )
        for feed, df in deliveries.items()
    )
    cadence, slot = col("cadence"), col("slot")
    filled_slots_df = materialize(
        landings_df.groupBy(
            "feed", cadence, floor(col("second") / cadence).alias("slot")
        ).agg(F.max("second").alias("second"))
    )
    cutoff = (
        as_utc(as_of).timestamp()
        if as_of
        else filled_slots_df.agg(F.max("second")).first()[0]
    )
    cutoff_slot = floor(lit(cutoff) / cadence)
    next_filled_slot = lead(slot).over(Window.partitionBy("feed").orderBy(slot))
    gap_end_slot = coalesce(next_filled_slot, cutoff_slot)
    return (
        filled_slots_df.filter(slot <= cutoff_slot)
        .select(
            "feed",
            timestamp_seconds((slot + 1) * cadence).alias("gap_start"),
            timestamp_seconds(gap_end_slot * cadence).alias("gap_end"),
            (gap_end_slot - slot - 1).alias("empty_slots"),
            next_filled_slot.isNull().alias("is_ongoing"),
        )
        .filter(col("empty_slots") > 0)
    )


def summarize_api_pulls(responses_df: DataFrame, feed: Feed) -> DataFrame:
    """Count the feed's total, failed and truncated pulls by the date of their first response.

    A pull is truncated (``cut_short``) if its last allowed page still held records, so more may
    remain unfetched.
    """
    is_complete = col("failed_page").isNull()
    record_count = when(is_complete, size("records")).otherwise(0)
    pages_df = resolve_pagination(responses_df, feed).select(
        "pull_id",
        (~is_complete).alias("failed"),
        ((col("page") == MAX_PAGES) & (record_count > 0)).alias("cut_short"),
        record_count.alias("records"),
    )
    requests_df = responses_df.filter(col("feed") == feed.name).select(
        "pull_id", "fetched_at"
    )
    return (
        union_all([requests_df, pages_df])
        .groupBy("pull_id")
        .agg(
            to_date(F.min("fetched_at")).alias("pull_date"),
            bool_or("failed").alias("failed"),
            bool_or("cut_short").alias("cut_short"),
            F.sum("records").alias("records"),
        )
        .groupBy(lit(feed.name).alias("feed"), "pull_date")
        .agg(
            count("*").alias("pulls"),
            count_if("failed").alias("failed_pulls"),
            count_if("cut_short").alias("cut_short_pulls"),
            F.sum("records").alias("landed_records"),
        )
    )


def feed_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion latency against the SLA, per feed and landing date."""
    return union_all(
        summarize_landing_delays(read_silver(spark, data_dir, feed), feed)
        for feed in EVENT_TIME_COLUMNS
    )


def feed_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the periods in which a feed delivered no rows, including ongoing gaps."""
    return find_delivery_gaps(
        {feed: read_deliveries(spark, data_dir, feed) for feed in feeds.FEEDS}
    )


def pull_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many pulls failed or hit the page limit, per polled feed and day."""
    responses_df = read_responses(spark, data_dir)
    return union_all(
        summarize_api_pulls(responses_df, feed)
        for feed in feeds.API_FEEDS + feeds.EVENT_FEEDS
    )
