"""Live views of the web shop: trending products and signed-in users' visits."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.feeds import CLICKS
from tillhouse.functions.dates import tumbling_window_start
from tillhouse.labels import ADD_TO_CART, PRODUCT_CLICK
from tillhouse.operators.dedupe import top_per_group
from tillhouse.operators.frames import union_all
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.lake import Lake
from tillhouse.streaming.ingest import clean_events, landed_within, replay_feed
from tillhouse.streaming.runner import DEFAULT_TRIGGER_INTERVAL, start_foreach_batch
from tillhouse.streaming.tallies import store_batch_and_read_window

MAX_CLICK_DELAY = timedelta(hours=24)
TREND_WINDOW = timedelta(hours=1)
TREND_SLIDE = timedelta(minutes=15)
TREND_TOP_N = 3
VISIT_GAP = timedelta(minutes=30)


def trending_products(lake: Lake) -> KeyedTable:
    """Return the table of top products by engagement for each sliding window."""
    schema = (
        "window_start timestamp, window_end timestamp, trend_rank int, product_id string, "
        "event_count bigint"
    )
    return lake.current("trending_products", ["window_start", "trend_rank"], schema)


def start_trending_products(
    lake: Lake, interval: timedelta | None = DEFAULT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Rank products by clicks and cart adds in one-hour sliding windows.

    Each micro-batch stores its counts per 15-minute slot and product, then re-ranks the affected
    windows, so late events update their windows and file arrival order does not matter.
    """
    table = trending_products(lake)
    engagements = clean_events(lake, CLICKS).filter(
        col("event_type").isin(PRODUCT_CLICK, ADD_TO_CART)
        & col("product_id").isNotNull()
        & landed_within(MAX_CLICK_DELAY)
    )
    slot = col("slot")
    overlap = TREND_WINDOW - TREND_SLIDE
    window_starts = sequence(slot - overlap, slot, lit(TREND_SLIDE))
    window_start = explode(window_starts).alias("window_start")

    def upsert_rankings(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = (
            batch_df.groupBy("slot", "product_id")
            .count()
            .withColumn("batch", lit(str(batch_id)))
        )
        window_counts = (
            store_batch_and_read_window(
                lake, "product_engagements", batch_counts, "slot", overlap
            )
            .select(window_start, "product_id", "count")
            .join(batch_df.select(window_start).distinct(), "window_start", "left_semi")
            .groupBy("window_start", "product_id")
            .agg(F.sum("count").alias("event_count"))
            .withColumn("window_end", col("window_start") + TREND_WINDOW)
        )
        order_by = [desc("event_count"), "product_id"]
        ranking = top_per_group(
            window_counts, ["window_start"], order_by, TREND_TOP_N, "trend_rank"
        )
        table.upsert(ranking, revision=batch_id)

    stream_df = engagements.select(
        tumbling_window_start("occurred_at", TREND_SLIDE).alias("slot"), "product_id"
    )
    return start_foreach_batch(stream_df, upsert_rankings, table.location, interval)


def user_visits(lake: Lake) -> KeyedTable:
    """Return the table of user visits, including those still in progress."""
    schema = (
        "user_id string, started_at timestamp, ended_at timestamp, event_count bigint, "
        "cart_adds bigint"
    )
    return lake.current("user_visits", ["user_id", "started_at"], schema)


def start_user_visits(
    lake: Lake, interval: timedelta | None = DEFAULT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Sessionise each user's clicks into visits that end after more than 30 minutes of inactivity.

    Spark's session windows would emit a visit only a day after it ended, and would send all of a
    heavy user's events to one task. Instead, each micro-batch is pre-aggregated to one span per
    user and 30-minute slot, which is too short to contain a session gap. These spans are then
    merged with the user's recent stored visits.
    """
    table = user_visits(lake)
    clicks = clean_events(lake, CLICKS).filter(
        col("user_id").isNotNull() & landed_within(MAX_CLICK_DELAY)
    )

    def upsert_visits(batch_df: DataFrame, batch_id: int) -> None:
        new_spans = batch_df.groupBy(
            "user_id", tumbling_window_start("occurred_at", VISIT_GAP).alias("slot")
        ).agg(
            F.min("occurred_at").alias("started_at"),
            F.max("occurred_at").alias("ended_at"),
            count("*").alias("event_count"),
            count_if(col("event_type") == ADD_TO_CART).alias("cart_adds"),
        )
        cutoff_micros = batch_df.agg(
            unix_micros(F.min("occurred_at") - VISIT_GAP)
        ).first()[0]
        recent_visits = table.read(
            matching=batch_df.select("user_id").distinct(),
            where=col("ended_at") >= timestamp_micros(lit(cutoff_micros)),
        )
        spans = _with_visit_start(union_all([new_spans, recent_visits]))
        visits = spans.groupBy("user_id", col("visit_start").alias("started_at")).agg(
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in ("event_count", "cart_adds")),
        )
        is_existing = col("slot").isNull()
        superseded_visits = spans.filter(
            is_existing & (col("started_at") != col("visit_start"))
        )
        table.upsert(
            visits,
            delete=superseded_visits.select(*recent_visits.columns),
            revision=batch_id,
        )

    stream_df = clicks.select("user_id", "occurred_at", "event_type")
    return start_foreach_batch(stream_df, upsert_visits, table.location, interval)


def _with_visit_start(spans: DataFrame) -> DataFrame:
    """Add a ``visit_start`` column with the start time of the visit that each span belongs to."""
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = previous_end.isNull() | (
        col("started_at") > previous_end + VISIT_GAP
    )
    marked_spans = spans.withColumn(
        "visit_start", when(is_new_visit, col("started_at"))
    )
    return marked_spans.withColumn(
        "visit_start", F.max("visit_start").over(user_window)
    )


def stream_trending_products(
    spark: SparkSession, data_dir: str, waves: int = 2
) -> DataFrame:
    """Replay the archived clicks and return the top products for each one-hour sliding window."""
    lake = Lake(spark)
    replay_feed(lake, data_dir, CLICKS, waves, start_trending_products)
    return trending_products(lake).read()


def stream_user_visits(spark: SparkSession, data_dir: str, waves: int = 2) -> DataFrame:
    """Replay the archived clicks and return all user visits, across sessions and devices."""
    lake = Lake(spark)
    replay_feed(lake, data_dir, CLICKS, waves, start_user_visits)
    return user_visits(lake).read()
