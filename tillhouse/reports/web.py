"""Clickstream reports. Events within a session are ordered by timestamp, then by event ID.

Crawler sessions are unbounded and can cause heavy data skew, so these reports never sort or collect
an entire session in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    nullif,
    sequence,
    spark_partition_id,
    struct,
    substring_index,
    to_date,
    when,
    xxhash64,
)

from tillhouse.feeds import CLICKS
from tillhouse.functions.columns import safe_divide
from tillhouse.labels import ADD_TO_CART, PAGE_VIEW, PRODUCT_CLICK
from tillhouse.operators.frames import union_all
from tillhouse.operators.graphs import page_rank
from tillhouse.operators.joins import join_summary
from tillhouse.operators.ordering import with_previous
from tillhouse.plans.silver import read_silver
from tillhouse.session import materialize
from tillhouse.sources.lake import Lake

VISITOR_WINDOW_DAYS = (1, 7, 28)
HEAVY_HITTER_MIN_SHARE = 0.005

# 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_VISITOR_SKETCH_BITS = 14
# Enough counters to keep the overestimate for any URL below 0.05% of all events.
_MAX_TRACKED_URLS = 6000
_SKETCHES_PER_MERGE = 256

_EVENT_ORDER = ["occurred_at", "event_id"]


def _drop_undated_clicks(clicks: DataFrame) -> DataFrame:
    return clicks.filter(col("occurred_at").isNotNull())


def _is_event_type(event_type: str) -> Column:
    return col("event_type") == event_type


def summarize_sessions(clicks: DataFrame) -> DataFrame:
    """Return each session's time range, first signed-in user, entry/exit pages and activity."""
    page_event = struct(*_EVENT_ORDER, "page_url")
    signed_in_event = when(col("user_id").isNotNull(), struct(*_EVENT_ORDER, "user_id"))
    return (
        _drop_undated_clicks(clicks)
        .groupBy("session_id")
        .agg(
            F.min(signed_in_event)["user_id"].alias("user_id"),
            F.min("occurred_at").alias("started_at"),
            F.max("occurred_at").alias("ended_at"),
            F.min(page_event)["page_url"].alias("entry_page"),
            F.max(page_event)["page_url"].alias("exit_page"),
            count("*").alias("event_count"),
            count_if(_is_event_type(ADD_TO_CART)).alias("cart_adds"),
            count_distinct("product_id").alias("products_seen"),
            (count("*") == 1).alias("is_bounce"),
        )
    )


def build_cart_funnel(clicks: DataFrame) -> DataFrame:
    """Count sessions that viewed a page, then clicked a product, then added to the cart.

    Sessions are attributed to the date and device of their first event. A session converts if and
    only if a click falls between its first view and last add-to-cart, so no sort is needed.
    """
    event_position = col("place")
    events = _drop_undated_clicks(clicks).withColumn("place", struct(*_EVENT_ORDER))
    sessions = events.groupBy("session_id").agg(
        F.min(struct(event_position, "device_type")).alias("opening"),
        F.min(when(_is_event_type(PAGE_VIEW), event_position)).alias("first_view"),
        F.max(when(_is_event_type(ADD_TO_CART), event_position)).alias("last_cart"),
    )
    sessions = materialize(sessions)
    # Join back only product clicks, plus one placeholder row per session for all its other events.
    product_clicks = events.filter(_is_event_type(PRODUCT_CLICK)).select(
        "session_id", event_position
    )
    funnel_events = union_all([product_clicks, sessions.select("session_id")])
    is_click_after_view = event_position > col("first_view")
    return (
        join_summary(funnel_events, sessions, ["session_id"])
        .groupBy(
            "session_id",
            to_date("opening.place.occurred_at").alias("session_date"),
            col("opening.device_type").alias("device_type"),
        )
        .agg(
            bool_or(col("first_view").isNotNull()).alias("viewed"),
            bool_or(is_click_after_view).alias("clicked"),
            bool_or(is_click_after_view & (event_position < col("last_cart"))).alias(
                "carted"
            ),
        )
        .groupBy("session_date", "device_type")
        .agg(
            count("*").alias("sessions"),
            *(count_if(step).alias(step) for step in ("viewed", "clicked", "carted")),
        )
        .withColumn("cart_rate", safe_divide("carted", "viewed"))
    )


def rank_pages(clicks: DataFrame) -> DataFrame:
    """Compute PageRank over page transitions, ignoring URL query strings and fragments."""
    page = substring_index(substring_index("page_url", "?", 1), "#", 1)
    views = _drop_undated_clicks(clicks).select(
        "session_id", *_EVENT_ORDER, page.alias("page")
    )
    transitions = (
        with_previous(views, ["session_id"], _EVENT_ORDER, "page", "previous_page")
        .groupBy(
            nullif("previous_page", "page").alias("source"), col("page").alias("target")
        )
        .agg(count("*").alias("weight"))
    )
    return page_rank(transitions).toDF("page", "moves_in", "moves_out", "score")


def build_daily_visitor_sketches(clicks: DataFrame) -> DataFrame:
    """Build daily event counts and bounded-size HyperLogLog sketches of sessions and users."""

    def build_sketch(col_name: str) -> Column:
        # Hash first: sketches ignore empty strings, which are valid IDs here.
        hashed = when(col(col_name).isNotNull(), xxhash64(col_name))
        return hll_sketch_agg(hashed, _VISITOR_SKETCH_BITS)

    by_day = _drop_undated_clicks(clicks).groupBy(
        to_date("occurred_at").alias("event_date")
    )
    return by_day.agg(
        count("*").alias("event_count"),
        build_sketch("session_id").alias("sessions"),
        build_sketch("user_id").alias("users"),
    )


def estimate_rolling_visitors(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct users in windows ending on each input date."""
    age_days = col("age")

    def estimate_distinct(col_name: str, days: int) -> Column:
        merged = hll_union_agg(when(age_days < days, col(col_name)))
        return hll_sketch_estimate(merged).alias(f"{col_name}_{days}d")

    return (
        sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(VISITOR_WINDOW_DAYS) - 1)))
        )
        .groupBy(date_add("event_date", age_days).alias("event_date"))
        .agg(
            F.max(when(age_days == 0, col("event_count"))).alias("event_count"),
            estimate_distinct("sessions", 1),
            *(estimate_distinct("users", days) for days in VISITOR_WINDOW_DAYS),
        )
        .filter(col("event_count").isNotNull())
    )


def find_heavy_hitter_urls(clicks: DataFrame) -> DataFrame:
    """Find URLs with at least 0.5% of all events, without shuffling the long tail of rare URLs.

    Each task builds a fixed-size frequent-items sketch, and these are merged in two stages. The
    sketch never underestimates, so there are no false negatives.
    """
    top_k = 2 * round(1 / HEAVY_HITTER_MIN_SHARE)
    merge_group = floor(spark_partition_id() / _SKETCHES_PER_MERGE).alias("merge")
    return (
        clicks.select("page_url", merge_group)
        .groupBy("merge")
        .agg(
            expr(f"approx_top_k_accumulate(page_url, {_MAX_TRACKED_URLS})").alias(
                "sketch"
            ),
            count("*").alias("events"),
        )
        # Group by a constant: otherwise empty partitions yield empty sketches Spark cannot write.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_URLS})").alias("sketch"),
            F.sum("events").alias("total_events"),
        )
        .select(inline(expr(f"approx_top_k_estimate(sketch, {top_k})")), "total_events")
        .toDF("page_url", "estimated_events", "total_events")
        .filter(col("estimated_events") / col("total_events") >= HEAVY_HITTER_MIN_SHARE)
    )


def click_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per web session, regardless of session length."""
    return summarize_sessions(read_silver(spark, data_dir, CLICKS))


def click_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered page view, product click and add-to-cart funnel by date and device."""
    return build_cart_funnel(read_silver(spark, data_dir, CLICKS))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's PageRank score, based on visitor navigation."""
    return rank_pages(read_silver(spark, data_dir, CLICKS))


def approx_rolling_visitors(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Store daily sketches and use them to estimate 1-, 7- and 28-day distinct users."""
    sketches = build_daily_visitor_sketches(read_silver(spark, data_dir, CLICKS))
    lake = Lake(spark, lake_root)
    return estimate_rolling_visitors(
        lake.publish(lake.gold("daily_visitor_sketches"), sketches)
    )


def approx_heavy_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy-hitter URLs with their estimated event counts."""
    return find_heavy_hitter_urls(read_silver(spark, data_dir, CLICKS))
