"""Reconcile data between source systems that should agree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from tillhouse.feeds import EVENT_FEEDS, ORDERS, SALES
from tillhouse.functions.columns import coalesce_zero
from tillhouse.functions.money import round_money, sum_money
from tillhouse.functions.parsing import read_date
from tillhouse.labels import IN_STORE
from tillhouse.operators.frames import union_all
from tillhouse.plans.messages import decode_messages
from tillhouse.plans.silver import read_silver_tables
from tillhouse.sources.archive import read_deliveries, read_messages


def reconcile_ingestion_paths(polled_df: DataFrame, pushed_df: DataFrame) -> DataFrame:
    """Count the events received through both ingestion paths or only one, per feed and day.

    Both inputs have ``feed``, ``event_id`` and the raw ``occurred_at``. Events are deduplicated and
    counted on the earliest parseable date among their duplicates.
    """
    events_df = union_all(
        df.select(
            "feed",
            "event_id",
            read_date("occurred_at").alias("event_date"),
            lit(is_poll).alias("was_polled"),
        )
        for df, is_poll in ((polled_df, True), (pushed_df, False))
    )
    was_polled = col("was_polled")
    was_pushed = col("was_pushed")
    return (
        events_df.filter(col("event_id").isNotNull())
        .groupBy("feed", "event_id")
        .agg(
            F.min("event_date").alias("event_date"),
            bool_or(was_polled).alias("was_polled"),
            bool_or(~was_polled).alias("was_pushed"),
        )
        .groupBy("feed", "event_date")
        .agg(
            count_if(was_polled & was_pushed).alias("both_paths"),
            count_if(~was_pushed).alias("polled_only"),
            count_if(~was_polled).alias("pushed_only"),
        )
    )


def reconcile_orders(orders_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Compare online order totals with summed sale lines, keeping unmatched ids from both sides."""
    line_totals_df = (
        sales_df.filter(col("order_id").isNotNull() & (col("channel") != IN_STORE))
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            sum_money("total_price").alias("line_amount"),
        )
    )
    order_totals_df = orders_df.select(
        "order_id",
        round_money("total_amount").alias("order_amount"),
        lit(True).alias("is_order"),
    )
    difference = round_money(col("order_amount") - col("line_amount"))
    outcome = (
        when(col("is_order").isNull(), "no_order")
        .when(col("line_count").isNull(), "no_lines")
        .when(difference.isNull(), "unknown_amount")
        .when(difference == 0, "matched")
        .otherwise("amount_differs")
    )
    return order_totals_df.join(line_totals_df, "order_id", "full").select(
        "order_id",
        "order_amount",
        coalesce_zero("line_count").alias("line_count"),
        "line_amount",
        difference.alias("difference"),
        outcome.alias("outcome"),
    )


def realtime_batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the best-effort real-time path against the polled event feeds."""
    polled_df = union_all(
        read_deliveries(spark, data_dir, feed).withColumn("feed", lit(feed.name))
        for feed in EVENT_FEEDS
    )
    return reconcile_ingestion_paths(
        polled_df, decode_messages(read_messages(spark, data_dir))
    )


def order_sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile online orders from the API against sale lines from the batch feed."""
    return reconcile_orders(*read_silver_tables(spark, data_dir, ORDERS, SALES))
