"""Online order reports: revenue, campaign period totals and fulfilment."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    lag,
    month,
    sort_array,
    struct,
    to_date,
    when,
    year,
)

from tillhouse import labels
from tillhouse.feeds import CAMPAIGNS, ORDER_EVENTS, ORDERS
from tillhouse.functions.columns import coalesce_zero, safe_divide, zero_fill_exprs
from tillhouse.functions.dates import month_start, seconds_between
from tillhouse.functions.measures import net_revenue
from tillhouse.functions.money import from_cents, sum_money, to_cents
from tillhouse.operators.dedupe import first_per_key
from tillhouse.operators.joins import join_periods
from tillhouse.operators.ordering import exact_quantiles
from tillhouse.plans.silver import read_silver, read_silver_tables
from tillhouse.session import materialize
from tillhouse.sources.lake import Lake

MILESTONES = {
    "placed_at": labels.ORDER_PLACED,
    "confirmed_at": labels.ORDER_CONFIRMED,
    "shipped_at": labels.ORDER_SHIPPED,
    "delivered_at": labels.ORDER_DELIVERED,
    "cancelled_at": labels.ORDER_CANCELLED,
}
TRANSIT_QUANTILES = {"median_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)}


def compute_monthly_order_revenue(orders: DataFrame) -> DataFrame:
    """Compute gross-to-net revenue per month, channel and currency, across all order statuses."""
    return orders.groupBy(
        year("order_date").alias("order_year"),
        month("order_date").alias("order_month"),
        "channel",
        "currency",
    ).agg(
        count("*").alias("order_count"),
        count_if(col("order_status") == labels.CANCELLED).alias("cancelled_orders"),
        sum_money("total_amount").alias("gross_amount"),
        coalesce_zero(sum_money("discount_amount")).alias("discounts"),
        coalesce_zero(sum_money("shipping_cost")).alias("shipping"),
        sum_money(net_revenue()).alias("net_revenue"),
        avg("total_amount").alias("average_order_value"),
    )


def compute_revenue_during_campaigns(
    campaigns: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compare each campaign's budget with all online orders in its period, without attribution.

    Individual orders are never joined to campaigns. A customer is counted once per period, on the
    order day with no previous order day in that period. Totals per (day, previous day), whose row
    count is bounded by the calendar, therefore give exact distinct customer counts for any number
    of overlapping periods.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    daily_totals = materialize(
        orders.groupBy("customer_id", to_date("order_date").alias("day"))
        .agg(count("*").alias("orders"), F.sum(to_cents(net_revenue())).alias("cents"))
        .withColumn("previous_day", lag("day").over(customer_window))
        .groupBy("day", "previous_day")
        .agg(
            count("*").alias("buyers"),
            F.sum("orders").alias("orders"),
            F.sum("cents").alias("cents"),
        )
    )
    periods = campaigns.select("campaign_id", "start_date", "end_date")
    is_repeat = col("previous_day") >= col("start_date")
    campaign_totals = (
        join_periods(daily_totals, periods, "day", "start_date", "end_date")
        .groupBy("campaign_id")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum(when(is_repeat, 0).otherwise(col("buyers"))).alias("customers"),
            from_cents(F.sum("cents")).alias("net_revenue"),
        )
    )
    return (
        campaigns.select("campaign_id", "channel", "budget")
        .join(campaign_totals, "campaign_id", "left")
        .withColumns(zero_fill_exprs(["order_count", "customers", "net_revenue"]))
        .withColumn("revenue_per_budget", safe_divide("net_revenue", "budget"))
    )


def build_order_milestones(events: DataFrame) -> DataFrame:
    """Return each order's earliest timestamp per milestone and flag out-of-sequence orders."""
    milestones = [
        F.min(when(col("event_type") == event_type, col("occurred_at"))).alias(name)
        for name, event_type in MILESTONES.items()
    ]
    return (
        events.groupBy("order_id")
        .agg(count("occurred_at").alias("event_count"), *milestones)
        .filter(col("event_count") > 0)
        .withColumns(
            {
                "seconds_to_ship": seconds_between("placed_at", "shipped_at"),
                "seconds_to_deliver": seconds_between("placed_at", "delivered_at"),
                "out_of_sequence": _is_out_of_order(list(MILESTONES)),
            }
        )
    )


def _is_out_of_order(timestamp_cols: list[str]) -> Column:
    """Return true if the non-null timestamps are not in ascending order."""
    timestamps = array_compact(array(*timestamp_cols))
    return timestamps != sort_array(timestamps)


def get_first_shipments(events: DataFrame) -> DataFrame:
    """Return each order's first shipment, with the seconds to the first delivery at or after it."""
    dated_events = events.filter(col("occurred_at").isNotNull())
    first_shipments = first_per_key(
        dated_events.filter(col("event_type") == labels.ORDER_SHIPPED),
        ["order_id"],
        [col("occurred_at").alias("shipped_at"), "event_id", "order_id", "carrier"],
    ).drop("event_id")
    # Including shipping events keeps undelivered orders in an inner join, where Spark can split
    # partitions skewed by a hot order_id. It could not split the delivery side of an outer join.
    transit_events = dated_events.filter(
        col("event_type").isin(labels.ORDER_SHIPPED, labels.ORDER_DELIVERED)
    )
    seconds = seconds_between("shipped_at", "occurred_at")
    transit_time = when(
        (col("event_type") == labels.ORDER_DELIVERED) & (seconds >= 0), seconds
    )
    return (
        transit_events.drop("carrier")
        .join(first_shipments, "order_id")
        .groupBy(*first_shipments.columns)
        .agg(F.min(transit_time).alias("transit_seconds"))
    )


def compute_transit_time_quantiles(events: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile of transit time per carrier and ship month."""
    group_key = struct("carrier", month_start("shipped_at").alias("ship_month")).alias(
        "lane"
    )
    transit_times = materialize(
        get_first_shipments(events).select(group_key, "transit_seconds")
    )
    quantiles = exact_quantiles(
        transit_times, ["lane"], "transit_seconds", TRANSIT_QUANTILES
    )
    return (
        transit_times.groupBy("lane")
        .agg(count("*").alias("shipments"), count("transit_seconds").alias("delivered"))
        .join(quantiles, "lane", "left")
        .select("lane.*", "shipments", "delivered", *TRANSIT_QUANTILES)
    )


def order_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly online order revenue. Currencies are reported separately, not converted."""
    return compute_monthly_order_revenue(read_silver(spark, data_dir, ORDERS))


def campaign_period_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, distinct customers and net revenue for each campaign period."""
    return compute_revenue_during_campaigns(
        *read_silver_tables(spark, data_dir, CAMPAIGNS, ORDERS)
    )


def order_fulfilment_timeline(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish and return one row per order with its milestones from placement to delivery."""
    timeline = build_order_milestones(read_silver(spark, data_dir, ORDER_EVENTS))
    lake = Lake(spark, lake_root)
    return lake.publish(lake.gold("order_fulfilment"), timeline)


def carrier_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transit time percentiles per carrier and month."""
    return compute_transit_time_quantiles(read_silver(spark, data_dir, ORDER_EVENTS))
