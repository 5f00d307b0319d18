"""Store reports that combine door sensor events with in-store sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, struct, to_date, when

from tillhouse.feeds import FOOTFALL, SALES
from tillhouse.functions.columns import all_not_null, coalesce_zero, safe_divide
from tillhouse.functions.dates import seconds_between
from tillhouse.functions.money import sum_money
from tillhouse.labels import IN_STORE, STORE_ENTRY, STORE_EXIT
from tillhouse.operators.frames import union_all
from tillhouse.operators.ordering import with_previous
from tillhouse.plans.silver import read_silver_tables

# Store event types, in tie-break order for events with the same timestamp.
_ENTRY, _SALE, _EXIT = range(3)


def _build_store_timeline(footfall: DataFrame, sales: DataFrame) -> DataFrame:
    """Union timestamped door events and in-store sale lines into one timeline.

    ``step`` is the event type and ``moment`` is the event timestamp.
    """
    door_event_type = when(col("event_type") == STORE_ENTRY, _ENTRY).when(
        col("event_type") == STORE_EXIT, _EXIT
    )
    door_events = footfall.select(
        "store_id",
        "customer_id",
        col("occurred_at").alias("moment"),
        door_event_type.alias("step"),
        col("event_id").alias("id"),
    )
    sale_events = sales.select(
        "store_id",
        "customer_id",
        col("transaction_date").alias("moment"),
        when(col("channel") == IN_STORE, _SALE).alias("step"),
        col("transaction_id").alias("id"),
        "order_id",
        "total_price",
    )
    events = union_all([door_events, sale_events]).filter(
        all_not_null("store_id", "step", "moment")
    )
    return events.withColumn("business_date", to_date("moment"))


def compute_daily_conversion(footfall: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute entries, baskets, revenue and conversion rate per store and day.

    Door sensors can undercount entries, so ``conversion`` can exceed 1.
    """
    return (
        _build_store_timeline(footfall, sales)
        .filter(col("step") != _EXIT)
        .groupBy("store_id", "business_date")
        .agg(
            count_if(col("step") == _ENTRY).alias("entries"),
            count_distinct("order_id").alias("baskets"),
            coalesce_zero(sum_money("total_price")).alias("revenue"),
        )
        .withColumn("conversion", safe_divide("baskets", "entries"))
        .withColumn("revenue_per_entry", safe_divide("revenue", "entries"))
    )


def build_store_visits(footfall: DataFrame, sales: DataFrame) -> DataFrame:
    """Sessionize identified customers' events into store visits with dwell time and spend.

    A visit ends if the customer's next door event in that store and day is an exit; otherwise its
    dwell time and spend are null. Each sale and exit is assigned to the preceding door event,
    which avoids a range join between visits and sales.
    """
    event_type = col("step")
    door_event = when(event_type != _SALE, struct("step", "id", "moment"))
    events = _build_store_timeline(footfall, sales).filter(
        col("customer_id").isNotNull()
    )
    timeline = with_previous(
        events.drop("order_id").withColumn("door", door_event),
        group=["store_id", "customer_id", "business_date"],
        order=["moment", "step", "id"],
        value="door",
        name="last_door",
    )
    exited_at = col("exited_at")
    return (
        timeline.withColumn(
            "entry", when(event_type == _ENTRY, door_event).otherwise(col("last_door"))
        )
        .filter(col("entry.step") == _ENTRY)
        .groupBy("entry", "store_id", "customer_id")
        .agg(
            F.min(when(event_type == _EXIT, col("moment"))).alias("exited_at"),
            sum_money("total_price").alias("spend"),
        )
        .select(
            col("entry.id").alias("entry_event_id"),
            "store_id",
            "customer_id",
            col("entry.moment").alias("entered_at"),
            exited_at,
            seconds_between("entry.moment", exited_at).alias("dwell_seconds"),
            when(exited_at.isNotNull(), coalesce_zero("spend")).alias("spend"),
        )
    )


def store_daily_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's daily conversion rate from entries to baskets."""
    return compute_daily_conversion(
        *read_silver_tables(spark, data_dir, FOOTFALL, SALES)
    )


def store_visit_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dwell time and spend for each store visit by an identified customer."""
    return build_store_visits(*read_silver_tables(spark, data_dir, FOOTFALL, SALES))
