"""Silver layer: enforce required fields, cast values and normalise labels in bronze data.

Required fields are checked on the raw strings. Blank or unparseable strings pass that check, so a
required field can still end up empty or null; ``tillhouse.quality.validation`` finds such rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse import feeds
from tillhouse.feeds import Feed
from tillhouse.functions.columns import all_not_null
from tillhouse.functions.parsing import parse_field
from tillhouse.plans.bronze import deduplicate_deliveries, with_audit_columns
from tillhouse.sources.archive import read_deliveries
from tillhouse.sources.lake import INGESTED_AT, INGESTION_DATE, UPDATED_AT, Lake

_BRONZE_ROW_COUNT_FILE = "_bronze_rows.json"


def filter_complete_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the raw rows in which all of the feed's required fields are non-null."""
    return df.filter(all_not_null(*feed.required_columns))


def clean(bronze_df: DataFrame, feed: Feed) -> DataFrame:
    """Transform bronze rows to silver. Stateless, so it supports batch and streaming input."""
    parsed_cols = [parse_field(field).alias(field.name) for field in feed.silver_fields]
    return filter_complete_rows(bronze_df, feed).select(
        *parsed_cols, INGESTED_AT, INGESTION_DATE
    )


def read_silver(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's silver table from a lake, or derive it on the fly from an archive."""
    silver_table = Lake(spark, data_dir).silver(feed)
    if silver_table.exists():
        return silver_table.read().drop(UPDATED_AT)
    deduplicated_df = deduplicate_deliveries(
        read_deliveries(spark, data_dir, feed), feed
    )
    return clean(with_audit_columns(deduplicated_df, feed), feed)


def read_silver_tables(
    spark: SparkSession, data_dir: str, *source_feeds: Feed
) -> list[DataFrame]:
    """Return the silver DataFrame for each of the given feeds."""
    return [read_silver(spark, data_dir, feed) for feed in source_feeds]


def rebuild_silver(lake: Lake, feed: Feed) -> int:
    """Fully rebuild the feed's silver table from bronze and return its row count."""
    bronze_df = lake.bronze(feed).read()
    return (
        lake.silver(feed)
        .fed_by(bronze_df)
        .replace(lake.stamped(clean(bronze_df, feed)))
    )


def refresh_silver(lake: Lake, feed: Feed) -> int:
    """Overwrite only the date partitions that changed in bronze and return the silver row count.

    Bronze is append-only, so a partition has changed if and only if its row count has, whichever
    job loaded it. The counts come from file footers, and only one per calendar day is collected.
    """
    bronze_df = lake.bronze(feed).read()
    silver_table = lake.silver(feed)
    row_counts = dict(
        bronze_df.groupBy(col(INGESTION_DATE).cast("string")).count().collect()
    )
    state_file = silver_table.location / _BRONZE_ROW_COUNT_FILE
    prev_counts = state_file.read_note()
    if prev_counts is None:
        silver_count = silver_table.fed_by(bronze_df).replace(
            lake.stamped(clean(bronze_df, feed))
        )
    else:
        changed_dates = [
            day for day, count in row_counts.items() if prev_counts.get(day) != count
        ]
        changed_df = bronze_df.filter(
            col(INGESTION_DATE).cast("string").isin(changed_dates)
        )
        silver_table.fed_by(changed_df).replace_partitions(
            lake.stamped(clean(changed_df, feed))
        )
        silver_count = silver_table.read().count()
    state_file.write_note(row_counts)
    return silver_count


def publish_silver(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Write an archived feed's silver table to a new lake and return it."""
    lake = Lake(spark)
    return lake.publish(lake.silver(feed), read_silver(spark, data_dir, feed))


def silver_sales_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sale lines with typed quantities, prices and times; totals are never recomputed."""
    return publish_silver(spark, data_dir, feeds.SALES)


def silver_customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish customers with typed dates and lower-case country and loyalty tier."""
    return publish_silver(spark, data_dir, feeds.CUSTOMERS)


def silver_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish active and inactive products with typed prices and lower-case categories."""
    return publish_silver(spark, data_dir, feeds.PRODUCTS)


def silver_inventory_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish inventory snapshots with typed dates and quantities; negative stock is retained."""
    return publish_silver(spark, data_dir, feeds.INVENTORY)


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish online orders with typed amounts and times, keeping the first status received."""
    return publish_silver(spark, data_dir, feeds.ORDERS)


def silver_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish campaigns with UTC start and end dates and a typed budget."""
    return publish_silver(spark, data_dir, feeds.CAMPAIGNS)


def silver_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish order events with parsed timestamps and upper-case event types and statuses."""
    return publish_silver(spark, data_dir, feeds.ORDER_EVENTS)


def silver_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish click events with parsed timestamps, upper-case types and lower-case devices."""
    return publish_silver(spark, data_dir, feeds.CLICKS)


def silver_footfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish footfall events with parsed timestamps (not range-checked) and upper-case types."""
    return publish_silver(spark, data_dir, feeds.FOOTFALL)
