"""Inventory reports. Group sizes are bounded: at most one snapshot per store, product and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    greatest,
    lit,
    max_by,
    struct,
    unix_date,
    when,
)

from tillhouse.feeds import INVENTORY, PRODUCTS, SALES
from tillhouse.functions.columns import all_not_null, coalesce_zero, safe_divide
from tillhouse.functions.dates import month_start
from tillhouse.functions.measures import needs_reorder, stock_available
from tillhouse.functions.money import sum_money
from tillhouse.operators.joins import lookup
from tillhouse.plans import facts
from tillhouse.plans.silver import read_silver, read_silver_tables
from tillhouse.session import materialize
from tillhouse.sources.lake import Lake

SALES_LOOKBACK_DAYS = 28

_STORE_PRODUCT_KEY = ["store_id", "product_id"]


def compute_stock_totals(fact: DataFrame) -> DataFrame:
    """Aggregate the whole inventory fact into one row of stock totals and reorder counts."""
    return fact.agg(
        count("*").alias("total_snapshots"),
        F.sum("stock_on_hand").alias("total_stock"),
        F.sum("stock_available").alias("total_available"),
        F.sum(col("needs_reorder").cast("int")).alias("items_needing_reorder"),
    )


def build_reorder_report(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """List the products each store must reorder as of their latest snapshot, with days of cover.

    ``units_28d`` is the store's units sold in the four weeks up to the snapshot, and
    ``days_of_cover`` is how long the available stock lasts at that sales rate.
    """
    snapshot = struct(
        "snapshot_date", "stock_on_hand", "stock_reserved", "reorder_level"
    )
    low_stock = materialize(
        inventory.groupBy(*_STORE_PRODUCT_KEY)
        .agg(max_by(snapshot, "snapshot_date").alias("latest"))
        .select(*_STORE_PRODUCT_KEY, "latest.*")
        .filter(needs_reorder())
        .withColumn("stock_available", stock_available())
        .drop("stock_reserved")
    )
    # Push the overall date range down to the scan; the join applies each store-product's lookback.
    epoch_day = unix_date("snapshot_date")
    date_bounds = low_stock.agg(F.min(epoch_day), F.max(epoch_day)).first()
    start, end = (date_from_unix_date(lit(bound)) for bound in date_bounds)
    sold_at = col("transaction_date")
    in_range = (sold_at >= date_sub(start, SALES_LOOKBACK_DAYS - 1)) & (
        sold_at < date_add(end, 1)
    )
    recent_units = (
        sales.filter(in_range)
        .join(
            low_stock.select(*_STORE_PRODUCT_KEY, "snapshot_date"), _STORE_PRODUCT_KEY
        )
        .filter(datediff("snapshot_date", sold_at).between(0, SALES_LOOKBACK_DAYS - 1))
        .groupBy(*_STORE_PRODUCT_KEY)
        .agg(F.sum("quantity").alias("units_28d"))
    )
    usable_stock = greatest("stock_available", lit(0))
    return (
        low_stock.join(recent_units, _STORE_PRODUCT_KEY, "left")
        .withColumn("units_28d", coalesce_zero("units_28d"))
        .withColumn(
            "days_of_cover",
            safe_divide(usable_stock * SALES_LOOKBACK_DAYS, "units_28d"),
        )
    )


def find_stockout_periods(inventory: DataFrame) -> DataFrame:
    """Find runs of consecutive out-of-stock snapshots per store and product, with restock dates.

    Days without a snapshot neither end a stockout period nor count toward it.
    """
    is_stockout = col("stock_on_hand") <= 0
    day = col("snapshot_date")
    prior_rows = (
        Window.partitionBy(*_STORE_PRODUCT_KEY)
        .orderBy(day)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Gaps and islands: a stockout and its restock snapshot share the count of prior in-stock days.
    return (
        inventory.filter(all_not_null("snapshot_date", "stock_on_hand"))
        .withColumn(
            "stocked_days_before", count(when(~is_stockout, 1)).over(prior_rows)
        )
        .groupBy(*_STORE_PRODUCT_KEY, "stocked_days_before")
        .agg(
            F.min(when(is_stockout, day)).alias("first_date"),
            F.max(when(is_stockout, day)).alias("last_date"),
            count_if(is_stockout).alias("snapshots"),
            F.min(when(~is_stockout, day)).alias("restocked_date"),
        )
        .filter(col("snapshots") > 0)
        .drop("stocked_days_before")
    )


def compute_closing_stock_value(inventory: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute closing stock value per month, store and category, at cost and at list price.

    Stock is not additive across days, so only a product's last snapshot of the month is used.
    """
    closing_stock = (
        inventory.filter(all_not_null("snapshot_date", "stock_on_hand"))
        .groupBy(
            month_start("snapshot_date").alias("snapshot_month"), *_STORE_PRODUCT_KEY
        )
        .agg(max_by("stock_on_hand", "snapshot_date").alias("units"))
    )
    return (
        lookup(closing_stock, catalog, "product_id", ["category", "price", "cost"])
        .groupBy("snapshot_month", "store_id", "category")
        .agg(
            count("*").alias("products"),
            count_if(col("cost").isNull()).alias("uncosted_products"),
            F.sum("units").alias("closing_units"),
            sum_money(col("units") * col("cost")).alias("cost_value"),
            sum_money(col("units") * col("price")).alias("retail_value"),
        )
    )


def inventory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inventory totals over all snapshots, using the stored fact table if it exists."""
    fact = facts.INVENTORY.table(Lake(spark, data_dir))
    if fact.exists():
        return compute_stock_totals(fact.read())
    return compute_stock_totals(
        facts.INVENTORY.with_measures(read_silver(spark, data_dir, INVENTORY))
    )


def reorder_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that are at or below their reorder level in each store."""
    return build_reorder_report(*read_silver_tables(spark, data_dir, INVENTORY, SALES))


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stockout periods and restock dates per store and product."""
    return find_stockout_periods(read_silver(spark, data_dir, INVENTORY))


def inventory_month_end_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end inventory value per store and category."""
    return compute_closing_stock_value(
        *read_silver_tables(spark, data_dir, INVENTORY, PRODUCTS)
    )
