"""Product reports: best sellers, ABC classification, web engagement and market basket analysis."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    size,
    when,
)

from tillhouse.feeds import CLICKS, PRODUCTS, SALES
from tillhouse.functions.columns import all_not_null, safe_divide, zero_fill_exprs
from tillhouse.functions.dates import month_start
from tillhouse.functions.money import sum_money, to_cents
from tillhouse.labels import ADD_TO_CART, PRODUCT_CLICK
from tillhouse.operators.dedupe import top_per_group
from tillhouse.operators.itemsets import frequent_sets
from tillhouse.operators.ordering import running_totals
from tillhouse.plans.silver import read_silver, read_silver_tables

# A product qualifies for a class if higher-ranked products total less than this share of revenue.
CLASS_A_SHARE = Fraction(80, 100)
CLASS_B_SHARE = Fraction(95, 100)


def rank_best_sellers(
    sales: DataFrame, catalog: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top N catalog products by revenue per category and month, breaking ties by id."""
    monthly = (
        sales.filter(all_not_null("transaction_date", "total_price"))
        .groupBy(month_start("transaction_date").alias("sale_month"), "product_id")
        .agg(
            F.sum("quantity").alias("units"), sum_money("total_price").alias("revenue")
        )
    )
    joined = monthly.join(catalog, "product_id")
    order_by = [desc("revenue"), "product_id"]
    return top_per_group(
        joined, ["sale_month", "category"], order_by, top_n, "sales_rank"
    ).select(
        "sale_month",
        "category",
        "sales_rank",
        "product_id",
        "product_name",
        "units",
        "revenue",
    )


def assign_abc_classes(sales: DataFrame) -> DataFrame:
    """Rank products with positive revenue and classify them as A, B or C by cumulative share."""
    revenues = (
        sales.groupBy("product_id")
        .agg(sum_money("total_price").alias("revenue"))
        .filter(col("revenue") > 0)
    )
    ranked, totals = running_totals(
        revenues,
        [desc("revenue"), "product_id"],
        {"sales_rank": lit(1), "cents_so_far": to_cents("revenue")},
    )
    total_cents = totals["cents_so_far"]
    preceding_cents = col("cents_so_far") - to_cents("revenue")

    def starts_below(share: Fraction) -> Column:
        return preceding_cents * share.denominator < total_cents * share.numerator

    abc_class = when(starts_below(CLASS_A_SHARE), "A").when(
        starts_below(CLASS_B_SHARE), "B"
    )
    return ranked.select(
        "product_id",
        "revenue",
        "sales_rank",
        (col("cents_so_far") / total_cents).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def summarize_engagement_and_sales(
    catalog: DataFrame, clicks: DataFrame, sales: DataFrame
) -> DataFrame:
    """Aggregate click events and sales per product, then left-join both to the catalog."""
    engagement = clicks.groupBy("product_id").agg(
        count("*").alias("web_events"),
        count_if(col("event_type") == PRODUCT_CLICK).alias("product_clicks"),
        count_if(col("event_type") == ADD_TO_CART).alias("cart_adds"),
        count_distinct("session_id").alias("sessions"),
    )
    sales_totals = sales.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"), sum_money("total_price").alias("revenue")
    )
    return (
        catalog.select("product_id", "category")
        .join(engagement, "product_id", "left")
        .join(sales_totals, "product_id", "left")
        .withColumns(zero_fill_exprs(engagement.columns[1:] + sales_totals.columns[1:]))
        .withColumn("cart_rate", safe_divide("cart_adds", "product_clicks"))
    )


def find_frequent_itemsets(
    sales: DataFrame, min_baskets: int = 5, max_size: int = 4
) -> DataFrame:
    """Find sets of products frequently bought in the same order, excluding return lines.

    ``lift`` is the ratio of observed support to that expected if the products sold independently.
    """
    purchases = sales.filter(col("order_id").isNotNull() & (col("quantity") > 0))
    basket_items = purchases.select("order_id", "product_id")
    return frequent_sets(basket_items, min_baskets, max_size).select(
        array_join("items", ",").alias("product_ids"),
        size("items").alias("set_size"),
        "baskets",
        "support",
        "lift",
    )


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per category and month."""
    return rank_best_sellers(
        read_silver(spark, data_dir, SALES), read_silver(spark, data_dir, PRODUCTS)
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ABC stocking classes: A for the top 80% of revenue, B the next 15% and C the rest."""
    return assign_abc_classes(read_silver(spark, data_dir, SALES))


def product_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return web engagement and sales per product, to find those with many views but few sales."""
    catalog, clicks, sales = read_silver_tables(
        spark, data_dir, PRODUCTS, CLICKS, SALES
    )
    return summarize_engagement_and_sales(catalog, clicks, sales)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run market basket analysis: find sets of two to four products in at least five orders."""
    return find_frequent_itemsets(read_silver(spark, data_dir, SALES))
