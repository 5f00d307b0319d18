"""Sales reports. Returns count as negative lines, and revenue is the source ``total_price``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    explode,
    grouping_id,
    lag,
    lit,
    month,
    percentile_approx,
    sequence,
    to_date,
    year,
)

from tillhouse.feeds import PRODUCTS, SALES
from tillhouse.functions.columns import all_not_null, zero_fill_exprs
from tillhouse.functions.dates import month_start
from tillhouse.functions.measures import gross_profit
from tillhouse.functions.money import from_cents, sum_money, to_cents
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import join_as_of
from tillhouse.plans import facts
from tillhouse.plans.changes import build_snapshots
from tillhouse.plans.dimensions import CALENDAR_END, CALENDAR_START
from tillhouse.plans.silver import read_silver
from tillhouse.session import materialize
from tillhouse.sources.archive import read_deliveries
from tillhouse.sources.lake import Lake

ROLLUP_LEVELS = ("transaction_year", "transaction_month", "category", "channel")
VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def priced_lines(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Enrich sale lines with catalog attributes and ``gross_profit``, null for unknown products.

    This matches the sales fact's rows and measure but skips computing keys that no report uses.
    """
    priced = lookup(sales, catalog, "product_id", ["category", "price", "cost"])
    return priced.withColumn("gross_profit", gross_profit())


def compute_channel_totals(lines: DataFrame) -> DataFrame:
    """Compute line count, revenue and gross profit per channel, sorted by descending revenue.

    Profit needs a catalog price and cost, so it covers fewer lines than revenue does.
    """
    return (
        lines.groupBy("channel")
        .agg(
            count("*").alias("total_transactions"),
            sum_money("total_price").alias("total_revenue"),
            sum_money("gross_profit").alias("total_gross_profit"),
        )
        .orderBy(desc_nulls_last("total_revenue"), "channel")
    )


def compute_sales_rollup(lines: DataFrame) -> DataFrame:
    """Roll up totals and exact distinct customer counts by year, month, category and channel.

    ``level`` is the number of grouping columns, which distinguishes a subtotal from a real null.
    Lines are pre-aggregated per customer, so only that summary is expanded to the five levels.
    """
    per_customer = (
        lines.withColumn("transaction_year", year("transaction_date"))
        .withColumn("transaction_month", month("transaction_date"))
        .groupBy(*ROLLUP_LEVELS, "customer_id")
        .agg(
            count("*").alias("transactions"),
            F.sum("quantity").alias("units"),
            F.sum(to_cents("total_price")).alias("revenue_cents"),
            F.sum(to_cents("gross_profit")).alias("profit_cents"),
        )
    )
    agg_exprs = {
        "transactions": F.sum("transactions"),
        "customers": count_distinct("customer_id"),
        "units": F.sum("units"),
        "revenue": from_cents(F.sum("revenue_cents")),
        "gross_profit": from_cents(F.sum("profit_cents")),
    }
    level = len(ROLLUP_LEVELS) - bit_count(grouping_id())
    return (
        per_customer.rollup(*ROLLUP_LEVELS)
        .agg(
            level.alias("level"),
            *(expr.alias(name) for name, expr in agg_exprs.items()),
        )
        .select("level", *ROLLUP_LEVELS, *agg_exprs)
    )


def compute_revenue_trend(sales: DataFrame) -> DataFrame:
    """Compute daily revenue per channel, with rolling 7-day, month-to-date and week-ago values.

    Each channel is zero-filled from the first sale date to the last. Dates outside the calendar
    dimension are dropped as invalid, which also bounds each channel's window partition.
    """
    sale_date = to_date("transaction_date").alias("sale_date")
    daily = materialize(
        sales.groupBy("channel", sale_date).agg(
            count("*").alias("transactions"), sum_money("total_price").alias("revenue")
        )
    ).filter(col("sale_date").between(CALENDAR_START, CALENDAR_END))
    min_date, max_date = daily.agg(F.min("sale_date"), F.max("sale_date")).first()
    date_range = sequence(lit(min_date).cast("date"), lit(max_date).cast("date"))
    date_spine = (
        daily.select("channel").distinct().withColumn("sale_date", explode(date_range))
    )

    def sum_revenue_over(window: WindowSpec) -> Column:
        return from_cents(F.sum(to_cents("revenue")).over(window))

    channel_window = Window.partitionBy("channel").orderBy("sale_date")
    month_window = Window.partitionBy("channel", month_start("sale_date")).orderBy(
        "sale_date"
    )
    return (
        date_spine.join(daily, ["channel", "sale_date"], "left")
        .withColumns(zero_fill_exprs(["transactions", "revenue"]))
        .withColumns(
            {
                "revenue_7d": sum_revenue_over(channel_window.rowsBetween(-6, 0)),
                "revenue_month_to_date": sum_revenue_over(month_window),
                "revenue_week_ago": lag("revenue", 7).over(channel_window),
            }
        )
    )


def compute_point_in_time_profit(
    sales: DataFrame, catalog_deliveries: DataFrame
) -> DataFrame:
    """Compute each sale's profit from the latest catalog version landed as of the sale.

    The sales fact, by contrast, always uses a product's first version. ``list_profit`` uses the
    catalog price and ``realised_profit`` uses the price paid.
    """
    lines = sales.select(
        "transaction_id", "product_id", "transaction_date", "quantity", "unit_price"
    )
    catalog = build_snapshots(catalog_deliveries, PRODUCTS, ["price", "cost"])
    return join_as_of(
        lines,
        catalog,
        "product_id",
        "transaction_date",
        "transaction_id",
        since="valid_from",
    ).select(
        "transaction_id",
        "product_id",
        "transaction_date",
        col("valid_from").alias("catalog_landed_at"),
        col("price").alias("price_as_of"),
        col("cost").alias("cost_as_of"),
        gross_profit().alias("list_profit"),
        gross_profit(price="unit_price").alias("realised_profit"),
    )


def estimate_line_value_quantiles(sales: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate the median and upper percentiles of line value per month and channel from sketches.

    Each estimate is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    estimates = percentile_approx(
        "total_price", list(VALUE_QUANTILES.values()), accuracy
    )
    return (
        sales.filter(all_not_null("transaction_date", "total_price"))
        .groupBy(month_start("transaction_date").alias("sale_month"), "channel")
        .agg(
            count("*").alias("line_count"),
            F.min("total_price").alias("min_value"),
            F.max("total_price").alias("max_value"),
            *(
                estimates[index].alias(name)
                for index, name in enumerate(VALUE_QUANTILES)
            ),
        )
    )


def read_priced_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sales and products from an archive or a lake and return the priced sale lines."""
    return priced_lines(
        read_silver(spark, data_dir, SALES), read_silver(spark, data_dir, PRODUCTS)
    )


def sales_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main report, totals per channel, using the stored sales fact if it exists."""
    fact = facts.SALES.table(Lake(spark, data_dir))
    return compute_channel_totals(
        fact.read() if fact.exists() else read_priced_lines(spark, data_dir)
    )


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales totals at each level from grand total down to month, category and channel."""
    return compute_sales_rollup(read_priced_lines(spark, data_dir))


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per channel, with rolling and month-to-date totals."""
    return compute_revenue_trend(read_silver(spark, data_dir, SALES))


def sales_profit_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's profit using the catalog version in effect at the time of sale."""
    catalog_deliveries = read_deliveries(spark, data_dir, PRODUCTS)
    return compute_point_in_time_profit(
        read_silver(spark, data_dir, SALES), catalog_deliveries
    )


def approx_sale_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of sale line value per month and channel."""
    return estimate_line_value_quantiles(read_silver(spark, data_dir, SALES))
