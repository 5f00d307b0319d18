"""Estimate each campaign's lift on its audience, using all other customers as the control group.

The baseline is the audience's share of revenue outside the campaign period. Lift is its spend above
that share during the campaign. Holidays, trends and other campaigns also affect the control group,
so their effects cancel out.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, sqrt, when

from tillhouse.feeds import ORDERS
from tillhouse.functions.columns import safe_divide, zero_fill_exprs
from tillhouse.functions.money import round_money, sum_money
from tillhouse.models.attribution import order_revenue, read_launched_campaigns
from tillhouse.operators.joins import join_periods
from tillhouse.plans.silver import read_silver
from tillhouse.session import materialize
from tillhouse.sources.archive import read_audiences


def audience_lifts(
    campaigns: DataFrame, audiences: DataFrame, revenue: DataFrame
) -> DataFrame:
    """Return each audience's total and estimated incremental revenue during its campaign.

    The standard error treats a customer's orders on different days as independent. The estimate is
    null if the control group has no revenue outside the campaign period.
    """
    by_customer_day = revenue.groupBy("customer_id", "day")
    customer_spend = materialize(
        by_customer_day.agg(sum_money("revenue").alias("spent"))
    )
    daily_spend = materialize(
        customer_spend.groupBy("day").agg(sum_money("spent").alias("spent"))
    )
    periods = materialize(campaigns.select("campaign_id", "start_date", "end_date"))
    period_totals = (
        join_periods(daily_spend, periods, "day", "start_date", "end_date")
        .groupBy("campaign_id")
        .agg(sum_money("spent").alias("all_during"))
    )
    members = materialize(
        audiences.select("campaign_id", "customer_id").dropna().distinct()
    )
    day, spent = col("day"), col("spent")
    is_running = day.between(col("start_date"), coalesce("end_date", day)).eqNullSafe(
        True
    )
    audience_stats = (
        members.join(periods, "campaign_id")
        .join(customer_spend, "customer_id")
        .groupBy("campaign_id")
        .agg(
            sum_money(when(is_running, spent)).alias("during"),
            sum_money(when(~is_running, spent)).alias("outside"),
            F.sum(when(is_running, spent * spent)).alias("variance_during"),
            F.sum(when(~is_running, spent * spent)).alias("variance_outside"),
        )
    )
    total_spend = daily_spend.agg(sum_money("spent")).first()[0] or 0.0
    control_outside = round_money(total_spend - col("all_during") - col("outside"))
    scale = safe_divide(col("all_during") - col("during"), control_outside)
    std_error = sqrt(col("variance_during") + scale * scale * col("variance_outside"))
    return (
        members.groupBy("campaign_id")
        .agg(count("*").alias("audience_size"))
        .join(periods, "campaign_id", "left_semi")
        .join(audience_stats, "campaign_id", "left")
        .join(period_totals, "campaign_id", "left")
        .withColumns(zero_fill_exprs([*audience_stats.columns[1:], "all_during"]))
        .select(
            "campaign_id",
            "audience_size",
            col("during").alias("audience_revenue"),
            round_money(col("during") - scale * col("outside")).alias("extra_revenue"),
            round_money(std_error).alias("standard_error"),
        )
    )


def campaign_audience_lift(
    spark: SparkSession, data_dir: str, rates: Mapping[str, float] | None = None
) -> DataFrame:
    """Estimate each campaign's incremental net revenue, using non-audience customers as control."""
    revenue = order_revenue(read_silver(spark, data_dir, ORDERS), rates)
    campaigns = read_launched_campaigns(spark, data_dir)
    return audience_lifts(campaigns, read_audiences(spark, data_dir), revenue)
