"""Daily demand forecast: a per-category level multiplied by a shared weekday profile.

Both factors are recency-weighted medians. Medians minimise absolute error and are robust to holiday
peaks and outlier quantities. Fitting takes two aggregations over daily totals, regardless of the
number of categories.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    percentile,
    pmod,
    sequence,
)

from tillhouse.functions.columns import all_not_null, coalesce_zero, safe_divide
from tillhouse.models.registry import report_metrics
from tillhouse.reports.sales import read_priced_lines
from tillhouse.session import materialize
from tillhouse.sources.archive import DEFAULT_CUTOFF
from tillhouse.sources.lake import Lake

MODEL_NAME = "demand_forecast"
HORIZON_DAYS = 28
HALF_LIFE_DAYS = 56

# Weights are integers that decay exponentially from 2 to this power, down to a minimum of 1.
_TOP_WEIGHT_BITS = 40


def forecast_units(
    daily_units: DataFrame,
    horizon: int = HORIZON_DAYS,
    half_life: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast days 0 to ``horizon - 1`` from the ``units`` per ``category`` and ``day``.

    All negative day offsets are used for training, and missing days count as zero demand. A day's
    weight decays with a half-life of ``half_life`` days.
    """
    train_df = daily_units.filter(col("day") < 0)
    first_day = train_df.agg(F.min("day")).first()[0] or -1
    categories = train_df.select("category").distinct()
    history = (
        _expand_days(categories, first_day, -1)
        .join(train_df, ["category", "day"], "left")
        .withColumn("units", coalesce_zero("units"))
    )
    # Broadcast the weekday profile, which has at most seven rows.
    weekday_profile = broadcast(
        history.groupBy("weekday", "day")
        .agg(F.sum("units").alias("units"))
        .groupBy("weekday")
        .agg(_recency_weighted_median(col("units"), half_life).alias("usual_units"))
    )
    shares = (
        history.join(weekday_profile, "weekday")
        .groupBy("category")
        .agg(
            _recency_weighted_median(
                safe_divide("units", "usual_units"), half_life
            ).alias("share")
        )
    )
    forecast = coalesce_zero(col("share") * col("usual_units")).alias("forecast_units")
    future_df = _expand_days(shares, 0, horizon - 1).join(
        weekday_profile, "weekday", "left"
    )
    return future_df.select("category", "day", forecast)


def _expand_days(df: DataFrame, first_day: int, last_day: int) -> DataFrame:
    days = df.withColumn("day", explode(sequence(lit(first_day), lit(last_day))))
    return days.withColumn("weekday", pmod("day", lit(7)))


def _recency_weighted_median(value: Column, half_life: float) -> Column:
    weight = ceil(F.pow(2, greatest(_TOP_WEIGHT_BITS + col("day") / half_life, lit(0))))
    return percentile(value, 0.5, weight)


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Publish and return a four-week forecast starting at the cutoff, alongside actuals.

    The seasonal naive baseline repeats the last week before the cutoff. Total absolute error is
    reported for both the forecast and the baseline.
    """
    daily_units = materialize(
        read_priced_lines(spark, data_dir)
        .filter(all_not_null("transaction_date", "category") & (col("quantity") > 0))
        .groupBy("category", datediff("transaction_date", lit(cutoff)).alias("day"))
        .agg(F.sum("quantity").alias("units"))
    )
    backtest_df = (
        forecast_units(daily_units)
        .withColumn("model_day", col("day") % 7 - 7)
        .join(
            daily_units.toDF("category", "day", "actual"), ["category", "day"], "left"
        )
        .join(
            daily_units.toDF("category", "model_day", "baseline"),
            ["category", "model_day"],
            "left",
        )
        .select(
            "category",
            date_add(lit(cutoff), col("day")).alias("forecast_date"),
            coalesce_zero("actual").alias("actual_units"),
            coalesce_zero("baseline").alias("baseline_units"),
            "forecast_units",
        )
    )
    lake = Lake(spark, lake_root)
    published_df = lake.publish(lake.gold(MODEL_NAME), backtest_df)
    errors = [
        F.sum(F.abs(col(f"{method}_units") - col("actual_units"))).alias(
            f"{method}_error"
        )
        for method in ("forecast", "baseline")
    ]
    metrics = published_df.agg(
        F.sum("actual_units").alias("actual_units"), *errors
    ).first()
    report_metrics(lake, MODEL_NAME, metrics.asDict())
    return published_df
