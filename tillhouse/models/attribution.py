"""Attribute incremental order revenue to overlapping campaigns.

Orders carry no campaign ID, so lift is inferred from changes in daily revenue as campaigns start
and end. Daily revenue (zero on days without orders) is regressed on weekday, trend and active
campaigns. Campaigns can outnumber days, so Bayesian ridge regression shrinks the effects toward
zero, with the penalty estimated from the data, and provides standard errors. A campaign is
confounded with any holiday it coincides with; ``tillhouse.models.audiences`` can separate the two,
given each campaign's audience list.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.errors import UnsupportedOperationException
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    get,
    lag,
    least,
    lit,
    percent_rank,
    sequence,
    struct,
    to_date,
    unix_date,
    weekday,
    when,
)

from tillhouse.feeds import CAMPAIGNS, ORDERS
from tillhouse.functions.columns import coalesce_zero, safe_divide
from tillhouse.functions.measures import net_revenue
from tillhouse.functions.money import round_money, sum_money
from tillhouse.functions.parsing import upper_label
from tillhouse.labels import CANCELLED, DRAFT
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import join_periods
from tillhouse.operators.ordering import number_rows
from tillhouse.plans.silver import read_silver
from tillhouse.session import materialize
from tillhouse.sources.archive import read_deliveries

CLOSED_AFTER_DAYS = 90

_PERIOD_COLUMNS = ["start_date", "last_date"]
# Effect kinds, in feature vector order. The first calendar feature is the trend.
_CALENDAR, _LEVEL, _LIFT = range(3)
# Bounds on the ridge penalty (noise variance / effect variance). Level effects use the minimum.
_LEAST_SHRINKAGE, _MOST_SHRINKAGE = 1e-6, 1e3
_SHRINKAGE_UPDATES = 5


def order_revenue(
    orders: DataFrame, rates: Mapping[str, float] | None = None
) -> DataFrame:
    """Return ``customer_id``, ``day`` and ``revenue`` for each silver order with an order date.

    Revenue is net of discount and shipping, and zero for cancelled orders. ``rates`` maps
    currencies to exchange rates; amounts in other currencies are left unconverted.
    """
    rate = lit(1.0)
    for currency, factor in (rates or {}).items():
        rate = when(upper_label("currency") == currency, factor).otherwise(rate)
    revenue = when(col("order_status") != CANCELLED, net_revenue() * rate)
    return orders.filter(col("order_date").isNotNull()).select(
        "customer_id",
        to_date("order_date").alias("day"),
        coalesce_zero(revenue).alias("revenue"),
    )


def attribute_revenue(
    campaigns: DataFrame, revenue: DataFrame, closed_after_days: int = CLOSED_AFTER_DAYS
) -> DataFrame:
    """Estimate each campaign's incremental ``order_revenue`` over its active trading days.

    The estimate is zero for a campaign active on no trading days, and null for one active on all
    of them, as it has no baseline. Campaigns with the same period split their lift evenly.

    A gap of more than ``closed_after_days`` between orders is treated as a shop closure or an
    outlier date. All orders are still included, but days in the gap are not trading days, and the
    trading periods on either side each get their own intercept.
    """
    days = materialize(_trading_days(revenue, closed_after_days))
    day_count, last_day = days.agg(count("*"), F.max(unix_date("day"))).first()
    last_date = least("end_date", date_from_unix_date(lit(last_day)))
    campaigns = materialize(campaigns.withColumn("last_date", last_date))
    periods = campaigns.groupBy(*_PERIOD_COLUMNS).agg(count("*").alias("campaigns"))
    period_days = join_periods(days.select("day"), periods, "day", *_PERIOD_COLUMNS)
    lifts = _fit_lifts(days, day_count, period_days)

    active_days = coalesce_zero("days").cast("int")
    scale = when(active_days < day_count, active_days / col("campaigns"))
    extra_revenue = when(active_days == 0, 0.0).otherwise(
        round_money(col("effect") * scale)
    )
    return campaigns.join(lifts, _PERIOD_COLUMNS, "left").select(
        "campaign_id",
        "channel",
        "budget",
        active_days.alias("active_days"),
        extra_revenue.alias("extra_revenue"),
        round_money(col("error") * scale).alias("standard_error"),
        safe_divide(extra_revenue, "budget").alias("extra_revenue_per_budget"),
    )


def _trading_days(revenue: DataFrame, closed_after_days: int) -> DataFrame:
    """Aggregate ``revenue`` by ``day``, zero-filling gaps within each trading period (``spell``).

    ``trend`` rises linearly from -0.5 to 0.5 across all trading days.
    """
    # A single-partition window is safe here: there is at most one row per calendar day.
    day_window = Window.partitionBy(lit(0)).orderBy("day")
    prev_day = lag("day").over(day_window)
    is_same_period = coalesce(
        datediff("day", prev_day) <= closed_after_days, lit(False)
    )
    return (
        revenue.groupBy("day")
        .agg(sum_money("revenue").alias("revenue"))
        .withColumn("since", when(is_same_period, date_add(prev_day, 1)))
        .withColumn("spell", count_if(col("since").isNull()).over(day_window))
        .withColumn("filled", explode(sequence(coalesce("since", "day"), "day")))
        .withColumn(
            "revenue", coalesce_zero(when(col("filled") == col("day"), col("revenue")))
        )
        .select(col("filled").alias("day"), "spell", "revenue")
        .withColumn("trend", percent_rank().over(day_window) - 0.5)
    )


def _fit_lifts(days: DataFrame, day_count: int, period_days: DataFrame) -> DataFrame:
    """Return ``campaigns``, ``days``, fitted daily ``effect`` and standard ``error`` per period."""
    term_columns = ["kind", "number", *_PERIOD_COLUMNS, "campaigns"]
    weekdays = days.select(
        "day", lit(_CALENDAR).alias("kind"), weekday("day").alias("number")
    )
    levels = days.select("day", lit(_LEVEL).alias("kind"), col("spell").alias("number"))
    active_terms = union_all(
        [weekdays, levels, period_days.withColumn("kind", lit(_LIFT))]
    )
    active_terms = materialize(
        active_terms.select("day", struct(*term_columns).alias("term"))
    )
    terms = active_terms.groupBy("term").agg(count("*").alias("days"))
    terms = number_rows(terms, ["term"], "feature").withColumn("kind", col("term.kind"))
    counts = dict(terms.groupBy("kind").count().collect())

    estimates = []
    if _LIFT in counts:
        name = col("feature").cast("string")
        daily_terms = active_terms.join(terms, "term").groupBy("day")
        daily_terms = daily_terms.agg(collect_list(name).alias("terms"))
        # Encode the ridge penalty as a one-hot, zero-revenue pseudo-observation per feature.
        penalty_rows = terms.select(
            "kind", array(name).alias("terms"), lit(0.0).alias("trend")
        )
        trend_penalty_row = penalty_rows.limit(1).withColumns(
            {"kind": lit(_CALENDAR), "terms": F.slice("terms", 1, 0), "trend": lit(1.0)}
        )
        train_df = union_all(
            [days.join(daily_terms, "day"), penalty_rows, trend_penalty_row]
        )
        kinds = [
            _CALENDAR,
            *(kind for kind in sorted(counts) for _ in range(counts[kind])),
        ]
        estimates = _fit_bayesian_ridge(
            train_df.fillna({"revenue": 0.0}), kinds, day_count
        )
    schema = "feature long, effect double, error double"
    estimates_df = days.sparkSession.createDataFrame(estimates, schema)
    lifts = terms.filter(col("kind") == _LIFT).join(estimates_df, "feature")
    return lifts.select("term.*", "days", "effect", "error")


def _fit_bayesian_ridge(
    train_df: DataFrame, kinds: list[int], day_count: int
) -> list[tuple]:
    """Fit a Bayesian ridge regression, estimating the shrinkage with MacKay updates.

    Return (index, coefficient, standard error) for each feature. MLlib does not provide standard
    errors beyond 4,096 features. In that case they are null and the initial shrinkage is used.
    """
    vocabulary = [str(feature) for feature in range(1, len(kinds))]
    encoded = CountVectorizerModel.from_vocabulary(
        vocabulary, "terms", "flags"
    ).transform(train_df)
    encoded = VectorAssembler(
        inputCols=["trend", "flags"], outputCol="features"
    ).transform(encoded)
    encoded = materialize(
        encoded.select("kind", "features", "revenue").hint("rebalance")
    )
    shrinkage = [1.0, _LEAST_SHRINKAGE, 1.0]
    for _ in range(_SHRINKAGE_UPDATES + 1):
        weight = coalesce(get(lit(shrinkage), "kind"), lit(1.0))
        regression = LinearRegression(
            labelCol="revenue", weightCol="weight", fitIntercept=False
        )
        model = regression.fit(encoded.withColumn("weight", weight))
        coefficients = model.coefficients.toArray().tolist()
        try:
            std_errors = model.summary.coefficientStandardErrors
        except UnsupportedOperationException:
            std_errors = [None] * len(kinds)
            break
        total_weight = day_count + sum(shrinkage[kind] for kind in kinds)
        noise_var = model.summary.meanSquaredError * total_weight / day_count
        for kind in (_CALENDAR, _LIFT):
            indices = [
                i for i, feature_kind in enumerate(kinds) if feature_kind == kind
            ]
            scaled_dof = sum(
                noise_var - shrinkage[kind] * std_errors[i] ** 2 for i in indices
            )
            squared_norm = math.fsum(coefficients[i] ** 2 for i in indices)
            new_shrinkage = (
                scaled_dof / squared_norm if squared_norm else _MOST_SHRINKAGE
            )
            shrinkage[kind] = min(
                _MOST_SHRINKAGE, max(100 * _LEAST_SHRINKAGE, new_shrinkage)
            )
    return list(zip(range(len(kinds)), coefficients, std_errors, strict=True))


def read_launched_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read silver campaigns, setting ``start_date`` to null for those that never left draft."""
    launch_flags = (
        read_deliveries(spark, data_dir, CAMPAIGNS)
        .groupBy("campaign_id")
        .agg(bool_or(upper_label("status") != DRAFT).alias("was_launched"))
    )
    return (
        read_silver(spark, data_dir, CAMPAIGNS)
        .join(launch_flags, "campaign_id", "left")
        .withColumn("start_date", when(col("was_launched"), col("start_date")))
    )


def campaign_attribution(
    spark: SparkSession,
    data_dir: str,
    rates: Mapping[str, float] | None = None,
    closed_after_days: int = CLOSED_AFTER_DAYS,
) -> DataFrame:
    """Estimate each campaign's incremental net revenue from changes in daily revenue."""
    revenue = order_revenue(read_silver(spark, data_dir, ORDERS), rates)
    return attribute_revenue(
        read_launched_campaigns(spark, data_dir), revenue, closed_after_days
    )
