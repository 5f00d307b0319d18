"""Tests for the reports' physical plans: data scanned and skew handling."""

import re

import pytest
from pyspark.sql.functions import col, count, when, xxhash64

from tests.support import make_dataframe, make_record, settings
from tillhouse.feeds import PRODUCTS
from tillhouse.jobs import JOBS
from tillhouse.operators import dedupe, joins
from tillhouse.plans.bronze import deduplicate_deliveries

# Disable auto-broadcast and lower the AQE thresholds so a few thousand rows count as skewed.
LARGE_DATA_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def lines(spark):
    """Return skewed sales lines where one product accounts for a third of the rows."""
    product_id = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500).cast("string")
    return spark.range(30_000, numPartitions=8).select(
        product_id.alias("product_id"), xxhash64("id").alias("payload")
    )


def uses_skew_join(df):
    df.collect()
    return "skew=true" in get_executed_plan(df)


def test_lookup_uses_skew_join_after_deduplication(spark, lines):
    catalog_df = make_dataframe(
        spark, PRODUCTS, [make_record(PRODUCTS, product_id=str(n)) for n in range(500)]
    )
    with settings(spark, LARGE_DATA_CONF):
        priced_df = joins.lookup(
            lines, deduplicate_deliveries(catalog_df, PRODUCTS), "product_id", ["price"]
        )
        assert uses_skew_join(priced_df)


def test_lookup_uses_skew_join_for_null_keys_and_preserves_all_rows(spark):
    product_id = when(col("id") % 3 > 0, col("id"))
    lines_df = spark.range(30_000, numPartitions=8).withColumn("product_id", product_id)
    catalog_df = spark.range(30_000).selectExpr("id AS product_id", "1 AS price")
    with settings(spark, LARGE_DATA_CONF):
        priced_df = joins.lookup(lines_df, catalog_df, "product_id", ["price"])
        assert uses_skew_join(priced_df)
        assert tuple(priced_df.agg(count("*"), count("price")).first()) == (
            30_000,
            20_000,
        )


def test_join_summary_uses_skew_join_where_plain_join_does_not(spark, lines):
    summary_df = lines.groupBy("product_id").count()
    with settings(spark, LARGE_DATA_CONF):
        assert not uses_skew_join(lines.join(summary_df, "product_id"))
        joined_df = joins.join_summary(lines, summary_df, ["product_id"])
        assert uses_skew_join(joined_df.groupBy("product_id", "count").max("payload"))


def test_top_per_group_applies_limit_before_shuffle(lines):
    plan = get_executed_plan(
        dedupe.top_per_group(lines, ["product_id"], ["payload"], 3, "rank")
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_bloom_filter_prunes_nearly_all_unmatched_keys(spark):
    candidate_count = joins.apply_bloom_filter(
        spark.range(2_000_000), spark.range(100_000), ["id"]
    ).count()
    assert 100_000 <= candidate_count < 100_100


@pytest.mark.parametrize(
    "job",
    [
        "fact_sales",
        "product_abc_classes",
        "customer_rfm_scores",
        "daily_sales_trend",
        "campaign_period_revenue",
        "sales_profit_as_of",
        "store_visit_dwell",
        "click_funnel",
        "land_order_pages",
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_global_windows(
    spark, archives, monkeypatch, job
):
    plans, df_class = [], type(spark.range(1))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget

    def with_plan_capture(action):
        return lambda df: plans.append(get_executed_plan(df)) or action(df)

    monkeypatch.setattr(df_class, "checkpoint", with_plan_capture(checkpoint))
    monkeypatch.setattr(df_class, "write", property(with_plan_capture(write)))
    plans.append(get_executed_plan(JOBS[job](spark, archives["awkward"])))
    for plan in plans:
        assert not re.search(
            "Python|InPandas|InArrow|Cartesian|NestedLoop|SinglePartition", plan
        )
