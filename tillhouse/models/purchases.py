"""Shared definition of a purchase for the customer models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.feeds import SALES
from tillhouse.functions.columns import all_not_null
from tillhouse.plans.silver import read_silver


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sales lines that have a customer ID and transaction date, excluding returns."""
    return (
        read_silver(spark, data_dir, SALES)
        .filter(all_not_null("customer_id", "transaction_date") & (col("quantity") > 0))
        .select("customer_id", "product_id", "transaction_date")
    )
