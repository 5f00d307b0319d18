"""Fact tables of the star schema, partitioned by year and month.

Each fact has exactly one row per silver row. A null or unmatched id produces a null foreign key,
and rows without a valid timestamp go to the partition whose year and month are null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import feeds
from tillhouse.feeds import Feed
from tillhouse.functions import measures
from tillhouse.functions.dates import date_key
from tillhouse.operators.joins import lookup
from tillhouse.plans.dimensions import CUSTOMER, PRODUCT, STORE, Dimension
from tillhouse.plans.silver import read_silver
from tillhouse.session import run_in_parallel
from tillhouse.sources.lake import Lake
from tillhouse.sources.table import Table


@dataclass(frozen=True)
class Fact:
    """Definition of a fact table built from a silver table.

    ``time`` is the silver column used to derive ``date_key`` and the two partition columns.
    ``columns`` lists the non-partition output columns, selected from the silver columns, dimension
    keys, ``date_key`` and ``measures``.
    """

    name: str
    feed: Feed
    time: str
    partition_by: tuple[str, str]
    dimensions: tuple[Dimension, ...]
    columns: tuple[str, ...]
    measures: Mapping[str, Callable[[], Column]] = field(default_factory=dict)

    def table(self, lake: Lake) -> Table:
        """Return the gold table for this fact."""
        return lake.gold(self.name, self.partition_by)

    def stored_dimensions(self, lake: Lake) -> list[DataFrame]:
        """Read this fact's dimension tables from the lake."""
        return [lake.gold(dimension.name).read() for dimension in self.dimensions]

    def with_measures(self, df: DataFrame) -> DataFrame:
        """Add this fact's measure columns."""
        return df.withColumns(
            {name: measure() for name, measure in self.measures.items()}
        )

    def build(self, silver_df: DataFrame, *dim_dfs: DataFrame) -> DataFrame:
        """Build fact rows from a silver table or stream and a table for each of ``dimensions``."""
        df = silver_df
        for dimension, dim_df in zip(self.dimensions, dim_dfs, strict=True):
            df = lookup(df, dim_df, dimension.id, [dimension.key, *dimension.measures])
        year, month = self.partition_by
        return (
            self.with_measures(df)
            .withColumn("date_key", date_key(self.time))
            .select(
                *self.columns,
                F.year(self.time).alias(year),
                F.month(self.time).alias(month),
            )
        )


SALES = Fact(
    name="fact_sales",
    feed=feeds.SALES,
    time="transaction_date",
    partition_by=("transaction_year", "transaction_month"),
    dimensions=(CUSTOMER, PRODUCT, STORE),
    columns=(
        "transaction_id",
        "order_id",
        "customer_key",
        "product_key",
        "store_key",
        "date_key",
        "quantity",
        "unit_price",
        "total_price",
        "gross_profit",
        "channel",
    ),
    measures={"gross_profit": measures.gross_profit},
)

ORDERS = Fact(
    name="fact_orders",
    feed=feeds.ORDERS,
    time="order_date",
    partition_by=("order_year", "order_month"),
    dimensions=(CUSTOMER,),
    columns=(
        "order_id",
        "customer_key",
        "date_key",
        "order_status",
        "channel",
        "total_amount",
        "discount_amount",
        "shipping_cost",
        "net_revenue",
        "payment_method",
        "currency",
    ),
    measures={"net_revenue": measures.net_revenue},
)

INVENTORY = Fact(
    name="fact_inventory",
    feed=feeds.INVENTORY,
    time="snapshot_date",
    partition_by=("snapshot_year", "snapshot_month"),
    dimensions=(PRODUCT, STORE),
    columns=(
        "product_key",
        "store_key",
        "date_key",
        "stock_on_hand",
        "stock_reserved",
        "stock_available",
        "reorder_level",
        "needs_reorder",
        "warehouse_id",
    ),
    measures={
        "stock_available": measures.stock_available,
        "needs_reorder": measures.needs_reorder,
    },
)

CLICKS = Fact(
    name="fact_clickstream",
    feed=feeds.CLICKS,
    time="occurred_at",
    partition_by=("event_year", "event_month"),
    dimensions=(PRODUCT,),
    columns=(
        "event_id",
        "session_id",
        "product_key",
        "date_key",
        "event_type",
        "page_url",
        "device_type",
        "geo_location",
    ),
)

FOOTFALL = Fact(
    name="fact_footfall",
    feed=feeds.FOOTFALL,
    time="occurred_at",
    partition_by=("event_year", "event_month"),
    dimensions=(STORE,),
    columns=(
        "event_id",
        "store_key",
        "date_key",
        "event_type",
        "customer_type",
        "sensor_id",
    ),
)

FACTS = (SALES, ORDERS, INVENTORY, CLICKS, FOOTFALL)


def derive_fact(spark: SparkSession, data_dir: str, fact: Fact) -> DataFrame:
    """Build fact rows, computing dimension keys from silver instead of reading them from a lake."""
    lookups = run_in_parallel(
        spark,
        lambda dimension: dimension.lookup_table(
            read_silver(spark, data_dir, dimension.feed)
        ),
        fact.dimensions,
    )
    return fact.build(read_silver(spark, data_dir, fact.feed), *lookups)


def publish_fact(spark: SparkSession, data_dir: str, fact: Fact) -> DataFrame:
    """Build a fact table, write it to a new lake and return it."""
    lake = Lake(spark)
    return lake.publish(fact.table(lake), derive_fact(spark, data_dir, fact))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales line items with customer, product and store keys and gross profit."""
    return publish_fact(spark, data_dir, SALES)


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all online orders, including cancelled ones, with customer key and net revenue."""
    return publish_fact(spark, data_dir, ORDERS)


def fact_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily inventory with product and store keys, available stock and a reorder flag."""
    return publish_fact(spark, data_dir, INVENTORY)


def fact_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all clickstream events with their product key, dated by event time."""
    return publish_fact(spark, data_dir, CLICKS)


def fact_footfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all door sensor events with their store key, dated by event time."""
    return publish_fact(spark, data_dir, FOOTFALL)
