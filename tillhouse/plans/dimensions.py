"""Dimension tables of the star schema.

A full build assigns surrogate keys from 1 in code point order of the natural keys, so they depend
only on the set of ids. An incremental load preserves existing keys and numbers new members after
the maximum key, so that stored facts stay valid. There is no member for unknown ids.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    date_format,
    dayofmonth,
    lit,
    month,
    quarter,
    replace,
    weekday,
    weekofyear,
    year,
)

from tillhouse import feeds
from tillhouse.feeds import Feed
from tillhouse.functions.dates import date_key
from tillhouse.functions.money import round_money
from tillhouse.operators.ordering import number_rows
from tillhouse.plans.silver import read_silver
from tillhouse.sources.archive import DEFAULT_CUTOFF, split_at_cutoff
from tillhouse.sources.lake import INGESTED_AT, UPDATED_AT, Lake

DATE_DIMENSION = "dim_date"
CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2030, 12, 31)

_SATURDAY = 5


@dataclass(frozen=True)
class Dimension:
    """Definition of a dimension built from a silver table.

    ``members`` returns one row per natural key (``id``) with its attributes. ``measures`` lists the
    attributes used in fact calculations.
    """

    name: str
    feed: Feed
    id: str
    key: str
    members: Callable[[DataFrame], DataFrame]
    measures: tuple[str, ...] = ()

    def lookup_table(self, silver: DataFrame) -> DataFrame:
        """Return a full build's keys with only the columns facts need, for a much faster sort."""
        members = self.members(silver).select(self.id, *self.measures)
        return number_rows(members, [self.id], self.key)

    def rebuild(self, lake: Lake, silver: DataFrame) -> int:
        """Overwrite the dimension, reassigning surrogate keys, and return its row count."""
        dim_df = number_rows(self.members(silver), [self.id], self.key)
        return lake.gold(self.name).replace(lake.stamped(dim_df))

    def extend(self, lake: Lake, silver: DataFrame, **tags: int | str) -> int:
        """Append new members to the dimension and return its total row count.

        ``tags`` are added to the new rows as literal columns. Rows are committed in key order, so
        retrying an interrupted run assigns the same surrogate keys.
        """
        table = lake.gold(self.name)
        members = self.members(silver)
        max_key = 0
        if table.has_files():
            existing_df = table.read()
            max_key = existing_df.agg(F.max(self.key)).first()[0] or 0
            members = members.join(existing_df, self.id, "left_anti")
        new_members = number_rows(members, [self.id], self.key, start=max_key + 1)
        tagged_df = new_members.withColumns(
            {name: lit(value) for name, value in tags.items()}
        )
        return max_key + table.append_in_order(lake.stamped(tagged_df))


def _build_customers(silver: DataFrame) -> DataFrame:
    return silver.select(
        "customer_id",
        "first_name",
        "last_name",
        concat("first_name", lit(" "), "last_name").alias("full_name"),
        "email",
        "phone_number",
        "gender",
        "birth_date",
        "country",
        "loyalty_tier",
        "registration_date",
    )


def _build_products(silver: DataFrame) -> DataFrame:
    return silver.select(
        "product_id",
        "product_name",
        "category",
        "subcategory",
        "brand",
        "price",
        "cost",
        round_money(col("price") - col("cost")).alias("margin"),
        "launch_date",
        "is_active",
    )


def _build_stores(inventory: DataFrame) -> DataFrame:
    """Derive stores from the distinct ids in inventory, since there is no store feed."""
    store_num = replace("store_id", lit("STORE_"), lit(""))
    attrs = {
        "store_name": concat(lit("Store "), store_num),
        "store_type": lit("Physical"),
    }
    return inventory.select("store_id").distinct().withColumns(attrs)


def _build_campaigns(silver: DataFrame) -> DataFrame:
    return silver.select(*feeds.CAMPAIGNS.columns)


CUSTOMER = Dimension(
    "dim_customer", feeds.CUSTOMERS, "customer_id", "customer_key", _build_customers
)
PRODUCT = Dimension(
    "dim_product",
    feeds.PRODUCTS,
    "product_id",
    "product_key",
    _build_products,
    ("price", "cost"),
)
STORE = Dimension("dim_store", feeds.INVENTORY, "store_id", "store_key", _build_stores)
CAMPAIGN = Dimension(
    "dim_campaign", feeds.CAMPAIGNS, "campaign_id", "campaign_key", _build_campaigns
)
DIMENSIONS = (CUSTOMER, PRODUCT, STORE, CAMPAIGN)


def calendar(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build the date dimension from ``start`` to ``end``, inclusive.

    ``week_of_year`` is the ISO week while ``year`` is the calendar year, so 1 January can fall in
    week 53.
    """
    day = col("full_date")
    offsets = spark.range((end - start).days + 1, numPartitions=1)
    dates_df = offsets.select(
        date_add(lit(start), offsets.id.cast("int")).alias("full_date")
    )
    return dates_df.select(
        date_key(day).alias("date_key"),
        day,
        year(day).alias("year"),
        month(day).alias("month"),
        dayofmonth(day).alias("day"),
        quarter(day).alias("quarter"),
        date_format(day, "EEEE").alias("day_name"),
        date_format(day, "MMMM").alias("month_name"),
        weekofyear(day).alias("week_of_year"),
        (weekday(day) >= _SATURDAY).alias("is_weekend"),
    )


def publish_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    """Build a dimension, write it to a new lake and return it."""
    lake = Lake(spark)
    dimension.rebuild(lake, read_silver(spark, data_dir, dimension.feed))
    return lake.gold(dimension.name).read().drop(UPDATED_AT)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first delivered record with a dense surrogate key and full name."""
    return publish_dimension(spark, data_dir, CUSTOMER)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with a dense surrogate key and unit margin amount (null if cost is null)."""
    return publish_dimension(spark, data_dir, PRODUCT)


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stores in inventory. Ids sort as strings: ``STORE_10`` precedes ``STORE_2``."""
    return publish_dimension(spark, data_dir, STORE)


def dim_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all campaigns, regardless of status, with a dense surrogate key."""
    return publish_dimension(spark, data_dir, CAMPAIGN)


def stable_customer_keys(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return customer keys after two loads split at the cutoff. Existing keys are preserved."""
    lake = Lake(spark)
    batches = split_at_cutoff(
        read_silver(spark, data_dir, CUSTOMER.feed), cutoff, INGESTED_AT
    )
    for load_number, customers in enumerate(batches, start=1):
        CUSTOMER.extend(lake, customers, load_number=load_number)
    return (
        lake.gold(CUSTOMER.name)
        .read()
        .select("customer_id", "customer_key", "load_number")
    )
