"""Tables that track record updates, which the insert-only bronze layer ignores.

They read all complete raw rows instead of only the first record per key. Duplicates within one
delivery resolve to the record with the smallest field values, as in bronze.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct, timestamp_micros, unix_micros

from tillhouse.feeds import CUSTOMERS, LANDED_AT, ORDERS, PRODUCTS, Feed
from tillhouse.functions.parsing import parse_field
from tillhouse.operators.dedupe import first_per_key
from tillhouse.operators.history import build_scd2_history, compute_scd2_changes
from tillhouse.plans.silver import filter_complete_rows
from tillhouse.session import materialize
from tillhouse.sources.archive import DEFAULT_CUTOFF, read_deliveries, split_at_cutoff
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.lake import Lake

TRACKED_CUSTOMER_FIELDS = (
    "first_name",
    "last_name",
    "email",
    "phone_number",
    "country",
    "loyalty_tier",
)
TRACKED_PRODUCT_FIELDS = ("price", "cost", "is_active")
CURRENT_ORDER_FIELDS = (
    "customer_id",
    "order_status",
    "order_date",
    "total_amount",
    "discount_amount",
    "shipping_cost",
)


def build_snapshots(
    deliveries: DataFrame, feed: Feed, fields: Sequence[str]
) -> DataFrame:
    """Return the parsed fields per key and delivery, with the landing time as ``valid_from``."""
    deduplicated = first_per_key(
        filter_complete_rows(deliveries, feed),
        [*feed.key, LANDED_AT],
        [LANDED_AT, *feed.columns],
    )
    parsed_cols = [parse_field(feed.field(name)).alias(name) for name in fields]
    return deduplicated.select(
        *feed.key, *parsed_cols, col(LANDED_AT).alias("valid_from")
    )


def product_history_table(lake: Lake) -> KeyedTable:
    """Return the SCD Type 2 table of product versions."""
    schema = (
        "product_id string, version int, price double, cost double, is_active boolean, "
        "valid_from timestamp, valid_to timestamp, is_current boolean"
    )
    return lake.current("product_history", ["product_id", "version"], schema)


def merge_product_history(lake: Lake, deliveries: DataFrame) -> None:
    """Merge catalog deliveries into the history table, idempotently and in any order.

    A backfill can turn later deliveries into changes, even those that were no-ops when first
    merged. So deliveries are retained and replayed from the batch's earliest landing time onward.
    """
    incoming = materialize(filter_complete_rows(deliveries, PRODUCTS))
    earliest_micros = incoming.agg(unix_micros(F.min(LANDED_AT))).first()[0]
    since = timestamp_micros(lit(earliest_micros).cast("long"))
    log_table = lake.table("tallies", "product_deliveries")
    log_table.append(incoming)
    keys = incoming.select("product_id").distinct()
    replay = (
        log_table.read()
        .filter(col(LANDED_AT) >= since)
        .join(keys, "product_id", "left_semi")
    )
    snapshots = build_snapshots(replay, PRODUCTS, TRACKED_PRODUCT_FIELDS)
    table = product_history_table(lake)
    existing = table.read(matching=keys)
    table.upsert(
        *compute_scd2_changes(
            existing, snapshots, since, "product_id", TRACKED_PRODUCT_FIELDS
        )
    )


def current_orders(lake: Lake) -> KeyedTable:
    """Return the table of each order's latest state. Raw fields in ``_delivered`` break ties."""
    schema = (
        "order_id string, customer_id string, order_status string, order_date timestamp, "
        "total_amount double, discount_amount double, shipping_cost double, "
        "first_landed_at timestamp, last_landed_at timestamp, _delivered array<string>"
    )
    return lake.current("orders", ["order_id"], schema)


def upsert_orders(lake: Lake, deliveries: DataFrame) -> None:
    """Upsert order records idempotently, regardless of arrival order.

    The latest record for each order wins; ties go to the one with the smallest field values.
    """
    incoming = filter_complete_rows(deliveries, ORDERS).select(
        "order_id",
        col(LANDED_AT).alias("first_landed_at"),
        col(LANDED_AT).alias("last_landed_at"),
        array(*ORDERS.columns).alias("_delivered"),
    )
    table = current_orders(lake)
    existing = table.read(matching=deliveries.select("order_id").distinct())
    sort_key = struct((-unix_micros("last_landed_at")).alias("age"), "_delivered")
    raw = {
        name: col("_delivered")[ORDERS.columns.index(name)]
        for name in CURRENT_ORDER_FIELDS
    }
    table.upsert(
        incoming.unionByName(existing.select(*incoming.columns))
        .groupBy("order_id")
        .agg(
            F.min(sort_key)["_delivered"].alias("_delivered"),
            F.min("first_landed_at").alias("first_landed_at"),
            F.max("last_landed_at").alias("last_landed_at"),
        )
        .withColumns(raw)
        .withColumns(
            {name: parse_field(ORDERS.field(name)) for name in CURRENT_ORDER_FIELDS}
        )
    )


def customer_history_scd2(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish and return the SCD Type 2 history of customer name, contacts, country and tier."""
    lake = Lake(spark, lake_root)
    deliveries = read_deliveries(spark, data_dir, CUSTOMERS)
    snapshots = build_snapshots(deliveries, CUSTOMERS, TRACKED_CUSTOMER_FIELDS)
    history = build_scd2_history(snapshots, "customer_id", TRACKED_CUSTOMER_FIELDS)
    return lake.publish(lake.gold("customer_history"), history)


def product_history_merge(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Build SCD Type 2 history of price, cost and active flag in two batches split at the cutoff."""
    lake = Lake(spark)
    for deliveries in split_at_cutoff(
        read_deliveries(spark, data_dir, PRODUCTS), cutoff
    ):
        merge_product_history(lake, deliveries)
    return product_history_table(lake).read()


def orders_latest_upsert(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each order's latest state, upserted in two batches split at the cutoff."""
    lake = Lake(spark)
    for deliveries in split_at_cutoff(read_deliveries(spark, data_dir, ORDERS), cutoff):
        upsert_orders(lake, deliveries)
    return current_orders(lake).read().drop("_delivered")
