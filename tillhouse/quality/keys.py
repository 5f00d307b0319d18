"""Key audits: duplicate keys, bronze merge outcomes and referential integrity."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    to_date,
    when,
)

from tillhouse import feeds
from tillhouse.feeds import LANDED_AT, Feed
from tillhouse.functions.columns import all_not_null
from tillhouse.operators.dedupe import find_candidate_duplicates
from tillhouse.operators.frames import literal_dataframe, union_all
from tillhouse.plans.bronze import normalised_key_fields
from tillhouse.plans.silver import read_silver
from tillhouse.session import run_in_parallel, materialize
from tillhouse.sources.archive import read_deliveries

# The parent feed that each foreign key references.
PARENT_FEEDS = {
    "customer_id": feeds.CUSTOMERS,
    "product_id": feeds.PRODUCTS,
    "store_id": feeds.INVENTORY,
    "order_id": feeds.ORDERS,
}
# Foreign keys per feed. A sale's order_id is excluded because in-store sales have no order.
FOREIGN_KEYS = {
    feeds.SALES: ("customer_id", "product_id", "store_id"),
    feeds.ORDERS: ("customer_id",),
    feeds.INVENTORY: ("product_id",),
    feeds.ORDER_EVENTS: ("order_id", "customer_id"),
    feeds.CLICKS: ("product_id",),
    feeds.FOOTFALL: ("store_id", "customer_id"),
}

# Sized for the widest key, inventory's composite key; other feeds leave the last two null.
_KEY_COLUMNS = ("record_id", "store_id", "snapshot_date")


def to_keyed_records(deliveries_df: DataFrame, feed: Feed) -> DataFrame:
    """Project raw rows to a common schema with ``key`` (null if incomplete) and ``fields``."""
    parts = list(normalised_key_fields(feed).values())
    parts += [lit(None).cast("string")] * (len(_KEY_COLUMNS) - len(parts))
    key = struct(
        *(part.alias(name) for part, name in zip(parts, _KEY_COLUMNS, strict=True))
    )
    return deliveries_df.select(
        lit(feed.name).alias("feed"),
        when(all_not_null(*feed.key), key).alias("key"),
        LANDED_AT,
        array(*feed.columns).alias("fields"),
    )


def find_duplicate_keys(records_df: DataFrame) -> DataFrame:
    """Return the keys with two or more rows. ``versions`` is 1 if they are exact duplicates.

    Most keys are unique, so hashes are counted first and only candidate duplicates are compared.
    """
    return (
        find_candidate_duplicates(
            records_df.filter(col("key").isNotNull()), ["feed", "key"]
        )
        .groupBy("feed", "key")
        .agg(
            count("*").alias("copies"),
            count_distinct(LANDED_AT).alias("deliveries"),
            count_distinct("fields").alias("versions"),
            F.min(LANDED_AT).alias("first_landed_at"),
            F.max(LANDED_AT).alias("last_landed_at"),
        )
        .filter(col("copies") > 1)
        .select(
            "feed",
            "key.*",
            "copies",
            "deliveries",
            "versions",
            "first_landed_at",
            "last_landed_at",
        )
    )


def summarize_merge_outcomes(records_df: DataFrame) -> DataFrame:
    """Count rows by their outcome in an insert-only merge, per feed and landing date.

    Only rows with duplicate keys need to be compared with the earliest record for their key.
    """
    landing_date = to_date(LANDED_AT).alias("landing_date")
    earliest_df = materialize(
        records_df.filter(col("key").isNotNull())
        .groupBy("feed", "key")
        .agg(
            F.min(struct(LANDED_AT, "fields")).alias("first"),
            count("*").alias("copies"),
        )
        .select(
            "feed",
            f"first.{LANDED_AT}",
            when(col("copies") > 1, struct("key", "first.fields")).alias("resent"),
        )
    )
    duplicate_keys_df = earliest_df.filter(col("resent").isNotNull()).select(
        "feed", "resent.key", col("resent.fields").alias("first_fields")
    )
    source_df = records_df.join(duplicate_keys_df, ["feed", "key"], "left").select(
        "feed",
        landing_date,
        col("key").isNull().alias("is_keyless"),
        (col("fields") != col("first_fields")).alias("is_changed"),
    )
    source_rows = count("is_keyless")
    inserted_rows = count("is_first")
    null_key_rows = count_if("is_keyless")
    changed_rows = count_if("is_changed")
    return (
        union_all(
            [
                source_df,
                earliest_df.select("feed", landing_date, lit(True).alias("is_first")),
            ]
        )
        .groupBy("feed", "landing_date")
        .agg(
            source_rows.alias("offered_rows"),
            inserted_rows.alias("inserted_rows"),
            null_key_rows.alias("keyless_rows"),
            (source_rows - inserted_rows - null_key_rows - changed_rows).alias(
                "repeated_rows"
            ),
            changed_rows.alias("changed_rows"),
        )
    )


def build_orphan_report(silver_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count rows whose foreign key is null or missing from the parent feed, per feed and field.

    Rows are pre-aggregated by id before the join, so a hot key is looked up only once.
    """
    fk_fields = [
        (feed.name, name) for feed, names in FOREIGN_KEYS.items() for name in names
    ]
    fk_values_df = union_all(
        silver_dfs[feed]
        .unpivot([], list(names), "field", "id")
        .withColumn("feed", lit(feed.name))
        for feed, names in FOREIGN_KEYS.items()
    )
    parent_ids_df = union_all(
        silver_dfs[parent_feed].select(lit(name).alias("field"), col(name).alias("id"))
        for name, parent_feed in PARENT_FEEDS.items()
    )
    fk_counts_df = (
        fk_values_df.groupBy("feed", "field", "id")
        .count()
        .join(
            parent_ids_df.distinct().withColumn("is_known", lit(True)),
            ["field", "id"],
            "left",
        )
    )
    fk_fields_df = literal_dataframe(
        fk_values_df.sparkSession, "feed string, field string", fk_fields
    )
    is_orphan = col("id").isNotNull() & col("is_known").isNull()
    return (
        union_all([fk_counts_df, fk_fields_df.withColumn("count", lit(0))])
        .groupBy("feed", "field")
        .agg(
            F.sum("count").alias("total_rows"),
            F.sum(when(col("id").isNull(), col("count")).otherwise(0)).alias(
                "null_rows"
            ),
            F.sum(when(is_orphan, col("count")).otherwise(0)).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_ids"),
        )
    )


def _read_all_keyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_all(
        to_keyed_records(read_deliveries(spark, data_dir, feed), feed)
        for feed in feeds.FEEDS
    )


def audit_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in every feed, distinguishing exact duplicates from conflicts."""

    def audit_feed(feed: Feed) -> DataFrame:
        return find_duplicate_keys(
            to_keyed_records(read_deliveries(spark, data_dir, feed), feed)
        )

    return union_all(run_in_parallel(spark, audit_feed, feeds.FEEDS))


def merge_outcomes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all raw rows as inserts, null keys, exact duplicates or updates that bronze drops."""
    return summarize_merge_outcomes(_read_all_keyed_records(spark, data_dir))


def audit_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver rows that reference a nonexistent customer, product, store or order."""
    audit_feeds = {*PARENT_FEEDS.values(), *FOREIGN_KEYS}
    return build_orphan_report(
        {feed: read_silver(spark, data_dir, feed) for feed in audit_feeds}
    )
