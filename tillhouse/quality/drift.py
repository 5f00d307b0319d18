"""Detect schema drift: added, dropped or reordered fields that a declared schema would hide."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_repeat,
    array_sort,
    coalesce,
    col,
    count,
    create_map,
    explode,
    forall,
    isnotnull,
    lit,
    map_keys,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.feeds import API_FEEDS, BATCH_FEEDS, EVENT_FEEDS, FEEDS, LANDED_AT, Feed
from tillhouse.functions.csv_text import first_record, split_fields
from tillhouse.functions.json_text import parse_object
from tillhouse.plans.pulls import HTTP_OK
from tillhouse.session import materialize
from tillhouse.sources.archive import read_responses, read_uploads


def extract_upload_field_names(uploads_df: DataFrame) -> DataFrame:
    """Extract the field ``names`` from each CSV upload that has a header."""
    header = first_record(col("content"))
    return uploads_df.filter(_is_from_feeds(BATCH_FEEDS) & header.isNotNull()).select(
        "feed", col(LANDED_AT).alias("seen_at"), split_fields(header).alias("names")
    )


def extract_response_field_names(responses_df: DataFrame) -> DataFrame:
    """Extract the field ``names`` from each record of a valid API response, regardless of page."""
    schema = StructType.fromDDL("data array<map<string, string>>")
    return (
        responses_df.filter(
            _is_from_feeds(API_FEEDS + EVENT_FEEDS) & (col("http_status") == HTTP_OK)
        )
        .withColumn(
            "records", explode(array(parse_object(col("body"), schema)["data"]))
        )
        .filter(forall("records", isnotnull))
        .select(
            "feed",
            col("fetched_at").alias("seen_at"),
            explode("records").alias("record"),
        )
        .select("feed", "seen_at", array_sort(map_keys("record")).alias("names"))
    )


def detect_schema_drift(payloads_df: DataFrame) -> DataFrame:
    """Return each difference between the payloads' field ``names`` and the feed's declared schema.

    Payloads are first aggregated by distinct schema. Field order is checked only for CSV feeds.
    """
    seen_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    non_null_names = transform("names", lambda name: coalesce(name, lit("")))
    schemas_df = materialize(
        payloads_df.withColumns(
            {"first_seen": col("seen_at"), "last_seen": col("seen_at")}
        )
        .groupBy("feed", array_distinct(non_null_names).alias("names"))
        .agg(count("*").alias("payloads"), *seen_aggs)
    )
    actual = col("names")
    expected = coalesce(
        *(when(_is_from_feeds((feed,)), lit(feed.columns)) for feed in FEEDS)
    )
    order_matches = array_intersect(actual, expected) == array_intersect(
        expected, actual
    )
    reordered_flag = (_is_from_feeds(BATCH_FEEDS) & ~order_matches).cast("int")
    fields_by_drift_type = create_map(
        *(lit("unknown_field"), array_except(actual, expected)),
        *(lit("absent_field"), array_except(expected, actual)),
        *(lit("reordered"), array_repeat(lit(None).cast("string"), reordered_flag)),
    )
    feed_totals_df = schemas_df.groupBy("feed").agg(
        F.sum("payloads").alias("checked_payloads")
    )
    return (
        schemas_df.select("*", explode(fields_by_drift_type).alias("drift", "fields"))
        .withColumn("field", explode("fields"))
        .groupBy("feed", "drift", "field")
        .agg(F.sum("payloads").alias("payloads"), *seen_aggs)
        .join(feed_totals_df, "feed")
        .select(
            "feed",
            "drift",
            "field",
            "payloads",
            "checked_payloads",
            "first_seen",
            "last_seen",
        )
    )


def _is_from_feeds(feeds: tuple[Feed, ...]) -> Column:
    return col("feed").isin([feed.name for feed in feeds])


def audit_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown, absent and reordered fields in each feed's uploads and API responses."""
    headers_df = extract_upload_field_names(read_uploads(spark, data_dir))
    return detect_schema_drift(
        headers_df.unionByName(
            extract_response_field_names(read_responses(spark, data_dir))
        )
    )
