"""Batch ingestion: validate uploaded CSV files and land their records in the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    get,
    lit,
    posexplode_outer,
    regexp_extract,
    size,
    to_date,
    when,
)

from tillhouse.feeds import BATCH_FEEDS, CUSTOMERS, LANDED_AT, Feed
from tillhouse.functions.columns import all_not_null
from tillhouse.functions.csv_text import get_field_by_name, split_fields, split_records
from tillhouse.operators.frames import union_all
from tillhouse.session import run_in_parallel, materialize
from tillhouse.sources.archive import read_uploads
from tillhouse.sources.lake import Lake
from tillhouse.sources.location import Location
from tillhouse.sources.table import Table


def parse_uploads(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse each file's ``content`` into one row per record, mapping fields by header name.

    Other input columns are preserved, and ``record_number`` starts at 1. ``malformed_record`` holds
    the raw text if a record's field count differs from its header's, and is null otherwise.
    """
    meta_cols = [name for name in files_df.columns if name != "content"]
    header, fields = col("header"), col("fields")
    return (
        files_df.select(*meta_cols, split_records(col("content")).alias("records"))
        .withColumn("header", split_fields(get("records", 0)))
        .select(
            *meta_cols,
            header,
            posexplode_outer("records").alias("record_number", "record"),
        )
        .filter(col("record_number") > 0)
        .withColumn("fields", split_fields(col("record")))
        .select(
            *meta_cols,
            "record_number",
            when(size(fields) != size(header), col("record")).alias("malformed_record"),
            *(
                get_field_by_name(name, header, fields).alias(name)
                for name in feed.columns
            ),
        )
    )


def malformed_records_table(lake: Lake, feed: Feed) -> Table:
    """Return the feed's quarantine table for records with the wrong number of fields."""
    return lake.table("rejects", f"malformed_{feed.table}")


def land_uploads(lake: Lake, feed: Feed, uploads_df: DataFrame) -> DataFrame:
    """Land the feed's uploads idempotently and return file and record counts per landing date."""
    files_df = uploads_df.filter(col("feed") == feed.name).select(
        "file_id", LANDED_AT, "content"
    )
    records_df = materialize(parse_uploads(files_df, feed))
    lake.raw.land_once(
        feed, _quarantine_malformed_records(lake, feed, records_df), "file_id"
    )

    is_file = col("record_number").isNull()
    is_malformed = col("malformed_record").isNotNull()
    has_landed = ~is_file & ~is_malformed
    return (
        union_all([files_df.select(LANDED_AT), records_df])
        .groupBy(lit(feed.name).alias("feed"), to_date(LANDED_AT).alias("landing_date"))
        .agg(
            count_if(is_file).alias("file_count"),
            count_if(has_landed).alias("landed_records"),
            count_if(is_malformed).alias("malformed_records"),
            count_if(has_landed & ~all_not_null(*feed.key)).alias("keyless_records"),
        )
    )


def store_upload_files(uploads_df: DataFrame, folder: Location) -> None:
    """Write each upload unchanged to its own file under ``landing_date=<date>/file_id=<id>/``."""
    files_df = uploads_df.select(
        to_date(LANDED_AT).alias("landing_date"), "file_id", "content"
    )
    writer = files_df.hint("rebalance", "file_id").write.partitionBy(
        "landing_date", "file_id"
    )
    writer.text(str(folder))


def read_upload_files(folder: Location) -> DataFrame:
    """Recursively read the upload files in a folder as ``file_id`` and ``content``."""
    files_df = folder.spark.read.text(
        str(folder), wholetext=True, recursiveFileLookup=True
    )
    file_id = regexp_extract(
        "_metadata.file_path", r"/file_id=(-?\d+)/[^/]+\z", 1
    ).cast("long")
    return files_df.select(file_id.alias("file_id"), col("value").alias("content"))


def _quarantine_malformed_records(
    lake: Lake, feed: Feed, records_df: DataFrame
) -> DataFrame:
    """Write malformed records to the quarantine table and return the well-formed ones."""
    is_malformed = col("malformed_record").isNotNull()
    key_cols = ["file_id", "record_number"]
    malformed_df = records_df.filter(is_malformed).select(*key_cols, "malformed_record")
    malformed_records_table(lake, feed).insert_new(
        malformed_df.hint("rebalance"), key_cols
    )
    return records_df.filter(~is_malformed)


def land_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the uploads of the four batch feeds in a new lake and return daily ingestion counts."""
    lake = Lake(spark)
    uploads_df = read_uploads(spark, data_dir)
    reports = run_in_parallel(
        spark, lambda feed: land_uploads(lake, feed, uploads_df), BATCH_FEEDS
    )
    return union_all(reports)


def read_csv_by_header(
    spark: SparkSession, data_dir: str, feed: Feed = CUSTOMERS
) -> DataFrame:
    """Write a feed's uploads as files and read back the well-formed records by header name."""
    lake = Lake(spark)
    folder = lake.root / "uploads" / feed.table
    store_upload_files(
        read_uploads(spark, data_dir).filter(col("feed") == feed.name), folder
    )
    records_df = materialize(parse_uploads(read_upload_files(folder), feed))
    return _quarantine_malformed_records(lake, feed, records_df).select(
        "file_id", *feed.columns
    )
