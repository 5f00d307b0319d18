"""Readers for archives, which store each delivered dataset as a ``<name>.parquet`` table.

Each feed's table has one row per delivered record, with its source fields as strings and its
landing timestamp. Three more tables hold unparsed payloads, and two hold the delivery log and
campaign audiences.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.feeds import LANDED_AT, Feed
from tillhouse.sources.lake import Lake
from tillhouse.sources.location import Location

RESPONSE_SCHEMA = (
    "response_id bigint, pull_id bigint, feed string, page int, fetched_at timestamp, "
    "http_status int, body string"
)
MESSAGE_SCHEMA = "message_id bigint, feed string, enqueued_at timestamp, body string"
UPLOAD_SCHEMA = "file_id bigint, feed string, landed_at timestamp, content string"
DELIVERY_LOG_SCHEMA = (
    "log_id bigint, feed string, scheduled_at timestamp, attempt int, status string"
)
AUDIENCE_SCHEMA = "contact_id bigint, campaign_id string, customer_id string"

# Default split date for jobs that run in two stages or hold out recent data.
DEFAULT_CUTOFF = date(2026, 3, 1)


def read_deliveries(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's delivered records from an archive, falling back to the lake's raw zone."""
    lake = Lake(spark, data_dir)
    archive_path = lake.root / f"{feed.name}.parquet"
    if not archive_path.exists() and lake.raw.root.exists():
        return lake.raw.read(feed)
    return spark.read.schema(feed.delivery_schema).parquet(str(archive_path))


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the HTTP responses from polling the JSON feeds."""
    return _read_table(spark, data_dir, "api_responses", RESPONSE_SCHEMA)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages pushed through real-time ingestion."""
    return _read_table(spark, data_dir, "event_messages", MESSAGE_SCHEMA)


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV files uploaded for the batch feeds."""
    return _read_table(spark, data_dir, "batch_files", UPLOAD_SCHEMA)


def read_delivery_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scheduler's log of delivery attempts, including empty deliveries."""
    return _read_table(spark, data_dir, "delivery_log", DELIVERY_LOG_SCHEMA)


def read_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customers listed as reached by each campaign."""
    return _read_table(spark, data_dir, "campaign_audiences", AUDIENCE_SCHEMA)


def split_at_cutoff(
    df: DataFrame, cutoff: date, time_col: str = LANDED_AT
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows before the cutoff date and rows on or after it."""
    return df.filter(col(time_col) < cutoff), df.filter(col(time_col) >= cutoff)


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(
        str(Location.of(spark, data_dir) / f"{name}.parquet")
    )
