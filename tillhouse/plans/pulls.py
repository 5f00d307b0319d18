"""Extract records from the API responses of polled feeds and land them in the raw zone.

A response is valid if its status is 200 and its body is a JSON object whose ``data`` is an array
of objects. If a page was fetched more than once, the first valid response is used. A pull covers
page 1 through the first empty page or the page limit. It is all-or-nothing: if any of those pages
is missing, no records are landed. An event pull has a single envelope, which is treated as page 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    coalesce,
    col,
    collect_list,
    forall,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    struct,
    to_date,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tillhouse import feeds
from tillhouse.feeds import LANDED_AT, Feed, FieldType, IngestionRoute
from tillhouse.functions.json_text import parse_object
from tillhouse.functions.parsing import parse_field
from tillhouse.operators.frames import union_all
from tillhouse.session import run_in_parallel, materialize
from tillhouse.sources.archive import read_responses
from tillhouse.sources.lake import Lake
from tillhouse.sources.table import Table

MAX_PAGES = 10
HTTP_OK = 200

# For each event feed, the id column of the entity that its events refer to.
_ENTITY_ID_COLUMNS = {
    feeds.ORDER_EVENTS: "order_id",
    feeds.CLICKS: "session_id",
    feeds.FOOTFALL: "store_id",
}


def resolve_pagination(
    responses: DataFrame, feed: Feed, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Determine the page range of each of the feed's pulls and flag incomplete pulls.

    A complete pull has one row per ``page`` in range, with its ``records``. Its landing time is the
    fetch time of page 1. For an incomplete pull, ``failed_page`` is the first page without a valid
    response.
    """
    if feed.route is IngestionRoute.EVENTS:
        responses = responses.withColumn("page", lit(1))
        max_pages = 1
    # After aggregation, a pull has at most one row per page, plus one for all out-of-range pages.
    window = Window.partitionBy("pull_id")
    page, records = col("page"), col("records")
    last_page = coalesce(
        F.min(when(size(records) == 0, page)).over(window), lit(max_pages)
    )
    valid_pages = collect_list(when(records.isNotNull(), page)).over(window)
    missing_pages = array_except(sequence(lit(1), last_page), valid_pages)
    return (
        _select_first_valid_responses(responses, feed, max_pages)
        .withColumns(
            {
                LANDED_AT: F.min(when(page == 1, col("fetched_at"))).over(window),
                "last_page": last_page,
                "failed_page": array_min(missing_pages),
            }
        )
        .filter(col("failed_page").isNotNull() | (page <= col("last_page")))
        .select("pull_id", "page", LANDED_AT, "records", "failed_page")
    )


def explode_pages(pages: DataFrame) -> DataFrame:
    """Explode complete pulls into one row per record, with its 1-based ``position`` in the page."""
    return (
        pages.filter(col("failed_page").isNull())
        .select(
            "pull_id", "page", LANDED_AT, posexplode("records").alias("index", "record")
        )
        .select(
            "pull_id",
            "page",
            (col("index") + 1).alias("position"),
            LANDED_AT,
            "record.*",
        )
    )


def failed_pulls_table(lake: Lake, feed: Feed) -> Table:
    """Return the table of the feed's failed pulls and the page at which each failed."""
    return lake.table("rejects", f"failed_pulls_{feed.table}")


def land_pulls(lake: Lake, feed: Feed, responses: DataFrame) -> DataFrame:
    """Land complete pulls idempotently, record failed pulls and return the extracted records."""
    pages = materialize(resolve_pagination(responses, feed))
    failures = pages.filter(col("failed_page").isNotNull()).select(
        "pull_id", "failed_page"
    )
    failed_pulls_table(lake, feed).insert_new(failures.distinct(), failures.columns)
    records = explode_pages(pages)
    lake.raw.land_once(feed, records, "pull_id")
    return records.withColumn("landing_date", to_date(LANDED_AT))


def _select_first_valid_responses(
    responses: DataFrame, feed: Feed, max_pages: int
) -> DataFrame:
    """Return the first valid response for each pull and page, or nulls if there is none."""
    envelope_schema = StructType().add("data", ArrayType(feed.record_schema))
    body = when(col("http_status") == HTTP_OK, col("body"))
    page = when(col("page").between(1, max_pages), col("page"))
    valid_id = when(
        forall("records", lambda record: record.isNotNull()), col("response_id")
    )
    return (
        responses.filter(col("feed") == feed.name)
        .withColumn("records", parse_object(body, envelope_schema)["data"])
        .groupBy("pull_id", page.alias("page"))
        .agg(min_by(struct("fetched_at", "records"), valid_id).alias("counted"))
        .select("pull_id", "page", "counted.*")
    )


def _land_paged_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    records = land_pulls(Lake(spark), feed, read_responses(spark, data_dir))
    amounts = {
        field.name: parse_field(field)
        for field in feed.fields
        if field.kind is FieldType.DOUBLE
    }
    return records.withColumns(amounts).select(
        "pull_id", "page", "position", "landing_date", *feed.columns
    )


def land_order_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the hourly order pulls in a new lake; return their records with numeric amounts."""
    return _land_paged_feed(spark, data_dir, feeds.ORDERS)


def land_campaign_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the hourly campaign pulls in a new lake; return their records with numeric budgets."""
    return _land_paged_feed(spark, data_dir, feeds.CAMPAIGNS)


def land_event_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the pulls of the three event feeds in a new lake and return the events.

    ``subject_id`` identifies the order, session or store that an event refers to.
    """
    lake = Lake(spark)
    responses = read_responses(spark, data_dir)

    def land_feed(feed: Feed) -> DataFrame:
        return land_pulls(lake, feed, responses).select(
            lit(feed.name).alias("feed"),
            "pull_id",
            "position",
            "landing_date",
            "event_id",
            "event_type",
            "occurred_at",
            col(_ENTITY_ID_COLUMNS[feed]).alias("subject_id"),
        )

    return union_all(run_in_parallel(spark, land_feed, feeds.EVENT_FEEDS))
