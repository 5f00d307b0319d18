"""Encode, decode and route real-time messages. Each message is one event as a JSON object."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.feeds import EVENT_FEEDS, LANDED_AT, Feed
from tillhouse.functions.json_text import encode_object, parse_object
from tillhouse.operators.frames import union_all
from tillhouse.session import run_in_parallel, materialize
from tillhouse.sources.archive import read_deliveries, read_messages
from tillhouse.sources.lake import Lake
from tillhouse.sources.table import Table

DECODED = "decoded"
MALFORMED = "malformed"
UNKNOWN_FEED = "unknown_feed"

EVENT_COLUMNS = list(
    dict.fromkeys(name for feed in EVENT_FEEDS for name in feed.columns)
)


def encode_events(events: DataFrame, feed: Feed) -> DataFrame:
    """Add a JSON ``message`` column with the feed's source fields in order, including nulls."""
    return events.withColumn("message", encode_object(feed.columns))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add each message's ``outcome`` and its feed's event fields as string columns.

    The body must be a single complete JSON object. For a truncated body, all event fields are null.
    """
    event_schema = StructType(
        [StructField(name, StringType()) for name in EVENT_COLUMNS]
    )
    event = col("_event")

    def feed_has_column(name: str) -> Column:
        return col("feed").isin(
            [feed.name for feed in EVENT_FEEDS if name in feed.columns]
        )

    outcome = (
        when(feed_has_column("event_id") & event.isNotNull(), DECODED)
        .when(feed_has_column("event_id"), MALFORMED)
        .otherwise(UNKNOWN_FEED)
    )
    # explode blocks predicate pushdown, so each body is parsed once regardless of later filters.
    parsed = explode(array(parse_object(col("body"), event_schema)))
    return messages.withColumn("_event", parsed).select(
        *messages.columns,
        outcome.alias("outcome"),
        *(
            when(feed_has_column(name), event[name]).alias(name)
            for name in EVENT_COLUMNS
        ),
    )


def pushed_events_table(lake: Lake, feed: Feed) -> Table:
    """Return the table of the feed's decoded messages."""
    return lake.table("pushed", feed.table)


def dead_letter_table(lake: Lake) -> Table:
    """Return the table of messages that could not be decoded, with their original bodies."""
    return lake.table("rejects", "dead_letters")


def route_messages(lake: Lake, messages: DataFrame) -> DataFrame:
    """Write each message once to its feed's table or the dead-letter table.

    Returns all messages with their outcome and decoded fields.
    """
    is_decoded = col("outcome") == DECODED
    decoded = materialize(
        decode_messages(messages).withColumn("body", when(~is_decoded, col("body")))
    )
    routes = {
        dead_letter_table(lake): decoded.filter(~is_decoded).select(
            *messages.columns, "outcome"
        )
    }
    for feed in EVENT_FEEDS:
        events = decoded.filter(is_decoded & (col("feed") == feed.name))
        columns = ["message_id", "enqueued_at", *feed.columns]
        routes[pushed_events_table(lake, feed)] = events.select(*columns)
    run_in_parallel(
        lake.spark,
        lambda table: table.insert_new(routes[table], ["message_id"]),
        routes,
    )
    return decoded.drop("body")


def encode_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode one message per row of the three event feeds, including duplicate and keyless rows."""
    return union_all(
        encode_events(read_deliveries(spark, data_dir, feed), feed).select(
            lit(feed.name).alias("feed"), "event_id", LANDED_AT, "message"
        )
        for feed in EVENT_FEEDS
    )


def decode_event_messages(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Route the pushed messages into a lake and return each message's outcome and fields."""
    routed = route_messages(Lake(spark, lake_root), read_messages(spark, data_dir))
    return routed.select("message_id", "feed", "outcome", *EVENT_COLUMNS)
