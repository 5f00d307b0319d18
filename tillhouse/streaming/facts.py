"""Streaming fact tables, built with the same transformations as their batch counterparts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans import facts
from tillhouse.plans.facts import Fact
from tillhouse.plans.silver import read_silver
from tillhouse.sources.lake import Lake
from tillhouse.sources.table import Table
from tillhouse.streaming.ingest import clean_events, replay_feed
from tillhouse.streaming.runner import DEFAULT_TRIGGER_INTERVAL, StreamStarter, start


def live_fact_table(lake: Lake, fact: Fact) -> Table:
    """Return the live fact table, kept separate from the gold table that batch runs overwrite."""
    return lake.table("current", fact.name, fact.partition_by)


def start_fact_stream(
    lake: Lake, fact: Fact, interval: timedelta | None = DEFAULT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Append each new event to the live fact table, exactly once.

    Keys are looked up in a snapshot of the gold dimensions taken at startup; restart the stream to
    pick up new dimension members.
    """
    table = live_fact_table(lake, fact)
    fact_df = fact.build(clean_events(lake, fact.feed), *fact.stored_dimensions(lake))
    return start(table.append_stream(fact_df), table.location, interval)


def make_fact_starter(fact: Fact) -> StreamStarter:
    """Return a starter that calls ``start_fact_stream`` for the given fact table."""
    return lambda lake, interval: start_fact_stream(lake, fact, interval)


def _replay_fact(
    spark: SparkSession, data_dir: str, fact: Fact, waves: int
) -> DataFrame:
    lake = Lake(spark)
    for dimension in fact.dimensions:
        dimension.rebuild(lake, read_silver(spark, data_dir, dimension.feed))
    replay_feed(lake, data_dir, fact.feed, waves, make_fact_starter(fact))
    return live_fact_table(lake, fact).read()


def stream_fact_clickstream(
    spark: SparkSession, data_dir: str, waves: int = 2
) -> DataFrame:
    """Replay the archived clicks and return the clickstream fact table."""
    return _replay_fact(spark, data_dir, facts.CLICKS, waves)


def stream_fact_footfall(
    spark: SparkSession, data_dir: str, waves: int = 2
) -> DataFrame:
    """Replay the archived door sensor events and return the footfall fact table."""
    return _replay_fact(spark, data_dir, facts.FOOTFALL, waves)
