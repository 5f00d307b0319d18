"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
import math
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import count
from pathlib import Path
from tempfile import TemporaryDirectory
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillhouse import sql_definitions
from tillhouse.feeds import FEEDS, FieldType, Nullability
from tillhouse.plans.bronze import with_audit_columns
from tillhouse.plans.silver import clean

UTC_TIMESTAMP = pa.timestamp("us", "UTC")
SCHEMAS = {
    **{
        feed.name: pa.schema(
            [
                *((name, pa.string()) for name in feed.columns),
                ("landed_at", UTC_TIMESTAMP),
            ]
        )
        for feed in FEEDS
    },
    "api_responses": pa.schema(
        {
            "response_id": pa.int64(),
            "pull_id": pa.int64(),
            "feed": pa.string(),
            "page": pa.int32(),
            "fetched_at": UTC_TIMESTAMP,
            "http_status": pa.int32(),
            "body": pa.string(),
        }
    ),
    "event_messages": pa.schema(
        {
            "message_id": pa.int64(),
            "feed": pa.string(),
            "enqueued_at": UTC_TIMESTAMP,
            "body": pa.string(),
        }
    ),
    "batch_files": pa.schema(
        {
            "file_id": pa.int64(),
            "feed": pa.string(),
            "landed_at": UTC_TIMESTAMP,
            "content": pa.string(),
        }
    ),
    "delivery_log": pa.schema(
        {
            "log_id": pa.int64(),
            "feed": pa.string(),
            "scheduled_at": UTC_TIMESTAMP,
            "attempt": pa.int32(),
            "status": pa.string(),
        }
    ),
    "campaign_audiences": pa.schema(
        {
            "contact_id": pa.int64(),
            "campaign_id": pa.string(),
            "customer_id": pa.string(),
        }
    ),
}
DEFAULT_FIELD_VALUES = {
    FieldType.INT: "1",
    FieldType.DOUBLE: "1.0",
    FieldType.BOOLEAN: "true",
    FieldType.DATE: "2026-01-01",
    FieldType.TIMESTAMP: "2026-01-01T00:00:00Z",
}


def at(text):
    """Parse an ISO string as a naive UTC datetime, matching ``collect_sorted_rows`` output."""
    return datetime.fromisoformat(text)


def make_record(feed, landed_at="2026-01-02", **fields):
    """Build a raw feed record from the given fields, with defaults for the other required fields."""
    defaults = {
        field.name: DEFAULT_FIELD_VALUES.get(field.kind, "x")
        for field in feed.fields
        if field.need is Nullability.REQUIRED
    }
    return {**defaults, **fields, "landed_at": at(landed_at)}


def make_dataframe(spark, table, rows):
    """Create a DataFrame from dicts, using the schema of a feed or a named payload table."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, SCHEMAS[getattr(table, "name", table)])
    )


def make_silver_df(spark, feed, *records):
    """Build a silver DataFrame from raw feed records."""
    return clean(with_audit_columns(make_dataframe(spark, feed, records), feed), feed)


def columns(spark, **values):
    """Create a DataFrame from a list of values per column."""
    return spark.createDataFrame(pa.table(values))


def write_archive(folder, **tables):
    """Write a Parquet archive, with an empty table for each one not provided."""
    Path(folder).mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


def local_path(location):
    return Path(str(location).removeprefix("file:"))


def list_data_files(location):
    """Return the relative paths of all data files under a directory."""
    root = local_path(location)
    return {str(path.relative_to(root)) for path in root.rglob("part-*")}


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def measured_work(spark):
    """Yield a counter of records ``read`` and ``shuffled``, populated from an event log on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = Counter()
    event_log_conf = sc.getConf().set("spark.eventLog.compress", "false")
    event_log_conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        uri = jvm.java.net.URI(Path(log_dir).as_uri())
        hadoop_conf = sc.hadoopConfiguration()
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work", sc.applicationAttemptId(), uri, event_log_conf, hadoop_conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for line in Path(log_dir, "work").read_bytes().splitlines():
            if task_metrics := json.loads(line).get("Task Metrics"):
                metrics["read"] += task_metrics["Input Metrics"]["Records Read"]
                metrics["shuffled"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
    assert metrics["shuffled"] > 0


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stop_at_call(owner, name, calls_allowed=0):
    """Patch ``owner.name`` to crash after ``calls_allowed`` calls and assert that the block raises."""
    original = getattr(owner, name)
    call_counter = count()

    def call_or_crash(*args, **kwargs):
        if next(call_counter) >= calls_allowed:
            raise SimulatedCrash("stopped by the test")
        return original(*args, **kwargs)

    with patch.object(owner, name, call_or_crash), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def run_reference_sql(name, data_dir, query="FROM stated"):
    """Run the named SQL definition in DuckDB and return its result, or that of a query over it."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        conn.execute(f"CREATE TABLE stated AS {sql_definitions.build_query(name)}")
        return pa.table(conn.sql(query))


def collect_sorted_rows(table, *column_names):
    """Collect a DataFrame or Arrow table as sorted tuples, with nulls first and naive UTC timestamps."""
    table = table.select(list(column_names)) if column_names else table
    table = table if isinstance(table, pa.Table) else table.toArrow()
    rows = zip(
        *(
            [_normalise_value(value) for value in column.to_pylist()]
            for column in table.columns
        )
    )
    return sort_rows(rows)


def sort_rows(rows):
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def assert_same_rows(actual, expected):
    """Assert multiset equality of rows, tolerating float rounding error but not a one-cent difference."""
    actual, expected = (
        sort_rows(r) if isinstance(r, list) else collect_sorted_rows(r)
        for r in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-13)
    return found == wanted


def _normalise_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value
