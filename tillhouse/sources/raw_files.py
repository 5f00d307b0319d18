"""Readers and writers for files landed in the raw zone, with all fields stored as strings.

Each writer outputs to ``<path>/day=<date>/<kind>=<value>/``. The subpartition name is unique and
identifies the files' contents, so publishing takes one rename per day rather than one per file.
"""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    date_format,
    lit,
    spark_partition_id,
    to_date,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamReader

from tillhouse.feeds import LANDED_AT, Feed, IngestionRoute
from tillhouse.operators.frames import is_large

# Subpartition keys for records in the declared schema, raw uploads and raw messages.
LANDING = "landing"
UPLOADED = "uploaded"
CAPTURED = "captured"

Reader = DataFrameReader | DataStreamReader

# Malformed records are quarantined on landing, so any found here mean corruption and fail the load.
_READ_OPTIONS = {
    "mode": "FAILFAST",
    "recursiveFileLookup": "true",
    "pathGlobFilter": "part-*",
}
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # The default is NUL, which would cause a NUL following a quote to be dropped.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Use a null sentinel that no feed sends, so unquoted empty fields are null and quoted ones are not.
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": "true", "nullValue": "\0null\0"}
# Input sorted by day yields one file per day plus one per task. Allow up to this multiple of that.
_MAX_WRITE_FANOUT = 3


def get_landing_prefix(feed: Feed) -> str:
    """Return the subpartition prefix used by ``write_by_day``.

    It includes a hash of the feed's columns, so files with an older schema are read by column name.
    """
    return f"{LANDING}={_layout(feed)}-"


def is_landed_file(feed: Feed) -> Column:
    """Match rows written by ``write_by_day``. As a filter, this prunes entire files."""
    return col("_metadata.file_path").contains(f"/{get_landing_prefix(feed)}")


def is_clustered_by_day(records: DataFrame) -> bool:
    """Return whether the input is large and would produce few files without repartitioning."""
    if not is_large(records):
        return False
    task_days = records.select(
        spark_partition_id().alias("task"), to_date(LANDED_AT).alias("day")
    )
    baseline_file_count = count_distinct("task") + count_distinct("day")
    return (
        task_days.distinct()
        .agg(count("*") <= _MAX_WRITE_FANOUT * baseline_file_count)
        .first()[0]
    )


def write_by_day(
    records: DataFrame, feed: Feed, path: str, codec: str = "none", gather: bool = True
) -> None:
    """Write the feed's columns and ``landed_at`` as CSV with headers (batch feeds) or JSON."""
    columns = [*map(col, feed.columns), _format_timestamp(LANDED_AT).alias(LANDED_AT)]
    writer = _build_partitioned_writer(
        records, columns, LANDED_AT, LANDING, lit(_layout(feed)), gather
    )
    writer = writer.option("compression", codec)
    if feed.route is IngestionRoute.BATCH:
        writer.options(**_CSV_OPTIONS).csv(path)
    else:
        writer.json(path, ignoreNullFields=False)


def write_uploads(uploads: DataFrame, path: str) -> None:
    """Write each upload's raw ``content`` to its own file, with the landing time in the path."""
    writer = _build_partitioned_writer(
        uploads, [col("content")], LANDED_AT, UPLOADED, unix_micros(LANDED_AT)
    )
    writer.option("maxRecordsPerFile", 1).text(path)


def write_messages(messages: DataFrame, path: str) -> None:
    """Write one JSON line per message, with its enqueue time and raw ``body`` string."""
    columns = [_format_timestamp("enqueued_at").alias(LANDED_AT), col("body")]
    _build_partitioned_writer(
        messages, columns, "enqueued_at", CAPTURED, lit("messages")
    ).json(path)


def read_landed(reader: Reader, feed: Feed, folders: str | list[str]) -> DataFrame:
    """Recursively read the records written by ``write_by_day`` under ``folders``."""
    schema = ", ".join(f"{name} string" for name in (*feed.columns, LANDED_AT))
    reader = reader.schema(schema).options(**_READ_OPTIONS)
    if feed.route is IngestionRoute.BATCH:
        df = reader.options(**_CSV_READ_OPTIONS).csv(folders)
    else:
        df = reader.json(folders)
    landed_at = col(LANDED_AT).try_cast("timestamp")
    return df.filter(is_landed_file(feed)).select(
        *feed.columns, landed_at.alias(LANDED_AT)
    )


def count_records(spark: SparkSession, feed: Feed, path: str) -> int:
    """Count the records that can be read back from ``write_by_day`` output."""
    return read_landed(spark.read, feed, path).count()


def _layout(feed: Feed) -> str:
    return f"{zlib.crc32(','.join(feed.columns).encode()):08x}"


def _format_timestamp(time_col: str) -> Column:
    return date_format(time_col, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")


def _build_partitioned_writer(
    rows: DataFrame,
    columns: list[Column],
    time: str,
    kind: str,
    detail: Column,
    gather: bool = True,
) -> DataFrameWriter:
    partition_value = concat_ws("-", detail, lit(uuid.uuid4().hex))
    output_df = rows.select(
        *columns, to_date(time).alias("day"), partition_value.alias(kind)
    )
    return (
        output_df.hint("rebalance", "day") if gather else output_df
    ).write.partitionBy("day", kind)
