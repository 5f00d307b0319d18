"""Readers for raw files that were not validated on landing, such as files from external systems.

Malformed text never fails a read. Each record has a ``fault`` column, which is null for valid
records and otherwise holds the ``file``, the ``reason`` and the raw ``record``. Files are read line
by line, and nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    explode_outer,
    first,
    forall,
    from_json,
    isnotnull,
    last,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    timestamp_micros,
    to_date,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tillhouse.feeds import LANDED_AT, Feed
from tillhouse.functions.columns import coalesce_zero
from tillhouse.functions.csv_text import (
    has_unclosed_quote,
    get_field_by_name,
    split_fields_with,
    split_records,
)
from tillhouse.functions.json_text import parse_object
from tillhouse.sources.raw_files import (
    CAPTURED,
    LANDING,
    UPLOADED,
    Reader,
    is_landed_file,
)

ERROR_COLUMN = "fault"
ERROR_SCHEMA = "struct<file: string, reason: string, record: string>"
# Ragged records still load: missing fields become null and extra fields are dropped.
RAGGED = "ragged_record"
MALFORMED = "malformed_record"
UNREADABLE = "unreadable_file"


def is_loadable() -> Column:
    """Return a predicate matching loadable records: those that are valid or only ragged."""
    return col(ERROR_COLUMN).isNull() | (col(ERROR_COLUMN)["reason"] == RAGGED)


def read_csv(reader: DataFrameReader, feed: Feed, folders: list[str]) -> DataFrame:
    """Read CSV files with headers, tolerating reordered, missing or extra columns."""
    file = col("file")
    lines = _read_text(reader, feed, folders, "csv,txt", "\n")
    lines = lines.filter(~file.rlike(r"\.txt[^/]*\z") | file.contains(f"/{UPLOADED}="))
    file_window = Window.partitionBy("file").orderBy("piece", "place")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    # Landed files distinguish empty strings from nulls, including those with an older feed schema.
    quoted_empty = when(file.contains(f"/{LANDING}="), "")
    header, fields = col("header"), col("fields")
    records = (
        _join_quoted_lines(lines)
        .select("*", posexplode(split_records(col("value"))).alias("place", "record"))
        .withColumn("fields", split_fields_with(col("record"), quoted_empty))
        .withColumn("header", first(fields).over(preceding_window))
        .filter(header.isNotNull())
    )
    uploaded_at = regexp_extract(file, rf"/{UPLOADED}=(-?\d+)-", 1).try_cast("long")
    values = {
        name: get_field_by_name(name, header, fields)
        for name in (*feed.columns, LANDED_AT)
    }
    reason = when(size(fields) != size(header), RAGGED)
    return _as_records(records, values, timestamp_micros(uploaded_at), reason)


def read_json(reader: Reader, feed: Feed, folders: str | list[str]) -> DataFrame:
    """Read JSON files containing an array, a sequence of objects or captured messages.

    Files are split at lines that start with an opening brace. This parallelizes large JSON Lines
    files, keeps indented arrays intact and is stateless, so it also works for streaming reads.
    """
    value, record = col("value"), col("record")
    chunk = when(value.rlike(r'\A\s*["}]'), concat(lit("{"), value)).otherwise(value)
    is_multiline = chunk.rlike(r"\A\s*(?:\[|\{\s*\n)")
    raw_records = when(is_multiline, array(chunk)).otherwise(
        split(chunk, r"\r?\n|\r\z")
    )
    message = from_json(record, f"{LANDED_AT} timestamp, body string")
    captured_at = col("message")[LANDED_AT]
    is_message = captured_at.isNotNull()

    # Arrays with one element per line are also split, leaving brackets and commas to clean up.
    is_array = ~is_message & record.rlike(r"\A\s*\[")
    is_blank_or_bracket = record.rlike(r"\A\s*\z") | (
        ~is_message & record.rlike(r"\A\s*[\[\]]\s*\z")
    )
    wrapped_array = concat(
        lit('{"data":'), regexp_replace(record, r",\s*\z", "]"), lit("}")
    )
    object_json = when(is_message, record).otherwise(
        regexp_replace(record, r"\}\s*[,\]]\s*\z", "}")
    )
    schema = feed.record_schema.add(LANDED_AT, "string")
    parsed_array = parse_object(
        wrapped_array, StructType().add("data", ArrayType(schema))
    )["data"]
    parsed = when(is_array, parsed_array).otherwise(
        array(parse_object(object_json, schema))
    )
    records = (
        _read_text(reader, feed, folders, "json,jsonl", "\n{")
        .withColumn("record", explode(raw_records))
        .withColumn("message", when(col("file").contains(f"/{CAPTURED}="), message))
        .withColumn("record", when(is_message, col("message.body")).otherwise(record))
        .filter(~is_blank_or_bracket)
        .withColumn("parsed", explode(array(parsed)))
        .withColumn("reason", when(is_array, UNREADABLE).otherwise(MALFORMED))
        .withColumn("record", when(forall("parsed", isnotnull), None).otherwise(record))
        .withColumn("parsed", explode_outer("parsed"))
    )
    values = {name: col("parsed")[name] for name in schema.names}
    reason = when(col("parsed").isNull(), col("reason"))
    return _as_records(records, values, captured_at, reason)


def _read_text(
    reader: Reader,
    feed: Feed,
    folders: str | list[str],
    extensions: str,
    separator: str,
) -> DataFrame:
    """Read each delimited ``value`` with its ``file``, ``split`` offset and ``file_time``.

    ``file_time`` is the file's modification time. If that is not on the directory's date, as when
    the file was copied later, it falls back to midnight on that date.
    """
    file_glob = f"*.{{{extensions}}}{{,.gz,.bz2}}"
    text_df = reader.text(
        folders, lineSep=separator, pathGlobFilter=file_glob, recursiveFileLookup=True
    )
    path = col("_metadata.file_path")
    modified_at = col("_metadata.file_modification_time")
    path_date = regexp_extract(path, r".*/(\d{4}-\d\d-\d\d)/", 1).try_cast("date")
    file_time = when(
        to_date(modified_at) != path_date, path_date.cast("timestamp")
    ).otherwise(modified_at)
    return text_df.filter(~is_landed_file(feed)).select(
        path.alias("file"),
        col("_metadata.file_block_start").alias("split"),
        file_time.alias("file_time"),
        "value",
    )


def _join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Merge lines spanned by a quoted field into chunks, numbered per file in ``piece``.

    Each line preserves, toggles or resets the parser's in-quotes state, so the state can be derived
    from the last reset and the toggles since. Like any multiline CSV reader, this uses one task
    per file, but it never loads the whole file into memory.
    """
    file_window = Window.partitionBy("file").orderBy("split", "line")
    running_window = file_window.rowsBetween(Window.unboundedPreceding, 0)
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    opens_quote = col("opens")
    stays_open = col("stays_open")
    toggle_count = col("flips")
    reset_offset = last(
        when(opens_quote == stays_open, opens_quote.cast("long") - toggle_count), True
    ).over(running_window)
    sorted_lines = sort_array(collect_list(struct("split", "line", "value")))
    return (
        lines.withColumn("line", monotonically_increasing_id())
        .withColumn("opens", has_unclosed_quote(col("value")))
        .withColumn("stays_open", has_unclosed_quote(concat(lit('"'), "value")))
        .withColumn("flips", count_if(opens_quote & ~stays_open).over(running_window))
        .withColumn(
            "ends_record", (coalesce_zero(reset_offset) + toggle_count) % 2 == 0
        )
        .withColumn("piece", count_if("ends_record").over(preceding_window))
        .groupBy("file", "file_time", "piece")
        .agg(concat(array_join(sorted_lines["value"], "\n"), lit("\n")).alias("value"))
    )


def _as_records(
    df: DataFrame, values: dict[str, Column], delivered_at: Column, reason: Column
) -> DataFrame:
    """Select output columns, taking ``landed_at`` from the delivery, record or file, in order."""
    landed_at = coalesce(
        delivered_at, values[LANDED_AT].try_cast("timestamp"), "file_time"
    )
    error = when(reason.isNotNull(), struct("file", reason.alias("reason"), "record"))
    columns = values | {LANDED_AT: landed_at, ERROR_COLUMN: error}
    return df.select(*(value.alias(name) for name, value in columns.items()))
