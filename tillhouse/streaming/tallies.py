"""Table-backed state for windowed aggregations, so that any window can be recomputed.

A watermark would let Spark evict old windows, but it drops rows from files that arrive out of
order. Instead, each batch is stored and the affected windows are recomputed from their partitions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
)

from tillhouse.functions.dates import date_key
from tillhouse.sources.lake import Lake


def store_batch_and_read_window(
    lake: Lake,
    table_name: str,
    batch_df: DataFrame,
    time_col: str,
    margin: timedelta = timedelta(0),
) -> DataFrame:
    """Append a batch and return all stored rows that may be within ``margin`` of its timestamps.

    ``margin`` must be less than a day. The result is deduplicated, so replaying a batch is safe.
    Only the affected date partitions are read.
    """
    table = lake.table("tallies", table_name, ["date_key"])
    timestamp = col(time_col)
    table.append(batch_df.withColumn("date_key", date_key(time_col)))
    bounds = batch_df.select(
        explode(array(timestamp - margin, timestamp, timestamp + margin)).alias("edge")
    )
    date_keys, min_micros, max_micros = bounds.agg(
        collect_set(date_key("edge")),
        unix_micros(F.min("edge")),
        unix_micros(F.max("edge")),
    ).first()
    in_range = timestamp.between(
        timestamp_micros(lit(min_micros)), timestamp_micros(lit(max_micros))
    )
    return table.read_partitions(date_keys).filter(in_range).drop("date_key").distinct()
