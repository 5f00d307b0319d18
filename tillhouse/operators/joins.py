"""Joins that stay parallel when the join key is skewed.

No join here forces a broadcast of unbounded data. A side is broadcast only if Spark's estimate or
its measured size is small enough; otherwise adaptive query execution splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat_ws,
    date_from_unix_date,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    unix_date,
    xxhash64,
)

from tillhouse.functions.dates import month_start
from tillhouse.session import get_min_heap_bytes

_FILTER_WORDS = 1 << 21
# Above this many keys, the false positive rate is too high for the filter to be worth building.
BLOOM_FILTER_CAPACITY = 30_000_000
# Several jobs broadcast concurrently, and building a broadcast takes a few times its size in memory.
_BROADCAST_SHARE_OF_HEAP = 0.05
_MAX_BROADCAST_BYTES = 512 << 20
_HASHED_ROW_BYTES = 64


def fits_a_broadcast(rows: DataFrame) -> bool:
    """Return whether broadcasts are enabled and the stored or cached rows fit the memory budget."""
    spark = rows.sparkSession
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    row_text = concat_ws("", *(col(name).cast("string") for name in rows.columns))
    size = rows.agg(F.sum(octet_length(row_text) + _HASHED_ROW_BYTES)).first()[0] or 0
    return size <= min(
        get_min_heap_bytes(spark) * _BROADCAST_SHARE_OF_HEAP, _MAX_BROADCAST_BYTES
    )


def lookup(
    rows: DataFrame, table: DataFrame, on: str, columns: Sequence[str]
) -> DataFrame:
    """Left join columns from a table with one row per key. Null or unmatched keys get nulls."""
    return rows.join(table.select(on, *columns), on, "left")


def join_summary(rows: DataFrame, summary: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join a summary that was just aggregated by the join key.

    Spark would reuse the summary's partitioning for the join, but it can split a skewed partition
    only if both sides come straight from a shuffle. A no-op coalesce on the key forces both.
    """
    rekeyed = summary.withColumns({name: coalesce(name, name) for name in on})
    return rows.join(rekeyed, list(on), "left")


def find_new_rows(
    batch: DataFrame,
    existing: DataFrame,
    key: Sequence[str],
    batch_keys: DataFrame | None = None,
) -> DataFrame:
    """Return the batch rows whose key is not in ``existing``; null keys never match.

    The table is usually much larger than the batch, so its keys go through a Bloom filter of the
    batch's keys before the shuffle. This reads the batch twice, unless ``batch_keys`` provides a
    cheaper source for the keys.
    """
    incoming_keys = batch if batch_keys is None else batch_keys
    candidate_keys = apply_bloom_filter(existing.select(*key), incoming_keys, key)
    return batch.join(candidate_keys, list(key), "left_anti").select(*batch.columns)


def apply_bloom_filter(
    rows: DataFrame, build_side: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep rows whose key may be in ``build_side``, using a join as a blocked Bloom filter.

    Each key sets four bits in one of ``_FILTER_WORDS`` words, which bounds the broadcast size for
    any input. There are no false negatives; the false positive rate is about 1% at 10 million keys.
    """
    key_hash = xxhash64(*key)
    word_index = pmod(key_hash, lit(_FILTER_WORDS))
    mask = lit(0).cast("long")
    for offset in (32, 38, 44, 50):
        bit_index = shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    bloom = build_side.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_set_bits")
    )
    return (
        rows.withColumn("_word", word_index)
        .join(broadcast(bloom), "_word")
        .filter(col("_set_bits").bitwiseAND(mask) == mask)
        .select(*rows.columns)
    )


def join_periods(
    days: DataFrame, periods: DataFrame, day: str, first: str, last: str
) -> DataFrame:
    """Range join dated rows to their periods. Bounds are inclusive; a null end is open-ended.

    Each period is exploded into the months it shares with ``days``, which makes this an equi-join.
    ``days`` is read twice, and should be aggregated and materialized beforehand.
    """
    min_day, max_day = days.agg(F.min(unix_date(day)), F.max(unix_date(day))).first()
    start = greatest(first, date_from_unix_date(lit(min_day or 0)))
    end = least(last, date_from_unix_date(lit(max_day or 0)))
    months = sequence(month_start(start), month_start(end), expr("INTERVAL 1 MONTH"))
    overlapping = periods.filter(col(first).isNotNull() & (start <= end))
    return (
        days.withColumn("_month", month_start(day))
        .join(overlapping.withColumn("_month", explode(months)), "_month")
        .filter(col(day).between(start, end))
        .drop("_month")
    )
