"""Refresh fact tables, either in full or incrementally by monthly partition.

A partition becomes stale when its month gains a silver row, or when its rows reference a
late-arriving customer, product or store. Both cases are detected from ``_updated_at``, so each
fact table only needs a watermark: the timestamp of the last run that completed it. The watermark
is advanced last, so retrying an interrupted run finds the same stale partitions and rebuilds them
from silver.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    lit,
    make_date,
    struct,
)

from tillhouse.functions.columns import any_of, coalesce_zero
from tillhouse.functions.money import sum_money
from tillhouse.operators.frames import is_large, union_all
from tillhouse.operators.joins import fits_a_broadcast
from tillhouse.plans import facts
from tillhouse.plans.facts import Fact
from tillhouse.plans.silver import read_silver
from tillhouse.session import run_in_parallel, materialize
from tillhouse.sources.archive import DEFAULT_CUTOFF
from tillhouse.sources.lake import INGESTED_AT, UPDATED_AT, Lake
from tillhouse.sources.location import Location


def rebuild_fact(lake: Lake, fact: Fact, silver: DataFrame) -> int:
    """Overwrite a fact table using the lake's dimensions and return its row count."""
    target, fact_df = _plan_fact_write(lake, fact, silver)
    row_count = target.replace(fact_df)
    _freshness_marker(lake, fact).write_note([lake.run_at.isoformat(), row_count])
    return row_count


def refresh_fact(lake: Lake, fact: Fact, silver: DataFrame) -> int:
    """Overwrite only the stale partitions of a fact table and return its total row count."""
    marker = _freshness_marker(lake, fact)
    watermark, row_count = marker.read_note() or (None, None)
    if watermark is None:
        return rebuild_fact(lake, fact, silver)
    table = fact.table(lake)
    dim_dfs = fact.stored_dimensions(lake)
    if row_count is None:
        row_count = table.read().count()
    months = _find_stale_months(
        fact, silver, dim_dfs, datetime.fromisoformat(watermark)
    )
    if months:
        year, month = map(col, fact.partition_by)
        is_stale = (year * 12 + month - 1).isin(months) | (
            year.isNull() & lit(None in months)
        )
        row_count -= table.read().filter(is_stale).count()
        marker.write_note([watermark, None])
        target, fact_df = _plan_fact_write(
            lake, fact, silver.filter(_in_months(fact.time, months))
        )
        row_count += target.replace_partitions(fact_df)
    marker.write_note([lake.run_at.isoformat(), row_count])
    return row_count


def _plan_fact_write(
    lake: Lake, fact: Fact, silver: DataFrame
) -> tuple[Table, DataFrame]:
    """Return the target table and the fact rows with their update timestamp.

    If all lookups can be broadcast, the joins need no shuffle. The write then needs no repartition
    either, because a day of silver data spans only a few months.
    """
    table, lookups = fact.table(lake), fact.stored_dimensions(lake)
    if is_large(silver):
        lookups = [
            dim_df.select(dimension.id, dimension.key, *dimension.measures)
            for dimension, dim_df in zip(fact.dimensions, lookups, strict=True)
        ]
        can_broadcast = list(map(fits_a_broadcast, lookups))
        lookups = [
            broadcast(df) if fits else df
            for df, fits in zip(lookups, can_broadcast, strict=True)
        ]
        if all(can_broadcast):
            table = table.fed_by(silver)
    return table, lake.stamped(fact.build(silver, *lookups))


def _freshness_marker(lake: Lake, fact: Fact) -> Location:
    """Return the file holding the table's watermark and row count (null during a refresh)."""
    return fact.table(lake).location / "_freshness.json"


def _month_number(time_col: str) -> Column:
    return F.year(time_col) * 12 + F.month(time_col) - 1


def _find_stale_months(
    fact: Fact, silver: DataFrame, dim_dfs: list[DataFrame], watermark: datetime
) -> list[int | None]:
    """Return the month numbers of stale partitions. None represents the null-date partition."""
    is_new = col(UPDATED_AT) > watermark
    affected_dfs = [silver.filter(is_new)]
    for dimension, dim_df in zip(fact.dimensions, dim_dfs, strict=True):
        new_ids = dim_df.filter(is_new).select(dimension.id)
        if not new_ids.isEmpty():
            if is_large(silver) and fits_a_broadcast(new_ids):
                new_ids = broadcast(new_ids)
            affected_dfs.append(silver.join(new_ids, dimension.id, "left_semi"))
    months = union_all(
        df.select(_month_number(fact.time).alias("month")) for df in affected_dfs
    )
    return [row.month for row in months.distinct().collect()]


def _in_months(time_col: str, months: list[int | None]) -> Column:
    """Build a filter for the given months, using range predicates to allow file skipping."""

    def month_start(month: int) -> Column:
        return make_date(lit(month // 12), lit(month % 12 + 1), lit(1))

    sorted_months = sorted(month for month in months if month is not None)
    predicates = [col(time_col).isNull() & lit(None in months)]
    for _, group in groupby(
        enumerate(sorted_months), key=lambda pair: pair[1] - pair[0]
    ):
        consecutive_months = [month for _, month in group]
        start = month_start(consecutive_months[0])
        end = month_start(consecutive_months[-1] + 1)
        predicates.append((col(time_col) >= start) & (col(time_col) < end))
    return any_of(predicates)


def refresh_sales_partitions(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Build the sales fact as of the cutoff, refresh it with later data and summarize partitions.

    ``refreshed`` is derived from the stored ``_updated_at`` values, so it shows which partitions
    were actually rewritten.
    """
    fact = facts.SALES
    cutoff_at = datetime.combine(cutoff, time(), timezone.utc)
    first_run = Lake(spark, run_at=cutoff_at - timedelta(microseconds=1))
    second_run = Lake(spark, str(first_run.root), run_at=cutoff_at)
    source_feeds = [fact.feed, *(dimension.feed for dimension in fact.dimensions)]
    silver_dfs = run_in_parallel(
        spark,
        lambda feed: materialize(read_silver(spark, data_dir, feed)),
        source_feeds,
    )
    silver_by_feed = dict(zip(source_feeds, silver_dfs, strict=True))

    def run_refresh(lake: Lake, ingestion_filter: Column) -> DataFrame:
        inputs = {
            feed: df.filter(ingestion_filter) for feed, df in silver_by_feed.items()
        }
        run_in_parallel(
            spark, lambda dim: dim.extend(lake, inputs[dim.feed]), fact.dimensions
        )
        refresh_fact(
            lake, fact, inputs[fact.feed].withColumn(UPDATED_AT, col(INGESTED_AT))
        )
        return (
            fact.table(lake).read().withColumn("partition", struct(*fact.partition_by))
        )

    before = run_refresh(first_run, col(INGESTED_AT) < cutoff_at)
    counts_before = materialize(
        before.groupBy("partition").agg(count("*").alias("rows_before"))
    )
    after = run_refresh(second_run, lit(True))
    return (
        after.groupBy("partition")
        .agg(
            bool_or(col(UPDATED_AT) == second_run.run_at).alias("refreshed"),
            count("*").alias("rows_after"),
            count_if(col("product_key").isNull()).alias("unmatched_products"),
            sum_money("total_price").alias("revenue"),
            sum_money("gross_profit").alias("gross_profit"),
        )
        .join(counts_before, "partition", "left")
        .select(
            "partition.*",
            "refreshed",
            coalesce_zero("rows_before").alias("rows_before"),
            "rows_after",
            "unmatched_products",
            "revenue",
            "gross_profit",
        )
    )
