"""Window functions for window partitions that are too large for one task.

A plain window sorts each of its partitions in a single task: the whole table for a global row
number, or a crawler's huge session for a per-session ``lag``. These operators instead split the
rows into evenly sized range partitions (slices), compute within each slice, and carry one summary
row per slice forward to later slices. Range boundaries come from sampling, so the slices are
materialized: a retried task then sees the same rows that the summaries were computed from.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    inline,
    last,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    split,
    struct,
    when,
)

from tillhouse.functions.columns import all_not_null
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import join_summary
from tillhouse.session import materialize, materialize_as_table

LARGE_GROUP_ROWS = 500_000

_SAMPLES_PER_LARGE_GROUP = 200
_SLICE = "_slice"
_SERIAL = "_serial"
_GROUP = "_group"
_INHERITED = "_inherited"


def number_rows(
    df: DataFrame, order: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Add a consecutive global row number by ``order`` as the first column. Output is sorted."""
    sliced = materialize(
        _range_partition(df, order)
        .sortWithinPartitions(*order)
        .withColumn(_SERIAL, monotonically_increasing_id())
    )
    offsets, next_number = {}, start
    for slice_id, row_count, min_id in _aggregate_per_slice(
        sliced, count("*"), F.min(_SERIAL)
    ):
        offsets[slice_id] = next_number - min_id
        next_number += row_count
    row_number = col(_SERIAL) + _lookup_by_slice(offsets, "long")
    return sliced.select(row_number.alias(name), *df.columns)


def running_totals(
    df: DataFrame, order: Sequence[Column | str], amounts: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, float]]:
    """Add each amount's cumulative sum through the current row; also return the grand totals."""
    sliced = materialize(_range_partition(df.withColumns(dict(amounts)), order))
    summaries = _aggregate_per_slice(
        sliced, *(F.sum(name).alias(name) for name in amounts)
    )
    window = (
        Window.partitionBy(_SLICE)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {}
    totals = dict.fromkeys(amounts, 0)
    for name in amounts:
        offsets = {}
        for summary in summaries:
            offsets[summary[_SLICE]] = totals[name]
            totals[name] += summary[name] or 0
        sum_type = dict(sliced.select(F.sum(name).alias(name)).dtypes)[name]
        running_sums[name] = F.sum(name).over(window) + _lookup_by_slice(
            offsets, sum_type
        )
    return sliced.withColumns(running_sums).drop(_SLICE), totals


def with_previous(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str,
    large_group_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Add the latest non-null ``value`` among the group's earlier rows: ``lag`` ignoring nulls.

    Range partitioning costs a second shuffle, so it is only applied to groups of about
    ``large_group_rows`` rows or more. The result is the same either way. Rows that tie in ``order``
    stay in one slice, so ``order`` should end with a unique column.
    """
    source = materialize_as_table(df)
    large_groups = materialize_as_table(
        _find_large_groups(source, group, large_group_rows)
    )
    previous = _lag_ignore_nulls(value, group, order)
    if large_groups.isEmpty():
        return source.withColumn(name, previous)
    condition = struct(*group) == col(_GROUP)
    small, large = (
        source.join(large_groups, condition, how) for how in ("left_anti", "left_semi")
    )
    large_with_lag = _lag_across_slices(large, group, order, value, name)
    return small.withColumn(name, previous).unionByName(large_with_lag)


def join_as_of(
    df: DataFrame, versions: DataFrame, on: str, time_col: str, id_col: str, since: str
) -> DataFrame:
    """As-of join each row to the version effective at its ``time_col``; unmatched rows get nulls.

    The match is the version with the same ``on`` and the latest ``since`` at or before that time.
    Rows and versions are unioned into one timeline, so no row fans out to all of its versions.
    """
    version_cols = [name for name in versions.columns if name != on]
    changes = versions.filter(all_not_null(on, since)).select(
        on, col(since).alias(time_col), struct(*version_cols).alias("_version")
    )
    # Versions have a null row id and nulls sort first, so they precede rows with the same timestamp.
    timeline = with_previous(
        union_all([df, changes]), [on], [time_col, id_col], "_version", "_found"
    )
    return timeline.filter(col("_version").isNull()).select(*df.columns, "_found.*")


def exact_quantiles(
    df: DataFrame, group: Sequence[str], value: str, quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Return the value at rank ``ceil(q * n)`` among each group's ``n`` sorted non-null values.

    The result has the grouping columns and one column for each named quantile ``q``.
    """
    histogram = (
        df.filter(col(value).isNotNull())
        .groupBy(*group, value)
        .agg(count("*").alias("_copies"))
        .select(struct(*group).alias(_GROUP), value, "_copies")
    )
    cumulative, _ = running_totals(
        histogram, [_GROUP, value], {"_reached": col("_copies")}
    )
    group_stats = cumulative.groupBy(_GROUP).agg(
        F.min(col("_reached") - col("_copies")).alias("_before"),
        F.sum("_copies").alias("_n"),
    )
    rank = col("_reached") - col("_before")
    group_size = col("_n")
    quantile_aggs = [
        F.min(when(rank * q.denominator >= group_size * q.numerator, col(value))).alias(
            name
        )
        for name, q in quantiles.items()
    ]
    joined = join_summary(cumulative, group_stats, [_GROUP])
    return joined.groupBy(_GROUP).agg(*quantile_aggs).select(f"{_GROUP}.*", *quantiles)


def _range_partition(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    return df.repartitionByRange(*order).withColumn(_SLICE, spark_partition_id())


def _aggregate_per_slice(sliced: DataFrame, *aggregates: Column) -> list:
    """Collect one aggregate row per slice, in order. There is at most one per shuffle partition."""
    return sorted(sliced.groupBy(_SLICE).agg(*aggregates).collect())


def _lookup_by_slice(offsets: Mapping[int, float], data_type: str) -> Column:
    """Look up the offset for the row's slice in a single constant array."""
    values = (
        offsets.get(slice_id, 0) for slice_id in range(max(offsets, default=0) + 1)
    )
    offset_array = split(lit(",".join(map(str, values))), ",").cast(
        f"array<{data_type}>"
    )
    return offset_array[col(_SLICE)]


def _find_large_groups(df: DataFrame, group: Sequence[str], min_rows: int) -> DataFrame:
    """Use sampling to find the groups with approximately ``min_rows`` rows or more."""
    threshold = min(min_rows, _SAMPLES_PER_LARGE_GROUP)
    counts = (
        df.sample(threshold / min_rows, seed=0)
        .groupBy(struct(*group).alias(_GROUP))
        .count()
    )
    return counts.filter(col("count") >= threshold).select(_GROUP)


def _lag_ignore_nulls(value: str, group: Sequence[str], order: Sequence[str]) -> Column:
    window = Window.partitionBy(*group).orderBy(*order)
    return last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _lag_across_slices(
    df: DataFrame, group: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    sliced = materialize(_range_partition(df, [*group, *order])).withColumn(
        _GROUP, struct(*group)
    )
    with_local_lag = sliced.drop(_GROUP).withColumns(
        {
            name: _lag_ignore_nulls(value, [_SLICE, *group], order),
            _GROUP: struct(*group),
        }
    )
    # Safe to broadcast: at most one row per slice, regardless of input size.
    carryover = broadcast(_compute_carryover_values(sliced, order, value))
    return (
        with_local_lag.join(carryover, [_SLICE, _GROUP], "left")
        .withColumn(name, coalesce(name, _INHERITED))
        .select(*df.columns, name)
    )


def _compute_carryover_values(
    sliced: DataFrame, order: Sequence[str], value: str
) -> DataFrame:
    """Return the last non-null value from earlier slices for each slice's first group.

    Only the first group in a slice can have started in an earlier one.
    """
    has_value = col(value).isNotNull()
    boundaries = sliced.groupBy(_SLICE).agg(
        F.min(_GROUP).alias("opens"),
        F.max(when(has_value, struct(_GROUP, struct(*order), value))).alias("closes"),
    )
    head = struct(col("opens").alias(_GROUP), lit(None).alias(value))
    tail = struct(
        col("closes")[_GROUP].alias(_GROUP), col("closes")[value].alias(value)
    )
    preceding_slices = (
        Window.partitionBy(_GROUP)
        .orderBy(_SLICE)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        boundaries.select(_SLICE, inline(array(head, tail)))
        .withColumn(_INHERITED, last(value, ignorenulls=True).over(preceding_slices))
        .filter(~has_value & col(_INHERITED).isNotNull())
        .select(_SLICE, _GROUP, _INHERITED)
    )
