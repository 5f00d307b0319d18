"""DataFrame helpers shared by the corpus operators. None of them runs Python on an executor."""

from __future__ import annotations

import operator
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    desc,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from tillhouse.session import configure, materialize_as_table

BROADCAST_BYTES = 16 << 20
_ROW_OVERHEAD_BYTES = 32
_SAMPLING_HASH_RANGE = 1 << 52


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<name>.parquet`` from a corpus directory."""
    return configure(spark).read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def as_valid_text(column: str) -> Column:
    """Cast a column to valid UTF-8 text, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``folds`` equals ``fold``; false for null ids."""
    return (crc32(col(id_column).cast("string")) % folds).eqNullSafe(fold)


def lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize the lookup side of a join, with a broadcast hint if its estimated size is small.

    A larger table is shuffled. Once materialized it has no partitioning to preserve, so
    adaptive query execution can split the other side's skewed keys across many tasks.
    """
    materialized_df = materialize_as_table(rows)
    row_bytes = octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES
    total_bytes = materialized_df.agg(F.sum(row_bytes)).first()[0] or 0
    return (
        broadcast(materialized_df)
        if total_bytes <= BROADCAST_BYTES
        else materialized_df
    )


def join_details(
    rows: DataFrame, details: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Left join the non-key columns of ``details``, which must have at most one row per key.

    ``join_keys`` maps key columns of ``details`` to expressions over ``rows``; the join is null-safe.
    Unmatched rows get nulls, and columns of ``rows`` with the same names are replaced.
    """
    struct_column = temp_column_name()
    lookup_df = lookup_table(details).select(struct("*").alias(struct_column))
    join_conditions = [
        expr.eqNullSafe(col(struct_column)[name]) for name, expr in join_keys.items()
    ]
    detail_columns = {
        name: col(struct_column)[name]
        for name in details.columns
        if name not in join_keys
    }
    return (
        rows.join(lookup_df, reduce(operator.and_, join_conditions), "left")
        .withColumns(detail_columns)
        .drop(struct_column)
    )


def document_key(id_column: str, text_column: str) -> dict[str, Column]:
    """Return a composite key of id and text hash, since different texts may share an id."""
    return {"id": col(id_column), "version": xxhash64(col(text_column).cast("string"))}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its name, for use in a ``select``."""
    return [expr.alias(name) for name, expr in columns.items()]


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` highest-``count`` rows of a materialized table, never splitting ties.

    The cutoff comes from a histogram with fewer than ``sqrt(2 * total)`` bins, avoiding a full sort.
    """
    cumulative_window = Window.partitionBy(lit(0)).orderBy(desc("count"))
    histogram_df = counts.groupBy("count").agg(count("*").alias("rows"))
    histogram_df = histogram_df.withColumn(
        "rows", F.sum("rows").over(cumulative_window)
    )
    min_count = histogram_df.filter(col("rows") <= limit).agg(F.min("count")).first()[0]
    return counts.filter(col("count") >= lit(min_count))


def bounded_sample(
    rows: DataFrame, limit: int, seed_columns: Sequence[str], stratum: str | None = None
) -> DataFrame:
    """Sample about ``limit`` rows per stratum by deterministic hash; keep smaller strata in full."""
    stratum_key = col(stratum) if stratum else lit("all")
    size_column = temp_column_name()
    sizes_df = rows.groupBy(stratum_key.alias("stratum")).agg(
        count("*").alias(size_column)
    )
    hash_fraction = (
        pmod(xxhash64(*seed_columns), lit(_SAMPLING_HASH_RANGE)) / _SAMPLING_HASH_RANGE
    )
    return (
        join_details(rows, sizes_df, {"stratum": stratum_key})
        .filter(hash_fraction * col(size_column) < limit)
        .drop(size_column)
    )
