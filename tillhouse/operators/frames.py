"""Helpers for building and combining DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

_LARGE_BYTES = 1 << 20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).filter(lit(False))


def literal_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Build a small DataFrame of strings and numbers in the JVM, avoiding Python worker startup."""
    struct_type = StructType.fromDDL(schema)
    records_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    records = from_json(lit(records_json), ArrayType(struct_type))
    return spark.range(1, numPartitions=1).select(inline(records))


def is_large(rows: DataFrame) -> bool:
    """Return whether a file-backed DataFrame's estimated size makes a shuffle worth avoiding."""
    return (
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() >= _LARGE_BYTES
    )


def order_deterministically(rows: DataFrame, key: str) -> DataFrame:
    """Repartition and sort within partitions by ``key`` so that seeded sampling is reproducible."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(num_partitions, key).sortWithinPartitions(key)
