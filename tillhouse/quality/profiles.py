"""Profile raw string columns and infer their data types."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from tillhouse import feeds
from tillhouse.functions.parsing import (
    is_whole_number,
    read_boolean,
    read_double,
    read_timestamp,
)
from tillhouse.operators.frames import literal_dataframe, union_all
from tillhouse.sources.archive import read_deliveries

VALUE_CLASSES = ("null", "boolean", "integer", "double", "timestamp", "text")


def classify_value(col_name: str) -> Column:
    """Classify each string in the column as the first matching entry of ``VALUE_CLASSES``."""
    return (
        when(col(col_name).isNull(), "null")
        .when(read_boolean(col_name).isNotNull(), "boolean")
        .when(is_whole_number(col_name), "integer")
        .when(read_double(col_name).isNotNull(), "double")
        .when(read_timestamp(col_name).isNotNull(), "timestamp")
        .otherwise("text")
    )


def infer_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return value counts per class and the inferred type for each string column of the tables."""
    values_df = union_all(
        df.unpivot([], df.columns, "field", "text").withColumn("feed", lit(name))
        for name, df in tables.items()
    )
    fields = [(name, field) for name, df in tables.items() for field in df.columns]
    all_fields_df = literal_dataframe(
        values_df.sparkSession, "feed string, field string", fields
    )
    classified_df = values_df.select(
        "feed", "field", classify_value("text").alias("class")
    )
    aggs = [
        count_if(col("class") == name).alias(f"{name}_values") for name in VALUE_CLASSES
    ]
    counts_df = (
        union_all([classified_df, all_fields_df]).groupBy("feed", "field").agg(*aggs)
    )
    non_null_count = sum(
        col(f"{name}_values") for name in VALUE_CLASSES if name != "null"
    )
    return counts_df.withColumn(
        "inferred_type",
        when(non_null_count == 0, "string")
        .when(col("boolean_values") == non_null_count, "boolean")
        .when(col("integer_values") == non_null_count, "integer")
        .when(col("timestamp_values") == non_null_count, "timestamp")
        .when(col("integer_values") + col("double_values") == non_null_count, "double")
        .otherwise("string"),
    )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to its inferred type, for feeds without a data contract.

    A single nonconforming value leaves a column as a string, and phone numbers become integers, so
    feeds with a declared schema never use this.
    """
    parsers = {
        "boolean": read_boolean,
        "integer": lambda name: col(name).try_cast("long"),
        "double": read_double,
        "timestamp": read_timestamp,
    }
    inferred_types = (
        infer_types({"table": df}).select("field", "inferred_type").collect()
    )
    cast_exprs = {
        name: parsers[dtype](name) for name, dtype in inferred_types if dtype in parsers
    }
    return df.withColumns(cast_exprs)


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inferred type and the value counts per class for each column of the CSV feeds."""
    return infer_types(
        {
            feed.name: read_deliveries(spark, data_dir, feed).select(*feed.columns)
            for feed in feeds.BATCH_FEEDS
        }
    )
