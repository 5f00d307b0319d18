"""Check how well the date dimension covers the fact tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from tillhouse.functions.columns import zero_fill_exprs
from tillhouse.functions.dates import date_key
from tillhouse.operators.frames import union_all
from tillhouse.plans.dimensions import calendar
from tillhouse.plans.facts import FACTS
from tillhouse.plans.silver import read_silver


def count_rows_per_day(
    dim_date_df: DataFrame, fact_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the date dimension with each fact table's row count per ``date_key``.

    Keys missing from the dimension, including null, get a row with null calendar attributes. These
    count the fact rows that a report would drop in an inner join to the date dimension.
    """
    keys_df = union_all(
        df.select("date_key", lit(name).alias("fact"))
        for name, df in fact_tables.items()
    )
    counts = {f"{name}_rows": count_if(col("fact") == name) for name in fact_tables}
    daily_df = keys_df.groupBy("date_key").agg(
        *(expr.alias(name) for name, expr in counts.items())
    )
    return dim_date_df.join(daily_df, "date_key", "full").withColumns(
        zero_fill_exprs(counts)
    )


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fact row counts for every date in the date dimension and for dates missing from it."""
    fact_tables = {
        fact.name: read_silver(spark, data_dir, fact.feed).withColumn(
            "date_key", date_key(fact.time)
        )
        for fact in FACTS
    }
    return count_rows_per_day(calendar(spark), fact_tables)
