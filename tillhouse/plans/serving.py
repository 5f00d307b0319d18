"""Expose stored tables as SQL views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import facts
from tillhouse.plans.dimensions import DATE_DIMENSION, Dimension, calendar
from tillhouse.plans.refresh import rebuild_fact
from tillhouse.plans.silver import read_silver
from tillhouse.session import run_in_parallel
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.lake import Lake

# Filter on the partition columns for partition pruning; date_key alone would scan every month.
# Money is summed in cents, as in tillhouse.functions.money.
MONTH_REPORT_SQL = """
SELECT
    dim_store.store_name,
    dim_customer.loyalty_tier,
    dim_date.is_weekend,
    count(*) AS transactions,
    round(sum(rint(total_price * 1e6) / 1e4)) / 100 AS revenue,
    round(sum(rint(gross_profit * 100))) / 100 AS gross_profit
FROM fact_sales
LEFT JOIN dim_store USING (store_key)
LEFT JOIN dim_date USING (date_key)
LEFT JOIN dim_customer USING (customer_key)
WHERE transaction_year = :year AND transaction_month = :month
GROUP BY ALL
"""


def register_gold_views(lake: Lake) -> list[str]:
    """Register each gold table as a temp view of the same name and return the view names."""
    table_names = (lake.root / "gold").names("[^_.]*")
    for name in table_names:
        lake.gold(name).read().createOrReplaceTempView(name)
    return table_names


def register_current_views(lake: Lake) -> list[str]:
    """Register a snapshot of each upserted or streamed table as a ``current_<name>`` temp view."""
    view_names = []
    for name in (lake.root / "current").names("[^_.]*"):
        append_table = lake.table("current", name)
        keyed_table = KeyedTable.find(append_table.location)
        if keyed_table or append_table.has_files():
            view_names.append(f"current_{name}")
            df = (keyed_table or append_table).read()
            internal_cols = [
                column
                for column in df.columns
                if keyed_table and column.startswith("_")
            ]
            df.drop(*internal_cols).createOrReplaceTempView(view_names[-1])
    return view_names


def month_report(lake: Lake, year: int, month: int) -> DataFrame:
    """Aggregate a month's sales by store, loyalty tier and weekend, scanning only that month."""
    register_gold_views(lake)
    return lake.spark.sql(MONTH_REPORT_SQL, args={"year": year, "month": month})


def gold_sql_month_report(
    spark: SparkSession, data_dir: str, year: int = 2025, month: int = 12
) -> DataFrame:
    """Run the monthly report on a lake; for an archive, write the sales star schema first."""
    lake = Lake(spark, data_dir)
    if not facts.SALES.table(lake).exists():
        lake = _write_sales_star_schema(spark, data_dir)
    return month_report(lake, year, month)


def _write_sales_star_schema(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake(spark)

    def write_dimension(dimension: Dimension) -> None:
        dimension.rebuild(lake, read_silver(spark, data_dir, dimension.feed))

    run_in_parallel(spark, write_dimension, facts.SALES.dimensions)
    lake.gold(DATE_DIMENSION).replace(calendar(spark))
    rebuild_fact(lake, facts.SALES, read_silver(spark, data_dir, facts.SALES.feed))
    return lake
