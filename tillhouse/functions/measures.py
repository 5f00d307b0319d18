"""Business measures shared by fact tables and reports, defined on silver column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.functions.columns import coalesce_zero
from tillhouse.functions.money import round_money


def gross_profit(price: str = "price", cost: str = "cost") -> Column:
    """Compute quantity * (price - cost) per sale line. Defaults to list price, not price paid."""
    return round_money(col("quantity") * (col(price) - col(cost)))


def net_revenue() -> Column:
    """Compute order total minus discount and shipping. May be negative; ignores currency."""
    deductions = coalesce_zero("discount_amount") + coalesce_zero("shipping_cost")
    return round_money(col("total_amount") - deductions)


def stock_available() -> Column:
    """Compute stock on hand minus reserved stock. May be negative or exceed the 32-bit range."""
    return coalesce_zero("stock_on_hand").cast("long") - coalesce_zero("stock_reserved")


def needs_reorder() -> Column:
    """Check if stock on hand, including reserved, is at or below the reorder level. Never null."""
    return coalesce(col("stock_on_hand") <= col("reorder_level"), lit(False))
