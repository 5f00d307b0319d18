"""Money arithmetic that is deterministic to the cent regardless of partitioning.

Amounts are doubles, and floating-point sums depend on summation order. Converting to cents gives
whole numbers, which doubles add exactly up to 2**53 (about 90 trillion currency units). This is
several times cheaper than a high-precision decimal and does not overflow on extreme amounts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint

from tillhouse.functions.columns import as_column


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to cents, rounded to four decimal places to remove floating-point error."""
    return rint(as_column(amount) * 1e6) / 1e4


def from_cents(cents: Column | str) -> Column:
    """Convert cents to an amount with two decimal places, rounding half away from zero."""
    return F.round(F.round(as_column(cents), 4)) / 100


def round_money(amount: Column | str) -> Column:
    """Round an amount to two decimal places, half away from zero."""
    return F.round(to_cents(amount)) / 100


def sum_money(amount: Column | str) -> Column:
    """Sum non-null amounts and round to two decimal places. Return null if there are none."""
    return from_cents(F.sum(to_cents(amount)))
