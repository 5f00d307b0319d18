"""Small helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, when


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def all_not_null(*column_names: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, this accepts NaN."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in column_names))


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to limit expression depth."""
    mid = len(conditions) // 2
    return any_of(conditions[:mid]) | any_of(conditions[mid:]) if mid else conditions[0]


def coalesce_zero(column: Column | str) -> Column:
    """Replace nulls in a numeric column with a zero of the same type."""
    return coalesce(as_column(column), lit(0))


def zero_fill_exprs(column_names: Iterable[str]) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that fills nulls in the given columns with zero."""
    return {name: coalesce_zero(name) for name in column_names}


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    denominator = as_column(denominator)
    return when(denominator > 0, as_column(numerator) / denominator)
