"""Parse string columns into typed values. Invalid input becomes null and never fails a job.

Spark's casts accept values the feeds do not allow (``NaN``, ``1d``, ``2026``, a time with no date),
so each cast is guarded by a regex. Surrounding spaces are ignored; other whitespace is not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lower, trim, upper, when

from tillhouse.feeds import Field, FieldType

_WHOLE_NUMBER = r"[+-]?\d+"
_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_TIMESTAMP = r"\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?)?"


def _full_match_sql(name: str, pattern: str) -> str:
    return rf"`{name}` RLIKE r'\A *{pattern} *\z'"


def is_whole_number(name: str) -> Column:
    """Check whether the string is an optionally signed integer of any length."""
    return expr(_full_match_sql(name, _WHOLE_NUMBER))


def read_double(name: str) -> Column:
    """Parse a finite double with an optional sign, decimal point and exponent."""
    cast_sql = f"try_cast(`{name}` AS DOUBLE)"
    is_finite_sql = f"abs({cast_sql}) < double('Infinity')"
    return expr(
        f"if({_full_match_sql(name, _NUMBER)} AND {is_finite_sql}, {cast_sql}, NULL)"
    )


def read_int(name: str) -> Column:
    """Parse a 32-bit integer, truncating toward zero. Exports often format 12 as ``12.0``."""
    cast_sql = f"try_cast(try_cast(`{name}` AS DOUBLE) AS INT)"
    return expr(f"if({_full_match_sql(name, _NUMBER)}, {cast_sql}, NULL)")


def read_boolean(name: str) -> Column:
    """Parse ``true`` or ``false``, ignoring case."""
    normalized = lower_label(name)
    return when(normalized == "true", True).when(normalized == "false", False)


def read_timestamp(name: str) -> Column:
    """Parse an ISO 8601 date with optional time and offset, defaulting to UTC."""
    return expr(
        f"if({_full_match_sql(name, _TIMESTAMP)}, try_cast(`{name}` AS TIMESTAMP_LTZ), NULL)"
    )


def read_date(name: str) -> Column:
    """Parse a timestamp and return its UTC date. A direct cast to date would ignore the offset."""
    return read_timestamp(name).cast("date")


def lower_label(name: str) -> Column:
    """Trim surrounding spaces and convert to lowercase."""
    return lower(trim(name))


def upper_label(name: str) -> Column:
    """Trim surrounding spaces and convert to uppercase."""
    return upper(trim(name))


_PARSERS = {
    FieldType.TEXT: col,
    FieldType.LOWER_LABEL: lower_label,
    FieldType.UPPER_LABEL: upper_label,
    FieldType.INT: read_int,
    FieldType.DOUBLE: read_double,
    FieldType.BOOLEAN: read_boolean,
    FieldType.DATE: read_date,
    FieldType.TIMESTAMP: read_timestamp,
}


def parse_field(field: Field) -> Column:
    """Parse the field's string column according to its ``FieldType``."""
    return _PARSERS[field.kind](field.name)
