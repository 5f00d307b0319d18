"""Parse RFC 4180 CSV stored in a string column.

``from_csv`` parses a single record by position. Each upload has multiple records and its own
header, so it is split here with regexes that run in the JVM. All repetitions use possessive
quantifiers, which prevents backtracking and stack overflows on very long fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    get,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_substr,
    replace,
    substring,
    transform,
    when,
)

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_UNCLOSED_QUOTE = rf'\A(?:(?:{_QUOTED}|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
_BYTE_ORDER_MARK = "\ufeff"


def split_records(content: Column) -> Column:
    """Split file content into raw records, header first, skipping empty lines."""
    return regexp_extract_all(ltrim(content, lit(_BYTE_ORDER_MARK)), lit(_RECORD), 0)


def first_record(content: Column) -> Column:
    """Return the raw header record, or null if the file has no records."""
    return regexp_substr(ltrim(content, lit(_BYTE_ORDER_MARK)), lit(_RECORD))


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the line starts a multiline record by ending inside a quoted field."""
    return line.rlike(_UNCLOSED_QUOTE)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields. Empty fields, quoted or not, become null."""
    return split_fields_with(record, quoted_empty=lit(None))


def split_fields_with(record: Column, quoted_empty: Column) -> Column:
    """Split a record like ``split_fields``, using ``quoted_empty`` for quoted empty fields."""
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return transform(raw_fields, lambda field: _unquote(field, quoted_empty))


def get_field_by_name(name: str, header: Column, fields: Column) -> Column:
    """Return the value of the named field, or null if the name is not in the header."""
    return get(fields, (array_position(header, name) - 1).cast("int"))


def _unquote(field: Column, quoted_empty: Column) -> Column:
    unquoted = substring(field, 2, length(field) - 2)
    return (
        when(field == "", None)
        .when(field == '""', quoted_empty)
        .when(field.like('"%"'), replace(unquoted, lit('""'), lit('"')))
        .otherwise(field)
    )
