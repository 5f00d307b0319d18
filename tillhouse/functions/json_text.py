"""Strict JSON decoding and lossless encoding of string columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    format_string,
    from_json,
    get,
    regexp_replace,
    sha2,
    size,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_SENTINEL_FIELD = "_seal_of_text"
_TEXT_BEFORE_NUMBER = r'(?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"


def quote_numbers(text: Column) -> Column:
    """Quote numeric literals in JSON text without changing whether the JSON is valid.

    Without quotes, ``from_json`` would read ``12345678.50`` as the string ``1.23456785E7``.
    """
    return regexp_replace(
        text, rf"\G({_TEXT_BEFORE_NUMBER})({_NUMBER})(?!\s*:)", '$1"$2"'
    )


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse text into a ``schema`` struct, returning null unless it is exactly one JSON object.

    ``from_json`` alone returns partial results for truncated objects and ignores trailing content.
    To detect both, the text is parsed in an array between two sentinel objects. It is valid only if
    the array parses without error into three elements with both sentinels intact. The sentinel
    value is a hash of the text, so the text cannot contain it.
    """
    element_schema = StructType(
        [*schema.fields, StructField(_SENTINEL_FIELD, StringType())]
    )
    envelope_schema = (
        StructType().add("items", ArrayType(element_schema)).add("fault", StringType())
    )
    digest = sha2(text, 256)
    template = f'{{"items":[{{"{_SENTINEL_FIELD}":"%1$s"}},%2$s,{{"{_SENTINEL_FIELD}":"%1$s"}}]}}'
    parsed = from_json(
        format_string(template, digest, quote_numbers(text)),
        envelope_schema,
        {**STRICT_JSON, "columnNameOfCorruptRecord": "fault"},
    )

    def extract_valid_payload(envelope: Column) -> Column:
        first, payload, last = (get(envelope["items"], index) for index in range(3))
        sentinels_match = (first[_SENTINEL_FIELD] == digest) & (
            last[_SENTINEL_FIELD] == first[_SENTINEL_FIELD]
        )
        is_valid = (
            envelope["fault"].isNull()
            & (size(envelope["items"]) == 3)
            & sentinels_match
        )
        return when(is_valid, payload.dropFields(_SENTINEL_FIELD))

    # Bind the parsed value to a lambda variable so the optimizer does not re-parse it for each use.
    return transform(array(parsed), extract_valid_payload)[0]


def encode_object(column_names: Sequence[str]) -> Column:
    """Serialize the given columns as a single-line JSON object, including null fields."""
    return to_json(struct(*column_names), {"ignoreNullFields": "false"})
