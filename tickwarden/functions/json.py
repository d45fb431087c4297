"""Strict parsing of untrusted JSON using the variant type. Bad input yields null, not an error."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwarden.functions.numbers import AMOUNT_TYPE

# Spark's parser stops after the first value and ignores the rest of the text. A payload is parsed
# as ``[payload, marker]`` instead, so that trailing text displaces the marker or fails to parse.
# The marker is random so that a sender cannot spoof it.
_END_MARKER = secrets.token_hex(8)

_NEGATIVE_EXPONENT_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)[eE]-(\d++)\s*$"
_AMOUNT_SCALE = 10

# Valid range of epoch milliseconds: years 1 to 9999.
_FIRST_MILLIS = -62_135_596_800_000
_LAST_MILLIS = 253_402_300_799_999

# JSON representations of the values treated as falsy.
_FALSY = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")


def parse_object(text: Column) -> Column:
    """Parse JSON text into a variant document for use with ``get_field`` and ``is_object``."""
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{_END_MARKER}"]'))
    return F.try_parse_json(F.when(text.rlike(r"^\s*\{"), wrapped))


def is_object(document: Column) -> Column:
    """Check whether the parsed text was exactly one JSON object."""
    return F.try_variant_get(document, "$[1]", "string").eqNullSafe(_END_MARKER)


def get_field(document: Column, name: str, data_type: str) -> Column:
    """Extract a top-level field; null if it is missing or cannot be cast to ``data_type``."""
    return F.try_variant_get(document, f"$[0].{name}", data_type)


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: string, number, boolean, null, array or object."""
    type_names = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    type_map = F.create_map(
        *(F.lit(name) for pair in type_names.items() for name in pair)
    )
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return F.coalesce(F.try_element_at(type_map, spark_type), F.lit("number"))


def string_value(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_null_to_null(value: Column) -> Column:
    """Convert a JSON null to a SQL null."""
    return F.when(~F.is_variant_null(value), value)


def is_truthy(value: Column) -> Column:
    return ~F.coalesce(F.to_json(value), F.lit("null")).isin(*_FALSY)


def parse_epoch_millis(value: Column) -> Column:
    """Convert a JSON integer of epoch milliseconds to a timestamp."""
    millis = value.try_cast("bigint")
    is_valid = (F.schema_of_variant(value) == "BIGINT") & millis.between(
        _FIRST_MILLIS, _LAST_MILLIS
    )
    return F.timestamp_millis(F.when(is_valid, millis))


def parse_amount(text: Column) -> Column:
    """Parse a price or size as a decimal, rounding half up; null if non-numeric or out of range."""
    # Rescaling 1e-999999999 would stall a task. Such a number rounds to zero for any mantissa.
    exponent = F.regexp_extract(text, _NEGATIVE_EXPONENT_PATTERN, 1).try_cast("double")
    underflows = text.contains("-") & (exponent > F.length(text) + _AMOUNT_SCALE)
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(underflows, "0").when(is_ascii, text).try_cast(AMOUNT_TYPE)
