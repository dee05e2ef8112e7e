"""Strictly typed JSON accessors built on Spark's variant type.

``from_json`` coerces between JSON types, and one malformed field can invalidate its siblings. A
variant preserves each value's type, so ``"5"``, ``5`` and ``5.0`` remain distinguishable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def member(value: Column, name: str) -> Column:
    """Return a JSON object member, or null if it is missing or ``value`` is not an object."""
    return F.try_variant_get(value, f"$.{name}", "variant")


def _variant_get_if(value: Column, condition: Column, sql_type: str) -> Column:
    return F.when(condition, F.try_variant_get(value, "$", sql_type))


def as_string(value: Column) -> Column:
    """Extract a JSON string, returning null for any other value."""
    return _variant_get_if(value, F.schema_of_variant(value) == "STRING", "string")


def as_integer(value: Column) -> Column:
    """Extract a JSON integer that fits in a bigint, returning null for any other value."""
    return _variant_get_if(value, F.schema_of_variant(value) == "BIGINT", "bigint")


def as_number(value: Column) -> Column:
    """Extract a JSON number as a double, returning null for any other value."""
    type_name = F.substring_index(F.schema_of_variant(value), "(", 1)
    return _variant_get_if(
        value, type_name.isin("BIGINT", "DECIMAL", "DOUBLE"), "double"
    )


def as_array(value: Column) -> Column:
    """Extract a JSON array as an array of variants, returning null for any other value."""
    return F.try_variant_get(value, "$", "array<variant>")


def is_absent_or_null(value: Column) -> Column:
    """Check whether a member is missing or is a JSON ``null``."""
    return value.isNull() | F.is_variant_null(value)
