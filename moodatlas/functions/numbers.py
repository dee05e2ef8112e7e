"""Parsers for numeric strings. Invalid or out-of-range values become null, even in ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def parse_id(text: Column) -> Column:
    """Parse an ID of ASCII digits only, rejecting lossy spreadsheet notation like ``4.0e+12``."""
    return F.when(text.rlike(r"\A[0-9]++\z"), text.try_cast("bigint"))


def parse_count(text: Column) -> Column:
    """Parse a count of ASCII digits, allowing the trailing ``.0`` written by float columns."""
    digits = F.substring_index(text, ".", 1)
    return F.when(text.rlike(r"\A[0-9]++(?:\.0)?\z"), digits.try_cast("bigint"))


def parse_finite(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign, exponent and surrounding spaces."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)
