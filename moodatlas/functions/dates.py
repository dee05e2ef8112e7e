"""Strict date parsing and fixed date formats, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null for anything else."""
    return F.when(text.rlike(rf"\A{ISO_DAY}\z"), text.try_cast("date"))


def leading_date(text: Column) -> Column:
    """Parse the date prefix of an ISO date or timestamp, returning null if it is invalid."""
    return parse_date(F.substring(text, 1, len("yyyy-MM-dd")))


def iso_midnight(day: Column) -> Column:
    """The start of a day as the results API spells it: ``2022-03-05T00:00:00.000Z``."""
    return F.concat(day.cast("string"), F.lit("T00:00:00.000Z"))


def date_label(day: Column) -> Column:
    """Format a date as a dashboard label: ``05 Mar``."""
    return F.date_format(day, "dd MMM")


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return F.date_sub(day, F.weekday(day))
