"""Filter predicates for posts. Null inputs are always filtered out."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME_OF_DAY = r"\A([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"


def is_place(near: Column) -> Column:
    """Check that ``near`` starts with A-Z, but not with ``False`` from a misaligned CSV record."""
    # Unlike a regex, a range predicate is pushed down to Parquet. "[" is the character after "Z".
    return (near >= "A") & (near < "[") & ~near.startswith("False")


def has_min_tokens(tweet: Column, min_tokens: int) -> Column:
    """Check that ``tweet`` has at least ``min_tokens`` space-delimited (possibly empty) tokens."""
    if min_tokens <= 1:
        return tweet.isNotNull()
    return F.substring_index(tweet, " ", min_tokens - 1) != tweet


def is_time_of_day(post_time: Column) -> Column:
    """Check that ``post_time`` fully matches ``hour:minute:second``. Ads arrive without one."""
    return post_time.rlike(_TIME_OF_DAY)


def is_included_date(day: Column, excluded_dates: Sequence[date]) -> Column:
    """Check that ``day`` is not in ``excluded_dates``."""
    return ~day.isin(*excluded_dates) if excluded_dates else day.isNotNull()


def is_within_day(timestamp: Column, day: date) -> Column:
    """Check that a UTC timestamp falls on ``day``, using a half-open range to allow pushdown."""
    start, end = (
        F.lit(bound).cast("timestamp_ntz") for bound in (day, day + timedelta(days=1))
    )
    return (timestamp >= start) & (timestamp < end)
