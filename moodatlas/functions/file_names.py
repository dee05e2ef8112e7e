"""Build and parse collector file names: ``<feed>[_<country>[_<city>]]_<day>_tweets.csv``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodatlas.functions.dates import ISO_DAY

COUNTRY_FILE = "country"
CITY_FILE = "city"
OTHER_FILE = "other"


def batch_name(*keys: Column | str) -> Column:
    """Build a batch file name from ``keys``, which start with the feed and end with the date."""
    return F.concat_ws("_", *keys, F.lit("tweets.csv"))


def file_keys(file_path: Column, feeds: Iterable[str]) -> dict[str, Column]:
    """Parse ``kind``, ``feed``, ``country``, ``city`` and ``batch_date`` from a file name.

    Parent directories are ignored. A city may contain underscores, but a country may not. A name
    that does not fully match a country or city batch with a valid date gets the kind ``other`` and
    null keys.
    """
    name = F.substring_index(file_path, "/", -1)
    pattern = rf"(?s)\A({'|'.join(feeds)})_([^_]+)(?:_(.+))?_({ISO_DAY})_tweets\.csv\z"
    feed, country, city, day = (
        F.regexp_extract(name, pattern, group) for group in (1, 2, 3, 4)
    )
    batch_date = F.when(day != "", day.try_cast("date"))
    is_batch = batch_date.isNotNull()
    return {
        "kind": F.when(~is_batch, OTHER_FILE)
        .when(city == "", COUNTRY_FILE)
        .otherwise(CITY_FILE),
        "feed": F.when(is_batch, feed),
        "country": F.when(is_batch, country),
        "city": F.when(is_batch & (city != ""), city),
        "batch_date": batch_date,
    }
