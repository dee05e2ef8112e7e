"""Build each country's daily batch from raw city search hits."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodatlas.functions.predicates import is_time_of_day
from moodatlas.operators.ranking import keep_last_by_key, with_position
from moodatlas.study import day_before

CITY_BATCH_KEYS = ("feed", "country", "city", "batch_date")

# Columns for manual inspection of a batch: identifiers, text, hashtags and engagement.
PREVIEW_COLUMNS = (
    "post_id",
    "post_date",
    "post_time",
    "username",
    "author_name",
    "tweet",
    "lang",
    "hashtags",
    "replies_count",
    "retweets_count",
    "likes_count",
)


def filter_by_run_date(df: DataFrame, run_date: date | None) -> DataFrame:
    """Keep rows whose ``batch_date`` is the day before ``run_date``, or all rows if it is None."""
    return (
        df
        if run_date is None
        else df.filter(F.col("batch_date") == day_before(run_date))
    )


def collect_batch_dates(df: DataFrame) -> list[date]:
    """Collect the distinct batch dates, oldest first. At most one row per day reaches the driver."""
    days = df.select(F.col("batch_date").cast("string")).dropna().distinct().collect()
    return sorted(date.fromisoformat(day) for (day,) in days)


def deduplicate_hits(hits: DataFrame) -> DataFrame:
    """Keep the latest record per link in each city batch, since it has the freshest counts."""
    return keep_last_by_key(hits, (*CITY_BATCH_KEYS, "link"), "ingest_seq")


def drop_ads(hits: DataFrame) -> DataFrame:
    """Drop ads, identified as hits without a valid ``post_time``."""
    return hits.filter(is_time_of_day(F.col("post_time")))


def clean_hits(hits: DataFrame) -> DataFrame:
    """Deduplicate, then drop ads, so a link whose latest record is an ad is removed entirely."""
    return drop_ads(deduplicate_hits(hits))


def apply_batch_metadata(hits: DataFrame) -> DataFrame:
    """Overwrite ``near`` with the batch's country and ``post_date`` with the batch date.

    The collector does not use UTC, so posts from one UTC day span two different dates.
    """
    return hits.withColumns(
        {"near": F.col("country"), "post_date": F.col("batch_date").cast("string")}
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def newest_first(date_column: str = "post_date") -> list[Column]:
    """Return descending sort keys, nulls last: date and time as strings, then ingestion order."""
    return [F.desc(date_column), F.desc("post_time"), F.desc("ingest_seq")]


def preview(hits: DataFrame) -> DataFrame:
    """Return each hit's ``PREVIEW_COLUMNS`` and newest-first ``position`` in its city batch."""
    projected = hits.select("ingest_seq", *CITY_BATCH_KEYS, *PREVIEW_COLUMNS)
    return with_position(projected, CITY_BATCH_KEYS, newest_first()).select(
        "ingest_seq", *CITY_BATCH_KEYS, "position", *PREVIEW_COLUMNS
    )


def duplicate_counts(hits: DataFrame) -> DataFrame:
    """Count each city batch's rows and the duplicates that ``deduplicate_hits`` would remove."""
    return (
        hits.groupBy(*CITY_BATCH_KEYS, "link")
        .count()
        .groupBy(*CITY_BATCH_KEYS)
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.col("count") - 1).alias("n_duplicates"),
        )
    )
