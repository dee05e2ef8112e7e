"""Profile the collected data: languages, filter drop-off, missing batches and file counts."""

from __future__ import annotations

import operator
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodatlas.functions.file_names import COUNTRY_FILE, batch_name
from moodatlas.operators import cleaning
from moodatlas.study import DEFAULT_STUDY, Study


def _sum_or_zero(values: Column) -> Column:
    return F.coalesce(F.sum(values), F.lit(0))


def _feed_counts(study: Study) -> dict[str, Column]:
    return {f"n_{feed}": F.count_if(F.col("feed") == feed) for feed in study.feeds}


def language_shares(posts: DataFrame) -> DataFrame:
    """Return the count and share of each country's posts by language code, including null."""
    counts = posts.groupBy("country", "lang").agg(F.count("*").alias("n"))
    return counts.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy("country"))
    )


def filter_funnel_counts(
    posts: DataFrame, *keys: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count the rows left after each successive main job filter, per ``keys``, in one pass."""
    filters = {
        "n_english": cleaning.is_study_language(study),
        "n_located": cleaning.has_valid_location(),
        "n_long_enough": cleaning.is_long_enough(study),
        "n_kept": cleaning.in_included_batch(study),
    }
    cumulative_filters = accumulate(filters.values(), operator.and_)
    return posts.groupBy(*keys).agg(
        F.count("*").alias("n_raw"),
        *(
            F.count_if(passed).alias(name)
            for name, passed in zip(filters, cumulative_filters)
        ),
    )


def daily_feed_counts(posts: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Count each feed's rows per country and day as ``n_<feed>``; null marks a missing feed."""
    counts = (
        F.nullif(n, F.lit(0)).alias(name) for name, n in _feed_counts(study).items()
    )
    return posts.groupBy("country", "batch_date").agg(*counts)


def find_batch_gaps(
    posts: DataFrame, manifest: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find date ranges with no batch, per manifest country and feed, within the span of ``posts``.

    Each country and feed gets sentinel rows just before the first day and just after the last. A
    gap is then any step of more than a day between consecutive rows, so no date spine is needed.
    """
    first_day, last_day = posts.agg(F.min("batch_date"), F.max("batch_date")).first()
    sentinel_dates = F.array(
        F.date_sub(F.lit(first_day), 1), F.date_add(F.lit(last_day), 1)
    )
    sentinels = (
        manifest.select("country", F.lit(True).alias("is_fence"))
        .dropna()
        .withColumn("feed", F.explode(F.lit(list(study.feeds))))
        .withColumn("batch_date", F.explode(sentinel_dates))
    )
    batches = posts.select(
        "country", "feed", "batch_date", F.lit(False).alias("is_fence")
    )
    window = Window.partitionBy("country", "feed")
    previous_date = F.lag("batch_date").over(window.orderBy("batch_date"))
    return (
        batches.unionByName(sentinels)
        .distinct()
        .select(
            "country",
            "feed",
            F.date_add(previous_date, 1).alias("first_day"),
            F.date_sub("batch_date", 1).alias("last_day"),
            (F.datediff("batch_date", previous_date) - 1).alias("n_days"),
            F.bool_or("is_fence").over(window).alias("is_expected"),
        )
        .filter(F.col("is_expected") & (F.col("n_days") > 0))
        .drop("is_expected")
    )


def landed_totals(landed: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Compute raw table control totals per country and day: rows by feed, ids and characters."""
    return landed.groupBy("country", "batch_date").agg(
        *(n.alias(name) for name, n in _feed_counts(study).items()),
        F.count_distinct("post_id").alias("n_ids"),
        _sum_or_zero(F.length("tweet")).alias("tweet_chars"),
    )


def export_totals(posts: DataFrame) -> DataFrame:
    """Compute control totals for the worldwide batch of each feed and day."""
    return posts.groupBy("feed", "batch_date").agg(
        batch_name("feed", "batch_date").alias("batch_name"),
        F.count("*").alias("n_rows"),
        F.count_distinct("country").alias("n_countries"),
        _sum_or_zero(F.length("tweet")).alias("tweet_chars"),
        _sum_or_zero(F.col("likes_count")).alias("likes"),
    )


def audit_files(files: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Count the usable country files and those on excluded dates, per feed and country.

    ``files`` has a ``file_path`` and its file keys. Only the excluded paths are collected into a
    list, which holds one path per collector site and excluded date.
    """
    is_included = cleaning.in_included_batch(study)
    excluded_paths = F.sort_array(
        F.collect_list(F.when(~is_included, F.col("file_path")))
    )
    return (
        files.filter(F.col("kind") == COUNTRY_FILE)
        .groupBy("feed", "country")
        .agg(
            F.count_if(is_included).alias("n_kept"),
            F.count_if(~is_included).alias("n_excluded"),
            F.array_join(excluded_paths, ";").alias("excluded_files"),
        )
    )
