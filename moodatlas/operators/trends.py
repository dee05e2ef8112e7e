"""Comparisons of published results across dates and views.

All functions take the current results, with one row per view, location and date. A window over a
series therefore has at most one row per calendar day, regardless of how often the store was
rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodatlas.operators.series import SERIES_KEY


def compute_view_gap(
    results: DataFrame, first_view: str, second_view: str
) -> DataFrame:
    """Pivot two views by location and date; ``gap`` is the first sentiment minus the second."""
    views = (first_view, second_view)
    sentiment, count = (
        {view: F.max(F.when(F.col("view") == view, F.col(name))) for view in views}
        for name in ("sentiment", "count")
    )
    return (
        results.filter(F.col("view").isin(*views))
        .groupBy("location", "date")
        .agg(
            *(sentiment[view].alias(f"{view}_sentiment") for view in views),
            *(
                F.coalesce(count[view], F.lit(0)).alias(f"{view}_count")
                for view in views
            ),
            (sentiment[first_view] - sentiment[second_view]).alias("gap"),
        )
    )


def compute_rolling_mean(results: DataFrame, days: int = 7) -> DataFrame:
    """Compute each series' count-weighted mean over the trailing ``days``, per calendar day."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("date")
    fill_until = F.coalesce(
        F.date_sub(F.lead("date").over(series_window), 1), F.col("date")
    )
    daily = (
        results.filter(F.col("sentiment").isNotNull() & (F.col("count") > 0))
        .withColumn("until", fill_until)
        .withColumn(
            "day", F.explode(F.sequence(F.unix_date("date"), F.unix_date("until")))
        )
        .withColumn(
            "count", F.when(F.col("day") == F.unix_date("date"), F.col("count"))
        )
    )
    window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("day")
        .rowsBetween(1 - days, Window.currentRow)
    )
    n_posts = F.sum("count").over(window)
    return daily.select(
        *SERIES_KEY,
        F.date_from_unix_date("day").alias("date"),
        (F.sum(F.col("sentiment") * F.col("count")).over(window) / n_posts).alias(
            "sentiment"
        ),
        F.coalesce(n_posts, F.lit(0)).alias("count"),
    )


def detect_sentiment_shifts(
    results: DataFrame, history_days: int = 14, min_history: int = 7, min_z: float = 3.0
) -> DataFrame:
    """Return the results whose absolute z-score is at least ``min_z``.

    The baseline is the preceding ``history_days`` of the same series. It must contain at least
    ``min_history`` values and have non-zero variance.
    """
    lookback = (
        Window.partitionBy(*SERIES_KEY).orderBy("day").rangeBetween(-history_days, -1)
    )
    sentiment = F.col("sentiment")
    has_variance = F.min(sentiment).over(lookback) < F.max(sentiment).over(lookback)
    stddev = F.when(has_variance, F.stddev_samp(sentiment).over(lookback))
    baseline = F.avg(sentiment).over(lookback)
    return (
        results.filter(sentiment.isNotNull())
        .withColumn("day", F.unix_date("date"))
        .select(
            *SERIES_KEY,
            "date",
            sentiment,
            baseline.alias("baseline"),
            F.count("*").over(lookback).cast("int").alias("n_history"),
            F.try_divide(sentiment - baseline, stddev).alias("z"),
        )
        .filter((F.col("n_history") >= min_history) & (F.abs("z") >= min_z))
    )
