"""Reducing scored posts to mean sentiment, for the published views and for finer questions.

Every function here is made of sums, counts and extremes, which tasks reduce before the shuffle.
A hot country or day therefore costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodatlas.functions.dates import week_start
from moodatlas.functions.text import hashtag_set
from moodatlas.functions.topics import views_for_topic
from moodatlas.operators.cleaning import (
    clean_posts,
    in_included_batch,
    filter_scorable_posts,
)
from moodatlas.scoring import Scorer
from moodatlas.study import DEFAULT_STUDY, OVERALL, Study

_TOTAL_COLUMNS = ("score_sum", "n_scored", "n_rows")


def explode_views(scored: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """One row per post and ``view`` that it enters, so that all views share one aggregation."""
    return scored.withColumn("view", F.explode(views_for_topic(F.col("topic"), study)))


def mean_sentiment(scored: DataFrame, *keys: str) -> DataFrame:
    """The mean of the non-null scores as ``sentiment`` and the number of rows as ``count``."""
    return scored.groupBy(*keys).agg(*_mean_and_count())


def _mean_and_count() -> list[Column]:
    return [F.avg("sentiment").alias("sentiment"), F.count("*").alias("count")]


def score_totals(scored: DataFrame, *keys: Column | str) -> DataFrame:
    """The additive parts of ``mean_sentiment``, which can be stored and added up later."""
    return scored.groupBy(*keys).agg(
        F.sum("sentiment").alias("score_sum"),
        F.count("sentiment").alias("n_scored"),
        F.count("*").alias("n_rows"),
    )


def sum_score_totals() -> list[Column]:
    """The aggregates that add up rows of ``score_totals``."""
    return [F.sum(name).alias(name) for name in _TOTAL_COLUMNS]


def means_of_totals(totals: DataFrame) -> DataFrame:
    """Turn rows of ``score_totals`` into those of ``mean_sentiment``."""
    means = {
        "sentiment": F.try_divide("score_sum", "n_scored"),
        "count": F.col("n_rows"),
    }
    return totals.withColumns(means).drop(*_TOTAL_COLUMNS)


def daily_views(
    posts: DataFrame,
    scorer: Scorer,
    study: Study = DEFAULT_STUDY,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """The main computation: from raw posts to the mean sentiment per view, location and date."""
    scored = scorer(clean_posts(posts, study))
    return mean_sentiment(
        explode_views(scored, study), *extra_keys, "view", "location", "date"
    )


def daily_views_with_lineage(
    posts: DataFrame, scorer: Scorer, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """``daily_views``, telling where a result came from if its own day's batch gave it no post.

    ``stray_batches`` then holds the ``first`` and ``last`` batch day of its posts. Else it is null.
    """
    batch_date = F.col("batch_date")
    span = F.struct(F.min(batch_date).alias("first"), F.max(batch_date).alias("last"))
    stray = F.when(~F.bool_or(batch_date.eqNullSafe(F.col("date"))), span).alias(
        "stray_batches"
    )
    in_views = explode_views(scorer(clean_posts(posts, study)), study)
    return in_views.groupBy("view", "location", "date").agg(*_mean_and_count(), stray)


def batch_and_topic_views(
    posts: DataFrame, batches: DataFrame, scorer: Scorer, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """The overall view by each post's file and the topic views by what the post says, in one pass.

    Each ``country`` and ``batch_date`` of ``batches`` has an overall row, even without posts.
    """
    is_overall = F.col("view") == OVERALL
    in_views = explode_views(scorer(clean_posts(posts, study)), study).select(
        "view",
        F.when(is_overall, F.col("country"))
        .otherwise(F.col("location"))
        .alias("location"),
        F.when(is_overall, F.col("batch_date")).otherwise(F.col("date")).alias("date"),
        "sentiment",
        F.lit(1).alias("n"),
    )
    placeholders = batches.select(
        F.lit(OVERALL), "country", "batch_date", F.lit(None), F.lit(0)
    )
    return (
        in_views.union(placeholders)
        .groupBy("view", "location", "date")
        .agg(F.avg("sentiment").alias("sentiment"), F.sum("n").alias("count"))
    )


def batch_means(
    posts: DataFrame, scorer: Scorer, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """The mean and number of scores in each country batch, keyed by the file's country and day.

    A batch in which nothing is scored still has a row. ``scorer`` gets the posts uncleaned.
    """
    keys = ("country", "batch_date")
    scores = scorer(filter_scorable_posts(posts, study)).select(*keys, "sentiment")
    batches = posts.filter(in_included_batch(study)).select(*keys)
    return (
        scores.unionByName(batches, allowMissingColumns=True)
        .groupBy(F.col("country").alias("location"), F.col("batch_date").alias("date"))
        .agg(F.avg("sentiment").alias("sentiment"), F.count("sentiment").alias("count"))
    )


def weekly_rollup(scored: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Each view by location and week, by location, by week and in total, from dated posts."""
    dated = explode_views(scored.filter(F.col("date").isNotNull()), study)
    weekly = score_totals(
        dated, "view", "location", week_start(F.col("date")).alias("week")
    )
    levels = F.lit(["location_week", "location", "week", "total"])
    return (
        weekly.groupingSets(
            [
                ("view", "location", "week"),
                ("view", "location"),
                ("view", "week"),
                ("view",),
            ],
            "view",
            "location",
            "week",
        )
        .agg(
            F.get(levels, F.grouping_id().cast("int")).alias("level"),
            *sum_score_totals(),
        )
        .transform(means_of_totals)
        .select("view", "level", "location", "week", "sentiment", "count")
    )


def engagement_weighted_views(
    scored: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """The daily views with each post weighted by 1 plus its replies, reposts and likes.

    ``top_share`` is the heaviest post's part of the weight, which exposes a day ruled by one post.
    """
    engagement = ("replies_count", "retweets_count", "likes_count")
    weight = sum((F.greatest(name, F.lit(0)) for name in engagement), F.lit(1))
    return (
        explode_views(scored.withColumn("weight", weight), study)
        .groupBy("view", "location", "date")
        .agg(
            F.count("*").alias("count"),
            F.sum("weight").alias("total_weight"),
            (F.sum(F.col("weight") * F.col("sentiment")) / F.sum("weight")).alias(
                "sentiment"
            ),
            (F.max("weight") / F.sum("weight")).alias("top_share"),
        )
    )


def link_deduplicated_sentiment(scored: DataFrame) -> DataFrame:
    """Daily sentiment with each link counted once, beside the raw figures that count every row."""
    return (
        score_totals(scored, "location", "date", "link")
        .groupBy("location", "date")
        .agg(
            F.sum("n_rows").alias("count_raw"),
            F.try_divide(F.sum("score_sum"), F.sum("n_scored")).alias("sentiment_raw"),
            F.count("*").alias("count"),
            F.avg(F.try_divide("score_sum", "n_scored")).alias("sentiment"),
        )
    )


def topics_by_feed(scored: DataFrame) -> DataFrame:
    """Per day and feed, each topic's number of posts, share of the feed and mean sentiment."""
    n = F.col("count")
    share = n / F.sum(n).over(Window.partitionBy("batch_date", "feed"))
    return mean_sentiment(scored, "batch_date", "feed", "topic").select(
        "batch_date", "feed", "topic", n.alias("n"), share.alias("share"), "sentiment"
    )


def late_batches(scored: DataFrame, late_after_days: int = 2) -> DataFrame:
    """The country batches with posts that missed the next day's run, with and without them."""
    delay = F.datediff(F.col("arrived_at").cast("date"), "batch_date")
    is_late = delay >= late_after_days
    return (
        scored.groupBy("country", "batch_date")
        .agg(
            F.count_if(~is_late).alias("n_on_time"),
            F.count_if(is_late).alias("n_late"),
            F.avg(F.when(~is_late, F.col("sentiment"))).alias("sentiment_on_time"),
            F.avg("sentiment").alias("sentiment_all"),
            F.max(delay).alias("max_delay_days"),
        )
        .filter(F.col("n_late") > 0)
    )


def aggregate_by_city(scored: DataFrame, cities: DataFrame) -> DataFrame:
    """Each city's sentiment and posts per 100,000 people. Of namesakes, the first listed counts."""
    populations = cities.groupBy("country", F.col("city_ascii").alias("city")).agg(
        F.min_by("population", F.struct("city_rank", "city_id")).alias("population")
    )
    population = F.col("population")
    rate = F.when(population > 0, F.col("count") * 100_000.0 / population)
    return (
        mean_sentiment(scored, "country", "city")
        .join(populations, ["country", "city"], "left")
        .select(
            "country",
            "city",
            "count",
            "sentiment",
            population,
            rate.alias("posts_per_100k"),
        )
    )


def aggregate_by_hashtag(scored: DataFrame) -> DataFrame:
    """Each hashtag's posts, locations, mean sentiment and busiest day, the earliest on a tie."""
    tagged = scored.withColumn("tag", F.explode(hashtag_set(F.col("hashtags"))))
    # A tag gets one row per location and one per day, rather than one per combination of the two.
    margins = tagged.groupingSets(
        [("tag", "location"), ("tag", "batch_date")], "tag", "location", "batch_date"
    ).agg(F.count("*").alias("n"), F.sum("sentiment").alias("score_sum"))
    is_day = F.col("batch_date").isNotNull()
    n = F.sum(F.when(is_day, F.col("n")))
    busiest_first = F.when(is_day, F.struct(-F.col("n"), "batch_date"))
    return margins.groupBy("tag").agg(
        n.alias("n"),
        F.count("location").alias("n_locations"),
        (F.sum(F.when(is_day, F.col("score_sum"))) / n).alias("sentiment"),
        F.min_by("batch_date", busiest_first).alias("peak_date"),
    )
