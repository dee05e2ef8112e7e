"""Streaming jobs that replay historical data from a stored table.

Each job replays its table in ``n_deliveries`` chunks, stopping and resuming the stream in between.
Afterwards, ``python -m moodatlas stream`` can continue consuming from ``<output>/inbox``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodatlas.operators.batches import CITY_BATCH_KEYS
from moodatlas.plans.inputs import load_lexicon_scorer, stop_words
from moodatlas.scoring import Scorer
from moodatlas.sources.tables import load_table, load_texts
from moodatlas.streaming import jobs
from moodatlas.study import DEFAULT_STUDY, Study
from moodatlas.workspace import new_folder_path

DELIVERIES = 3


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    n_deliveries: int = DELIVERIES,
) -> DataFrame:
    """Ingest posts as their files arrive, with exactly-once semantics across restarts."""
    stream = jobs.LandingStream(spark, output or new_folder_path(spark, "stream"))
    posts = stream.replay(
        load_table(spark, data_dir, "country_posts"), "arrived_at", n_deliveries
    )
    return posts.select(
        "country", "batch_date", "feed", "post_id", "link", "tweet", "arrived_at"
    )


def stream_prepare_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    n_deliveries: int = DELIVERIES,
) -> DataFrame:
    """Incrementally update the cleaned city batches, keeping the latest hit for each link."""
    stream = jobs.CityBatchStream(spark, output or new_folder_path(spark, "stream"))
    hits = stream.replay(
        load_table(spark, data_dir, "city_posts"), "ingest_seq", n_deliveries
    )
    return hits.select("ingest_seq", *CITY_BATCH_KEYS, "link", "post_id", "likes_count")


def stream_daily_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    n_deliveries: int = DELIVERIES,
    study: Study = DEFAULT_STUDY,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Update the daily views as posts arrive. Late-arriving posts update their day's results."""
    scorer = scorer or load_lexicon_scorer(spark, data_dir)
    stream = jobs.SentimentStream(
        spark, output or new_folder_path(spark, "stream"), scorer, study
    )
    return stream.replay(
        load_texts(spark, data_dir, "country_posts"), "arrived_at", n_deliveries
    )


def stream_topic_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    n_deliveries: int = DELIVERIES,
    study: Study = DEFAULT_STUDY,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Aggregate volume and sentiment per topic over six-hour windows that slide by one hour."""
    scorer = scorer or load_lexicon_scorer(spark, data_dir)
    stream = jobs.TopicWindowStream(
        spark, output or new_folder_path(spark, "stream"), scorer, study
    )
    return stream.replay(
        load_texts(spark, data_dir, "post_archive"), "post_id", n_deliveries
    )


def stream_word_cloud(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    n_deliveries: int = DELIVERIES,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Update each day's word cloud with exact term counts as posts arrive."""
    output = output or new_folder_path(spark, "stream")
    stream = jobs.WordCloudStream(spark, output, stop_words(spark, data_dir), study)
    return stream.replay(
        load_texts(spark, data_dir, "country_posts"), "arrived_at", n_deliveries
    )
