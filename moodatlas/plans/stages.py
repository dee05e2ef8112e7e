"""Intermediate outputs of the larger jobs, for inspecting a single stage without publishing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodatlas.operators import aggregates, batches, cleaning, profiles, search, series
from moodatlas.operators.documents import get_latest_results, filter_valid_documents
from moodatlas.plans.inputs import (
    resolve_collector_folder,
    scored_posts,
    load_stored_documents,
)
from moodatlas.plans.landing import read_day_folder
from moodatlas.sources.post_files import (
    FILE_COLUMNS,
    select_batch_files,
    checked_records,
    get_valid_records,
)
from moodatlas.sources.tables import load_table, load_texts
from moodatlas.study import DEFAULT_CUTOFF, DEFAULT_RUN_DATE, DEFAULT_STUDY, Study


def attach_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country, city and batch date of each archived post."""
    archive = load_table(spark, data_dir, "post_archive")
    enriched = search.attach_country(archive, load_table(spark, data_dir, "cities"))
    return enriched.select("post_id", "country", "city", "batch_date")


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest hit for each link in each city batch, before ads are filtered out."""
    return batches.deduplicate_hits(load_table(spark, data_dir, "city_posts"))


def scan_glob(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    names: str = "*_tweets.csv",
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Read the batch files whose names match a glob, adding the file's keys to each record."""
    tree = select_batch_files(
        spark, resolve_collector_folder(spark, data_dir, files), study, names=names
    )
    return get_valid_records(checked_records(tree)).select(
        "file_path", *FILE_COLUMNS, "kind", "feed", "country", "city", "batch_date"
    )


def union_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Union the previous day's files from all feeds. Posts are not deduplicated across feeds."""
    root = resolve_collector_folder(spark, data_dir, files)

    def read_feed(feed: str) -> DataFrame:
        records = read_day_folder(
            spark, data_dir, files=root, run_date=run_date, feed=feed
        )
        return records.withColumn("feed", F.lit(feed))

    return batches.union_batches(*map(read_feed, study.feeds))


def row_counts(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count all posts before and after each filter of the main job."""
    return profiles.filter_funnel_counts(
        load_table(spark, data_dir, "country_posts"), study=study
    )


def cleaning_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's text after every cleaning step, to trace what each step removes."""
    posts = load_texts(spark, data_dir, "country_posts").select("post_id", "tweet")
    return cleaning.with_cleaning_steps(posts)


def clean_posts(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the filtered, cleaned and tagged posts exactly as they are passed to a scorer."""
    posts = cleaning.clean_posts(load_texts(spark, data_dir, "country_posts"), study)
    return posts.select("post_id", "location", "date", "text", "topic")


def sentiment_overall(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute only the overall view: mean sentiment per country and day across all topics."""
    return aggregates.mean_sentiment(
        scored_posts(spark, data_dir, study), "location", "date"
    )


def _compute_topic_view(
    spark: SparkSession, data_dir: str, topic: str, study: Study
) -> DataFrame:
    topic_posts = cleaning.filter_topic(
        scored_posts(spark, data_dir, study), topic, study
    )
    return aggregates.mean_sentiment(topic_posts, "location", "date")


def sentiment_ukraine(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the ``ukraine`` topic view, scoring only that topic's posts."""
    return _compute_topic_view(spark, data_dir, "ukraine", study)


def sentiment_russia(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the ``russia`` topic view, scoring only that topic's posts."""
    return _compute_topic_view(spark, data_dir, "russia", study)


def country_series(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return the latest results as one row per series, with an array of points for charting."""
    latest_results = get_latest_results(load_stored_documents(spark, data_dir, store))
    return series.build_nested_series(latest_results, cutoff)


def shown_dates(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """List the dates on the axis of each view's chart."""
    documents = filter_valid_documents(load_stored_documents(spark, data_dir, store))
    return series.get_axis_dates(documents, cutoff)
