"""Reports on data coverage and on the rows that the main job filters out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodatlas.functions.topics import classify_topic
from moodatlas.operators import aggregates, profiles
from moodatlas.plans.inputs import load_filtered_texts, scored_posts
from moodatlas.sources.tables import load_table
from moodatlas.study import DEFAULT_STUDY, TOPIC_KEYWORDS_AS_WRITTEN, Study


def language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw posts by country and language, to show what single-language scoring excludes."""
    return profiles.language_shares(load_table(spark, data_dir, "country_posts"))


def filter_funnel(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count the raw rows remaining after each of the main job's filters, per feed and day."""
    posts = load_table(spark, data_dir, "country_posts")
    return profiles.filter_funnel_counts(posts, "feed", "batch_date", study=study)


def pair_feeds(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Pivot each country's daily post counts by feed, to show missing batches."""
    return profiles.daily_feed_counts(
        load_table(spark, data_dir, "country_posts"), study
    )


def coverage_gaps(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """List the date ranges with no posts for each manifest country and feed."""
    posts = load_table(spark, data_dir, "country_posts")
    return profiles.find_batch_gaps(
        posts, load_table(spark, data_dir, "country_manifest"), study
    )


def late_arrival_impact(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Measure how late-arriving posts changed the metrics of each affected country and day."""
    return aggregates.late_batches(scored_posts(spark, data_dir, study))


def compare_topic_presets(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count posts per country by their topics under the study's and the original keywords."""
    text = F.col("text")
    return (
        load_filtered_texts(spark, data_dir, study)
        .groupBy(
            "location",
            classify_topic(text, study.topics).alias("topic_corrected"),
            classify_topic(text, TOPIC_KEYWORDS_AS_WRITTEN).alias("topic_as_written"),
        )
        .agg(F.count("*").alias("n"))
    )
