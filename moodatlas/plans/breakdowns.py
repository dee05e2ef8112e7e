"""Additional breakdowns of lexicon sentiment: by week, city, feed, hashtag and engagement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodatlas.operators import aggregates, cleaning
from moodatlas.operators.batches import CITY_BATCH_KEYS, clean_hits
from moodatlas.plans.inputs import load_lexicon_scorer, scored_posts
from moodatlas.sources.tables import load_table
from moodatlas.study import DEFAULT_STUDY, Study


def sentiment_rollup(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Aggregate each view by country and week, with subtotals for each and a grand total."""
    return aggregates.weekly_rollup(scored_posts(spark, data_dir, study), study)


def deduplicated_sentiment(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute daily sentiment deduplicated by link, alongside the published metric.

    The published metric counts a post once for every feed and city it was collected from.
    """
    return aggregates.link_deduplicated_sentiment(scored_posts(spark, data_dir, study))


def engagement_weighted_sentiment(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute daily sentiment weighted by replies, reposts and likes to account for reach."""
    return aggregates.engagement_weighted_views(
        scored_posts(spark, data_dir, study), study
    )


def feed_topic_matrix(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Cross-tabulate posts by source feed and the topic detected in their text, per day."""
    return aggregates.topics_by_feed(scored_posts(spark, data_dir, study))


def hashtag_sentiment(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each hashtag's volume, country count, peak date and mean sentiment."""
    may_have_tags = F.col("hashtags").contains("'")
    return aggregates.aggregate_by_hashtag(
        scored_posts(spark, data_dir, study).filter(may_have_tags)
    )


def city_sentiment(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Aggregate sentiment by searched city, with post volume relative to population."""
    hits = load_table(spark, data_dir, "city_posts").select(
        *CITY_BATCH_KEYS, "link", "ingest_seq", "post_time", "lang", "tweet"
    )
    valid_hits = clean_hits(hits).filter(
        cleaning.is_study_language(study)
        & cleaning.is_long_enough(study)
        & cleaning.in_included_batch(study)
    )
    scored = load_lexicon_scorer(spark, data_dir)(cleaning.with_clean_text(valid_hits))
    return aggregates.aggregate_by_city(scored, load_table(spark, data_dir, "cities"))
