"""Filter, clean and topic-tag raw posts for scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodatlas.functions import predicates
from moodatlas.functions.dates import parse_date
from moodatlas.functions.text import CLEANING_STEPS
from moodatlas.functions.topics import contains_any, exclusive_topic
from moodatlas.operators.execution import with_column_once
from moodatlas.study import DEFAULT_STUDY, Study


def is_study_language(study: Study) -> Column:
    """Check whether ``lang`` exactly matches the study's language."""
    return F.col("lang") == study.language


def has_valid_location() -> Column:
    """Check whether ``near`` looks like a place name."""
    return predicates.is_place(F.col("near"))


def is_long_enough(study: Study) -> Column:
    """Check whether the raw text has enough tokens to express an opinion."""
    return predicates.has_min_tokens(F.col("tweet"), study.min_pieces)


def in_included_batch(study: Study) -> Column:
    """Check that ``batch_date`` is not one of the study's excluded dates."""
    return predicates.is_included_date(F.col("batch_date"), study.excluded_dates)


def is_scorable(study: Study) -> Column:
    """Check whether a post passes all four filters of the main job."""
    return (
        is_study_language(study)
        & has_valid_location()
        & is_long_enough(study)
        & in_included_batch(study)
    )


def filter_scorable_posts(posts: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Keep scorable posts and add the ``location`` and ``date`` grouping keys.

    Posts with an unparseable date are kept with a null ``date``.
    """
    return posts.filter(is_scorable(study)).withColumns(
        {"location": F.col("near"), "date": parse_date(F.col("post_date"))}
    )


def with_clean_text(posts: DataFrame) -> DataFrame:
    """Add ``text``, the cleaned form of ``tweet``.

    Each step is a separate projection, so it can check the text before running an expensive regex.
    Spark fuses the projections into one loop.
    """
    *early_steps, last_step = CLEANING_STEPS
    text = F.col("tweet")
    for step in early_steps:
        posts = posts.withColumn("text", step.apply(text))
        text = F.col("text")
    return with_column_once(posts, "text", last_step.apply(text))


def with_cleaning_steps(posts: DataFrame) -> DataFrame:
    """Add the output of each ``tweet`` cleaning step as a column named after that step."""
    text = F.col("tweet")
    for step in CLEANING_STEPS:
        posts = posts.withColumn(step.name, step.apply(text))
        text = F.col(step.name)
    return posts


def with_topic(posts: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Add ``has_<topic>`` flags from keyword matches in ``text``, and the resulting ``topic``."""
    flags = {
        f"has_{name}": contains_any(F.col("text"), keywords)
        for name, keywords in study.topics.items()
    }
    return posts.withColumns(flags).withColumn(
        "topic", exclusive_topic([F.col(flag) for flag in flags])
    )


def clean_posts(posts: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Filter raw posts and add ``location``, ``date``, ``text`` and ``topic``."""
    return with_topic(with_clean_text(filter_scorable_posts(posts, study)), study)


def filter_topic(
    posts: DataFrame, topic: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Keep posts tagged exclusively with the given topic."""
    return posts.filter(F.col("topic") == study.topic_codes[topic])
