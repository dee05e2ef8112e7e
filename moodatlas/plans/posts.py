"""Standalone jobs for the main job's per-post stages, for inspecting their output on real posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodatlas.operators.cleaning import with_clean_text, with_topic
from moodatlas.plans.inputs import load_lexicon_scorer
from moodatlas.scoring.annotations import unpack_annotations
from moodatlas.sources.tables import load_table, load_texts
from moodatlas.study import DEFAULT_STUDY, Study


def _load_cleaned_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_clean_text(
        load_texts(spark, data_dir, "country_posts").select("post_id", "tweet")
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip URLs, emoji, mentions, entities and punctuation from each post and lowercase it."""
    return _load_cleaned_texts(spark, data_dir).select("post_id", "text")


def tag_topic(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Flag the topics mentioned in each post's cleaned text and assign the post's topic."""
    return with_topic(_load_cleaned_texts(spark, data_dir), study).drop("tweet", "text")


def score_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each post from its positive and negative word counts."""
    scored = load_lexicon_scorer(spark, data_dir)(_load_cleaned_texts(spark, data_dir))
    return scored.select("post_id", "n_positive", "n_negative", "sentiment")


def annotation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a numeric score from each external model annotation, by key and by position."""
    return unpack_annotations(load_table(spark, data_dir, "model_annotations"))
