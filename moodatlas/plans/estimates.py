"""Approximations with known error bounds for metrics that are too expensive to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodatlas.operators import sketches
from moodatlas.operators.cleaning import filter_scorable_posts, with_clean_text
from moodatlas.operators.sampling import sample_per_group
from moodatlas.operators.terms import explode_terms
from moodatlas.plans.inputs import (
    load_annotation_scorer,
    load_filtered_texts,
    load_lexicon_scorer,
    stop_words,
)
from moodatlas.scoring import Scorer
from moodatlas.sources.tables import load_table
from moodatlas.study import DEFAULT_STUDY, Study


def approx_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct author and post counts for each country, per day and in total."""
    return sketches.reach(load_table(spark, data_dir, "country_posts"))


def approx_score_quantiles(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate model score quantiles per country, to show the distribution beyond the mean."""
    posts = filter_scorable_posts(load_table(spark, data_dir, "country_posts"), study)
    return sketches.estimate_score_quantiles(
        load_annotation_scorer(spark, data_dir)(posts), "location"
    )


def approx_frequent_terms(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = 0.002,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Estimate the most frequent terms without counting the whole vocabulary."""
    terms = explode_terms(
        load_filtered_texts(spark, data_dir, study), stop_words(spark, data_dir)
    )
    return sketches.estimate_frequent_terms(terms, min_share)


def sampled_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = 300,
    seed: int = 0,
    study: Study = DEFAULT_STUDY,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Estimate each country's sentiment by cleaning and scoring only a random sample.

    Sampling depends only on the posts themselves, not on the row count or storage layout.
    """
    posts = filter_scorable_posts(load_table(spark, data_dir, "country_posts"), study)
    post_counts = posts.groupBy("location").count()
    sample = sample_per_group(
        posts.select("location", "post_id", "tweet"), ["location"], size, seed
    )
    scored = (scorer or load_lexicon_scorer(spark, data_dir))(with_clean_text(sample))
    estimates = scored.groupBy("location").agg(
        F.count("*").alias("n_sampled"), F.avg("sentiment").alias("sentiment")
    )
    return post_counts.join(estimates, "location")
