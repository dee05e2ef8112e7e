"""Tests for training a sentiment model and using it in place of the lexicon scorer."""

from __future__ import annotations

from statistics import mean

import pytest
from pyspark.sql import functions as F

from moodatlas import DEFAULT_STUDY
from moodatlas.operators.aggregates import explode_views, mean_sentiment
from moodatlas.plans import models, publishing_sql
from moodatlas.plans.inputs import scored_posts
from moodatlas.scoring.learned import ModelScorer, train_model
from tests.builders import make_df, write_tables
from tests.comparison import assert_rows, run_sql

HOLDOUT_SQL = """
SELECT label_id, label FROM labeled_posts
WHERE holdout AND label IN ('positive', 'negative') AND tweet IS NOT NULL
"""


@pytest.fixture(scope="module")
def training(spark, sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("training")
    predictions = models.train_sentiment_model(
        spark, sample_dir, output=str(output_dir)
    ).collect()
    return f"{output_dir}/model", predictions


def test_holdout_accuracy(sample_dir, training):
    _, predictions = training
    assert_rows([row[:2] for row in predictions], run_sql(sample_dir, HOLDOUT_SQL))
    assert all(
        (row.predicted == "positive") == (row.sentiment > 0.5) for row in predictions
    )
    assert mean(row.predicted == row.label for row in predictions) >= 0.7


def test_edge_case_texts_get_valid_probabilities(spark, awkward_dir):
    predictions = models.train_sentiment_model(spark, awkward_dir).collect()
    assert_rows([row[:2] for row in predictions], run_sql(awkward_dir, HOLDOUT_SQL))
    assert all(0 <= row.sentiment <= 1 for row in predictions)


def test_holdout_posts_do_not_leak_into_training(spark, tmp_path):
    examples = [("good", "positive", False), ("bad", "negative", False)] * 5
    examples += [("good", "negative", True)] * 50 + [("unseen", "positive", True)] * 50
    labeled_posts = [
        {"label_id": index, "tweet": tweet, "label": label, "holdout": holdout}
        for index, (tweet, label, holdout) in enumerate(examples)
    ]
    predictions_df = models.train_sentiment_model(
        spark, write_tables(tmp_path, labeled_posts=labeled_posts)
    )
    expected = [("negative", 6 / 7, "positive"), ("positive", 0.5, "negative")]
    assert_rows(predictions_df.drop("label_id").distinct(), expected)


def test_trains_on_single_class(spark):
    train_df = make_df(spark, [("bad", "negative")] * 3, "text string, label string")
    assert ModelScorer(train_model(train_df))(train_df).first().sentiment < 0.5


def test_published_means_match_saved_model_scores(spark, sample_dir, training):
    scores_df = models.score_posts_model(spark, sample_dir, model=training[0])
    published_df = models.daily_sentiment_model(spark, sample_dir)
    assert_rows(
        published_df,
        mean_sentiment(explode_views(scores_df), "view", "location", "date"),
    )
    counts_sql = f"SELECT * EXCLUDE (sentiment) FROM ({publishing_sql.DAILY_SENTIMENT})"
    assert_rows(published_df.drop("sentiment"), run_sql(sample_dir, counts_sql))


def test_model_scores_correlate_with_lexicon_polarity(spark, sample_dir, training):
    lexicon_scores_df = scored_posts(spark, sample_dir, DEFAULT_STUDY)
    posts_df = lexicon_scores_df.select(
        "text", F.signum(F.col("sentiment") - 0.5).alias("lean")
    )
    means = dict(
        ModelScorer.load(training[0])(posts_df)
        .groupBy("lean")
        .avg("sentiment")
        .collect()
    )
    assert means[1] - means[-1] >= 0.1
