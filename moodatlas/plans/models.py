"""Jobs for training, applying and evaluating sentiment scorers.

Jobs that apply a trained model take the saved model's directory as ``model``. If it is omitted,
they first train a model on the ``labeled_posts`` table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodatlas import schemas
from moodatlas.operators import evaluation
from moodatlas.operators.cleaning import with_clean_text, with_topic
from moodatlas.plans.inputs import (
    load_filtered_texts,
    load_lexicon_scorer,
    scored_posts,
)
from moodatlas.plans.publishing import daily_sentiment
from moodatlas.scoring import Scorer
from moodatlas.scoring.annotations import AnnotationScorer, keep_first_annotation
from moodatlas.scoring.learned import (
    ModelScorer,
    predicted_label,
    filter_labeled_posts,
    train_model,
)
from moodatlas.scoring.neural import OnnxScorer
from moodatlas.sources.file_tree import lay_out
from moodatlas.sources.partitioned import PartitionedTable
from moodatlas.sources.tables import has_table, load_table, load_texts
from moodatlas.study import DEFAULT_STUDY, Study
from moodatlas.workspace import new_folder_path


def _load_labeled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_clean_text(
        filter_labeled_posts(load_texts(spark, data_dir, "labeled_posts"))
    )


def _train_and_save(labeled_posts: DataFrame, output: str | None = None) -> str:
    model_dir = (
        f"{output or new_folder_path(labeled_posts.sparkSession, 'training')}/model"
    )
    train_model(labeled_posts.filter(~F.col("holdout"))).save(model_dir)
    return model_dir


def _load_model_scorer(spark: SparkSession, data_dir: str, model: str | None) -> Scorer:
    return ModelScorer.load(
        model or _train_and_save(_load_labeled_texts(spark, data_dir))
    )


def train_sentiment_model(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Train a model on labeled posts, save it, and score the holdout set with the saved model.

    The model is saved to ``<output>/model``. An existing model is never overwritten.
    """
    labeled_posts = _load_labeled_texts(spark, data_dir)
    scorer = ModelScorer.load(_train_and_save(labeled_posts, output))
    predicted = predicted_label(F.col("sentiment")).alias("predicted")
    return scorer(labeled_posts.filter("holdout")).select(
        "label_id", "label", "sentiment", predicted
    )


def score_posts_model(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Score the filtered posts with a saved model and write them to ``<output>/scored_posts``."""
    output = output or new_folder_path(spark, "scoring")
    scored = scored_posts(
        spark, data_dir, study, _load_model_scorer(spark, data_dir, model)
    )
    table = PartitionedTable(
        spark, f"{output}/scored_posts", schemas.SCORED_POSTS, ("date",)
    )
    table.overwrite(scored)
    return table.read()


def daily_sentiment_model(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    store: str | None = None,
    mode: str = "replace_dates",
    dates: Sequence[date] = (),
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Run the main job with a saved model instead of the lexicon."""
    scorer = _load_model_scorer(spark, data_dir, model)
    return daily_sentiment(
        spark, data_dir, store=store, mode=mode, dates=dates, study=study, scorer=scorer
    )


def _restore_model_files(spark: SparkSession, data_dir: str) -> str:
    """Extract the ``model_files`` table to a new shared workspace directory and return its path."""
    if not has_table(spark, data_dir, "model_files"):
        raise FileNotFoundError(
            f"give a folder as model, or put model_files in {data_dir}"
        )
    files = load_table(spark, data_dir, "model_files", check=True).select(
        F.col("file_name").alias("file_path"),
        F.unbase64("content_base64").alias("file_text"),
    )
    model_dir = new_folder_path(spark, "network")
    lay_out(files, model_dir)
    return model_dir


def pretrained_sentiment_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Score the filtered posts with a pretrained model, returning annotations and probabilities.

    ``model`` is a directory in the layout that ``OnnxScorer`` expects. If it is omitted, the model
    is restored from the ``model_files`` table.
    """
    scorer = OnnxScorer(spark, model or _restore_model_files(spark, data_dir))
    return scored_posts(spark, data_dir, study, scorer).select(
        "post_id",
        "location",
        "date",
        "topic",
        "annotations",
        "positive",
        "negative",
        "sentiment",
    )


def evaluate_lexicon(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute per-topic classification metrics for the lexicon scorer on all labeled posts."""
    scored = load_lexicon_scorer(spark, data_dir)(
        with_topic(_load_labeled_texts(spark, data_dir), study)
    )
    return evaluation.classification_report(scored, "topic")


def scorer_agreement(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare lexicon and external model scores per country to check if either is redundant."""
    lexicon_scored = load_lexicon_scorer(spark, data_dir)(
        load_filtered_texts(spark, data_dir, study)
    )
    model_scorer = AnnotationScorer(
        keep_first_annotation(load_table(spark, data_dir, "model_annotations"))
    )
    scored = model_scorer(
        lexicon_scored.withColumnRenamed("sentiment", "lexicon_sentiment")
    )
    return evaluation.agreement_report(
        scored, "lexicon_sentiment", "sentiment", "location"
    )
