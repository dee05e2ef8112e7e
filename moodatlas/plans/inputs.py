"""Input loading and preprocessing shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodatlas.operators.cleaning import (
    clean_posts,
    filter_scorable_posts,
    with_clean_text,
)
from moodatlas.operators.word_lists import StopWords
from moodatlas.scoring import Scorer
from moodatlas.scoring.annotations import AnnotationScorer
from moodatlas.scoring.lexicon import LexiconScorer
from moodatlas.sources.document_store import DocumentStore
from moodatlas.sources.file_tree import lay_out
from moodatlas.sources.tables import load_table, load_texts
from moodatlas.study import Study
from moodatlas.workspace import new_folder_path


def load_lexicon_scorer(
    spark: SparkSession, data_dir: str, *, check: bool = False
) -> Scorer:
    """Load the default scorer from the ``lexicon`` table."""
    return LexiconScorer(load_table(spark, data_dir, "lexicon", check=check))


def load_annotation_scorer(
    spark: SparkSession, data_dir: str, *, check: bool = False
) -> Scorer:
    """Load a scorer that looks up posts in the ``model_annotations`` table."""
    return AnnotationScorer(
        load_table(spark, data_dir, "model_annotations", check=check)
    )


def stop_words(spark: SparkSession, data_dir: str) -> StopWords:
    """Load the stop words from the ``stop_words`` table."""
    return StopWords(load_table(spark, data_dir, "stop_words"))


def load_filtered_texts(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    """Load the ``country_posts`` that pass the main job's filters, with their cleaned text."""
    return with_clean_text(
        filter_scorable_posts(load_texts(spark, data_dir, "country_posts"), study)
    )


def scored_posts(
    spark: SparkSession, data_dir: str, study: Study, scorer: Scorer | None = None
) -> DataFrame:
    """Clean, tag and score the ``country_posts`` that pass the main job's filters."""
    scorer = scorer or load_lexicon_scorer(spark, data_dir)
    return scorer(clean_posts(load_texts(spark, data_dir, "country_posts"), study))


def load_stored_documents(
    spark: SparkSession, data_dir: str, store: str | None
) -> DataFrame:
    """Load all collections from the ``store`` folder if given, or else from ``store_documents``."""
    if store is None:
        return load_table(spark, data_dir, "store_documents")
    return DocumentStore(spark, store).export()


def resolve_collector_folder(
    spark: SparkSession, data_dir: str, folder: str | None
) -> str:
    """Return ``folder`` if given, or else a new collector folder restored from ``raw_files``."""
    if folder is None:
        folder = new_folder_path(spark, "collector-files")
        lay_out(load_texts(spark, data_dir, "raw_files"), folder)
    return folder
