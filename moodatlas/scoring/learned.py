"""An MLlib scorer trained on manually labeled posts."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodatlas.filesystem import escape_glob
from moodatlas.functions.text import words
from moodatlas.scoring import NEGATIVE, NEUTRAL_SCORE, POSITIVE

DEFAULT_N_FEATURES = 1 << 17


def filter_labeled_posts(labeled_posts: DataFrame) -> DataFrame:
    """Keep posts with non-null text and a positive or negative label."""
    return labeled_posts.filter(
        F.col("label").isin(POSITIVE, NEGATIVE) & F.col("tweet").isNotNull()
    )


def predicted_label(sentiment: Column) -> Column:
    """Convert a score to a label: positive if above neutral, otherwise negative."""
    return F.when(sentiment > NEUTRAL_SCORE, POSITIVE).otherwise(NEGATIVE)


def _with_words(posts: DataFrame) -> DataFrame:
    return posts.withColumn("_words", words(F.coalesce("text", F.lit(""))))


def train_model(
    labeled_posts: DataFrame, n_features: int = DEFAULT_N_FEATURES
) -> PipelineModel:
    """Fit a naive Bayes model on the ``text`` and ``label`` columns.

    Words are hashed into binary features, so training is a single pass that sums integer
    counts. The model has a fixed size and does not depend on how the input is partitioned.
    """
    examples = labeled_posts.select(
        "text", (F.col("label") == POSITIVE).cast("double").alias("_class")
    )
    # One empty text per class smooths the class prior and keeps both classes in the model.
    smoothing_examples = labeled_posts.sparkSession.range(0, 2, numPartitions=1).select(
        F.lit("").alias("text"), F.col("id").cast("double").alias("_class")
    )
    stages = [
        HashingTF(
            inputCol="_words",
            outputCol="_features",
            numFeatures=n_features,
            binary=True,
        ),
        NaiveBayes(featuresCol="_features", labelCol="_class", rawPredictionCol=""),
    ]
    return Pipeline(stages=stages).fit(
        _with_words(examples.unionByName(smoothing_examples))
    )


class ModelScorer:
    """Scores posts with any MLlib pipeline that maps ``text`` to a ``probability`` vector.

    Class 1 is the positive class. Pipelines without a tokenizer can read tokens from ``_words``.
    """

    def __init__(self, model: PipelineModel) -> None:
        self._model = model

    @classmethod
    def load(cls, model_dir: str) -> ModelScorer:
        """Load a scorer from the pipeline saved in ``model_dir``."""
        return cls(PipelineModel.load(escape_glob(model_dir)))

    def __call__(self, posts: DataFrame) -> DataFrame:
        sentiment = vector_to_array(F.col("probability"))[1].alias("sentiment")
        return self._model.transform(_with_words(posts)).select(
            *posts.columns, sentiment
        )
