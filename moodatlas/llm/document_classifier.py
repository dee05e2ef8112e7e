"""Document quality and toxicity classifier, trained on manual labels.

Each target has a logistic regression over text statistics and pooled word weights. A word's weight
is its log odds ratio in the labelled documents minus two standard errors, so only significant words
get a nonzero weight. Top-k and mean pooling capture both a few strong words and many weak ones.
"""

from __future__ import annotations

import math
import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from moodatlas.llm.batches import Batches, as_arrays, to_list_array, map_and_materialize
from moodatlas.llm.corpus import sample_labelled_docs, deduplicate_by_id
from moodatlas.llm.expressions import text_or_empty
from moodatlas.operators.execution import repartition_if_small
from moodatlas.workspace import materialize

# Words are hashed into this many buckets, which bounds the size of a model.
N_BUCKETS = 1 << 23
_WORD = re.compile(r"\w+")
_PROSE_PUNCTUATION = ".,;:'\"()-"
_SYMBOLS = "".join(sorted(set(string.punctuation) - set(_PROSE_PUNCTUATION)))
_BYTE_CLASSES = np.array(
    [
        np.isin(np.arange(256), list(chars.encode()))
        for chars in (
            string.ascii_uppercase,
            string.digits,
            _PROSE_PUNCTUATION,
            _SYMBOLS,
            " \t",
            "\n",
        )
    ],
    float,
)
_N_TOP_WEIGHTS = 3
_L2_PENALTY = 0.3
_MAX_NEWTON_STEPS = 100


def _extract_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's summary statistics and the hash buckets of its distinct words."""
    data = np.frombuffer(text.encode(), np.uint8)
    words = _WORD.findall(text.lower())
    lines = text.split("\n")
    vocab = set(words)
    log_length = math.log1p(len(words))
    stats = [
        *np.sqrt(_BYTE_CLASSES @ np.bincount(data, minlength=256) / max(len(data), 1)),
        log_length,
        log_length**2,
        math.log1p(len(text)) - log_length,
        math.log1p(len(vocab)) - log_length,
        len(set(lines)) / len(lines),
    ]
    hashes = np.fromiter(
        map(xxh32_intdigest, map(str.encode, vocab)), np.uint32, len(vocab)
    )
    return np.array(stats), np.sort((hashes % N_BUCKETS).astype(np.int32))


def _pool_weights(
    buckets: np.ndarray, model_buckets: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Return the top-k and mean weights of a text's buckets. ``model_buckets`` must be sorted."""
    indices = model_buckets.searchsorted(buckets)
    matched = weights[indices[model_buckets[indices] == buckets]]
    top_weights = np.sort(np.concatenate([np.zeros(_N_TOP_WEIGHTS), matched]))[
        -_N_TOP_WEIGHTS:
    ]
    return [*top_weights, matched.sum() / max(len(buckets), 1)]


@dataclass(frozen=True)
class _BinaryClassifier:
    """Model for one binary target. ``buckets`` ends with a sentinel that no word hashes to.

    Features are clipped to the ``feature_range`` seen in training, so that an extreme text length
    cannot outweigh the word features.
    """

    buckets: np.ndarray
    weights: np.ndarray
    coefficients: np.ndarray | float
    intercept: float
    feature_range: tuple[np.ndarray | float, np.ndarray | float] = (0.0, 0.0)

    def log_odds(self, stats: np.ndarray, buckets: np.ndarray) -> float:
        features = np.concatenate(
            [stats, _pool_weights(buckets, self.buckets, self.weights)]
        )
        return self.intercept + np.sum(
            features.clip(*self.feature_range) * self.coefficients
        )


@dataclass(frozen=True)
class DocumentClassifier:
    """The quality and toxicity models, and the fraction of good documents in the training set."""

    low_quality: _BinaryClassifier
    toxic: _BinaryClassifier
    good_share: float


def classify(docs: DataFrame, classifier: DocumentClassifier) -> DataFrame:
    """Score each document and materialize the result.

    ``text`` is replaced by ``has_words``, ``good_log_odds`` and ``toxic_log_odds``.
    """

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            features = [_extract_features(text.as_py() or "") for text in batch["text"]]
            scores = {
                "has_words": pa.array(
                    (len(buckets) > 0 for _, buckets in features), pa.bool_()
                ),
                "good_log_odds": -np.array(
                    [classifier.low_quality.log_odds(*x) for x in features]
                ),
                "toxic_log_odds": np.array(
                    [classifier.toxic.log_odds(*x) for x in features]
                ),
            }
            passthrough = {
                name: batch[name] for name in batch.schema.names if name != "text"
            }
            yield pa.record_batch(passthrough | scores)

    score_schema = "has_words boolean, good_log_odds double, toxic_log_odds double"
    schema = f"{docs.drop('text').schema.toNullable().toDDL()}, {score_schema}"
    return map_and_materialize(
        repartition_if_small(docs), score_batches, schema, "classified"
    )


def train_classifier(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 20_000
) -> DocumentClassifier:
    """Train on a sample of up to ``max_training_rows`` rows of ``(doc_id, quality, toxic)``.

    Null labels are ignored per target. Duplicate texts count once, with their worst labels. If a
    target has no labels or only one class, its model predicts a constant: the smoothed rate of
    low-quality or toxic documents, which is 0.1 when there are no labels.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    binary_labels = labels.select(
        "doc_id",
        (F.col("quality") == 0).alias("low_quality"),
        (F.col("toxic") != 0).alias("toxic"),
    )
    sample = (
        sample_labelled_docs(texts, binary_labels.distinct(), max_training_rows)
        .select(text_or_empty().alias("text"), "low_quality", "toxic")
        .withColumn("text_hash", F.xxhash64("text"))
    )
    schema = "text_hash bigint, low_quality boolean, toxic boolean"
    schema += ", shape array<double>, buckets array<int>"
    train_set = (
        map_and_materialize(sample, _extract_batch_features, schema, "described")
        .groupBy("text_hash")
        .agg(
            *(F.max(name).alias(name) for name in ("low_quality", "toxic")),
            *(F.any_value(name).alias(name) for name in ("shape", "buckets")),
        )
    )
    train_set = materialize(train_set, "training-set")
    low_quality, low_quality_rate = _train_binary_classifier(train_set, "low_quality")
    return DocumentClassifier(
        low_quality,
        _train_binary_classifier(train_set, "toxic")[0],
        1 - low_quality_rate,
    )


def _extract_batch_features(batches: Batches) -> Batches:
    for batch in batches:
        features = [_extract_features(text.as_py()) for text in batch["text"]]
        yield (
            batch.select(["text_hash", "low_quality", "toxic"])
            .append_column(
                "shape", to_list_array([stats for stats, _ in features], np.float64)
            )
            .append_column(
                "buckets", to_list_array([buckets for _, buckets in features], np.int32)
            )
        )


def _train_binary_classifier(
    train_set: DataFrame, label_col: str
) -> tuple[_BinaryClassifier, float]:
    """Train a model for ``label_col`` and return it with the smoothed positive rate."""
    labelled = train_set.dropna(subset=label_col)
    examples = labelled.select(
        F.col(label_col).alias("is_flawed"), "text_hash", "shape", "buckets"
    )
    n_positive, n_rows = examples.agg(F.count_if("is_flawed"), F.count("*")).first()
    positive_rate = (n_positive + 0.1) / (n_rows + 1)
    if n_positive in (0, n_rows):
        prior_log_odds = math.log(positive_rate / (1 - positive_rate))
        return (
            _BinaryClassifier(np.array([N_BUCKETS]), np.zeros(1), 0.0, prior_log_odds),
            positive_rate,
        )

    model_buckets, weights, *leave_one_out = _fit_word_weights(
        examples, n_positive, n_rows - n_positive
    )

    def featurise(batches: Batches) -> Batches:
        for batch in batches:
            columns = batch["is_flawed"].to_pylist(), *map(as_arrays, batch.columns[2:])
            features = [
                np.concatenate(
                    [stats, _pool_weights(buckets, model_buckets, leave_one_out[label])]
                )
                for label, stats, buckets in zip(*columns)
            ]
            yield batch.select([0, 1]).append_column(
                "features", to_list_array(features, np.float64)
            )

    schema = "is_flawed boolean, text_hash bigint, features array<double>"
    table = examples.mapInArrow(featurise, schema).toArrow().sort_by("text_hash")
    features = np.array(as_arrays(table["features"].combine_chunks()))
    coefficients, intercept = _fit_logistic_regression(
        features, table["is_flawed"].to_numpy()
    )
    feature_range = features.min(axis=0), features.max(axis=0)
    return (
        _BinaryClassifier(
            model_buckets, weights, coefficients, intercept, feature_range
        ),
        positive_rate,
    )


def _fit_word_weights(
    examples: DataFrame, n_positive: int, n_negative: int
) -> list[np.ndarray]:
    """Return the sorted buckets, their weights, and two arrays of leave-one-out weights.

    The first array holds out one negative example and the second one positive example. Training
    features use them to exclude each document's own label; otherwise target leakage would make the
    regression overfit to the word features.
    """

    def compute_weight(held_out_negatives: int, held_out_positives: int) -> Column:
        counts = (
            F.greatest(F.col("flawed") - held_out_positives, F.lit(0)) + 0.5,
            n_positive - F.col("flawed") + 0.5,
            F.greatest(F.col("sound") - held_out_negatives, F.lit(0)) + 0.5,
            n_negative - F.col("sound") + 0.5,
        )
        log_odds_ratio = F.log(counts[0] / counts[1] * counts[3] / counts[2])
        lower_bound = log_odds_ratio - 2 * F.sqrt(sum(1 / count for count in counts))
        return (
            F.when((counts[0] > 2) & (lower_bound > 0), lower_bound)
            .otherwise(0)
            .cast("float")
        )

    is_positive = F.col("is_flawed")
    bucket_weights = (
        examples.select(
            is_positive, F.explode(F.array_distinct("buckets")).alias("bucket")
        )
        .groupBy("bucket")
        .agg(
            F.count_if(is_positive).alias("flawed"),
            F.count_if(~is_positive).alias("sound"),
        )
        .select(
            "bucket", compute_weight(0, 0), compute_weight(1, 0), compute_weight(0, 1)
        )
        .toDF("bucket", "all", "less_sound", "less_flawed")
        .filter(F.greatest("all", "less_sound", "less_flawed") > 0)
    )
    buckets, *weights = bucket_weights.toArrow().sort_by("bucket").columns
    model_buckets = np.append(buckets.to_numpy(), np.int32(N_BUCKETS))
    return [model_buckets, *(column.to_numpy() for column in weights)]


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit ridge logistic regression by Newton's method; return the coefficients and intercept."""
    mean = features.mean(axis=0)
    std = features.std(axis=0).clip(0.05)
    design = np.column_stack([(features - mean) / std, np.ones(len(features))])
    params = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ params / 2)) / 2
        gradient = design.T @ (probs - labels) + _L2_PENALTY * params
        hessian = (design.T * probs * (1 - probs)) @ design + _L2_PENALTY * np.eye(
            len(params)
        )
        step = np.linalg.solve(hessian, gradient)
        params -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    coefficients = params[:-1] / std
    return coefficients, float(params[-1] - mean @ coefficients)
