"""Scoring with a pretrained neural text classifier in ONNX format.

The executors need the optional packages ``onnxruntime`` and ``tokenizers``.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodatlas import filesystem
from moodatlas.scoring import NEGATIVE, POSITIVE

_TOKENS_PER_BATCH = 16_384
_PROBABILITIES_OUTPUT = "probabilities"

# Serialize this module with the task closure so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _OnnxModel:
    """An ONNX inference session and its tokenizer, loaded once per task."""

    def __init__(self, model_uri: str, max_tokens: int | None, n_labels: int) -> None:
        import onnxruntime
        import tokenizers

        self._n_labels = n_labels
        fs, model_dir = FileSystem.from_uri(model_uri)
        with fs.open_input_stream(f"{model_dir}/tokenizer.json") as stream:
            self._tokenizer = tokenizers.Tokenizer.from_buffer(stream.read())
        self._pad_id = (self._tokenizer.padding or {}).get("pad_id", 0)
        self._tokenizer.no_padding()
        if max_tokens:
            self._tokenizer.enable_truncation(max_tokens)

        # Spark runs one task per core, so ONNX Runtime must stay single-threaded.
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        with fs.open_input_stream(f"{model_dir}/model.onnx") as stream:
            self._session = onnxruntime.InferenceSession(stream.read(), options)

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Split each text into token windows and return the class probabilities per window."""
        encodings = [self._tokenizer.encode(text or "") for text in texts.to_pylist()]
        windows_by_text = [
            [window.ids for window in (enc, *enc.overflowing)] for enc in encodings
        ]
        windows = [ids for text_windows in windows_by_text for ids in text_windows]
        # Batch windows of similar length together to minimize padding.
        pending = sorted(range(len(windows)), key=lambda index: len(windows[index]))
        results = {}
        while pending:
            batch_size = _TOKENS_PER_BATCH // max(len(windows[pending[-1]]), 1)
            indices = [
                pending.pop() for _ in range(min(max(batch_size, 1), len(pending)))
            ]
            results.update(
                zip(indices, self._classify([windows[index] for index in indices]))
            )
        ordered_results = pa.array(
            map(results.get, range(len(windows))), pa.list_(pa.float64())
        )
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, windows_by_text)]), ordered_results
        )

    def _classify(self, windows: Sequence[Sequence[int]]) -> np.ndarray:
        lengths = np.array([len(ids) for ids in windows])
        attention_mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        input_ids = np.full(attention_mask.shape, self._pad_id, np.int64)
        input_ids[attention_mask] = [token for ids in windows for token in ids]
        tensors = {
            "input_ids": input_ids,
            "attention_mask": attention_mask.astype(np.int64),
            "token_type_ids": np.zeros_like(input_ids),
        }
        inputs = {spec.name: tensors[spec.name] for spec in self._session.get_inputs()}
        outputs = [output.name for output in self._session.get_outputs()]
        output_name = (
            _PROBABILITIES_OUTPUT if _PROBABILITIES_OUTPUT in outputs else outputs[0]
        )
        scores = self._session.run([output_name], inputs)[0].astype(np.float64)
        if scores.shape[1] != self._n_labels:
            raise ValueError(
                f"the network has {scores.shape[1]} classes, but {self._n_labels} are labelled; "
                f"name them in config.json or in the scorer's labels"
            )
        is_logit = output_name != _PROBABILITIES_OUTPUT
        unnormalized = (
            np.exp(scores - scores.max(axis=1, keepdims=True)) if is_logit else scores
        )
        return unnormalized / unnormalized.sum(axis=1, keepdims=True)


def _load_model_config(spark: SparkSession, model_dir: str) -> dict:
    """Load the model's optional ``config.json``, returning an empty dict if it is missing."""
    if not filesystem.exists(spark, f"{model_dir}/config.json"):
        return {}
    fs, path = FileSystem.from_uri(filesystem.as_uri(spark, f"{model_dir}/config.json"))
    with fs.open_input_stream(path) as stream:
        return json.loads(stream.read())


def _get_config_labels(config: dict) -> list[str]:
    id2label = config.get("id2label", {"0": NEGATIVE, "1": POSITIVE})
    return [id2label[index].lower() for index in sorted(id2label, key=int)]


class OnnxScorer:
    """Scores ``text`` with a sequence classifier and adds an ``annotations`` column.

    ``model_dir`` must be on shared storage and contain ``model.onnx`` and ``tokenizer.json``. The
    model takes ``input_ids`` and optionally ``attention_mask`` and ``token_type_ids``. It returns
    one value per label, treated as a logit unless the output is named ``probabilities``.
    ``labels`` defaults to ``id2label`` in ``config.json``, falling back to negative and positive.
    Each task loads the model once and runs inference in batches with a bounded token count.

    Text is never truncated. ``max_tokens`` defaults to ``max_position_embeddings`` in
    ``config.json``, falling back to the tokenizer's limit, if any. Longer texts are split into
    windows, each with an annotation in the ``model_annotations`` format. The ``positive`` and
    ``negative`` columns are averaged over the windows, and ``sentiment`` counts any other class
    as half positive.
    """

    def __init__(
        self,
        spark: SparkSession,
        model_dir: str,
        labels: Sequence[str] | None = None,
        max_tokens: int | None = None,
    ) -> None:
        config = _load_model_config(spark, model_dir)
        labels = labels or _get_config_labels(config)
        if not {POSITIVE, NEGATIVE} <= set(labels):
            raise ValueError(f"labels must include {POSITIVE!r} and {NEGATIVE!r}")
        for name in ("model.onnx", "tokenizer.json"):
            if not filesystem.exists(spark, f"{model_dir}/{name}"):
                raise FileNotFoundError(f"there is no {model_dir}/{name}")
        self._folder_uri = filesystem.as_uri(spark, model_dir)
        self._labels = list(labels)
        self._max_tokens = max_tokens or config.get("max_position_embeddings")

    def __call__(self, posts: DataFrame) -> DataFrame:
        model_args = (self._folder_uri, self._max_tokens, len(self._labels))

        @F.arrow_udf("array<array<double>>")
        def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(_OnnxModel(*model_args).probabilities, batches)

        return (
            posts.withColumn(
                "_windows", F.when(F.col("text").isNotNull(), classify("text"))
            )
            .withColumn("annotations", F.transform("_windows", self._annotation))
            .withColumns(
                {label: self._mean_probability(label) for label in (POSITIVE, NEGATIVE)}
            )
            .withColumn("sentiment", (1 + F.col(POSITIVE) - F.col(NEGATIVE)) / 2)
            .drop("_windows")
        )

    def _annotation(self, probabilities: Column, window_index: Column) -> Column:
        entries = [F.lit("sentence"), window_index.cast("string")]
        for label in dict.fromkeys([POSITIVE, NEGATIVE, *self._labels]):
            entries += [
                F.lit(label),
                probabilities[self._labels.index(label)].cast("string"),
            ]
        return F.struct(F.create_map(*entries).alias("metadata"))

    def _mean_probability(self, label: str) -> Column:
        index = self._labels.index(label)
        total = F.aggregate(
            "_windows", F.lit(0.0), lambda acc, window: acc + window[index]
        )
        return total / F.array_size("_windows")
