"""Tests for the ONNX scorer, using a synthetic model with hand-computable outputs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from moodatlas.plans.models import pretrained_sentiment_scores
from moodatlas.plans.stages_sql import CLEAN_POSTS
from moodatlas.scoring.annotations import unpack_annotations
from moodatlas.scoring.neural import OnnxScorer
from tests.builders import DAY, make_df, make_post, write_tables
from tests.comparison import assert_rows, run_sql

onnxruntime = pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")

# Per-token logits (negative, positive, neutral). Unmasked padding would add the first row.
LOGITS = {"[PAD]": [9, 0, 0], "[UNK]": [0, 0, 0], "bad": [1, 0, 0], "good": [0, 1, 0]}


def encode_proto_field(field_number: int, value: int | str | bytes) -> bytes:
    """Encode a protobuf field. Tags, integers and lengths must fit in a two-byte varint."""

    def encode_varint(n: int) -> bytes:
        return bytes([n] if n < 128 else [n % 128 + 128, n // 128])

    if isinstance(value, int):
        return encode_varint(field_number * 8) + encode_varint(value)
    payload = value.encode() if isinstance(value, str) else value
    return encode_varint(field_number * 8 + 2) + encode_varint(len(payload)) + payload


def node(
    op_type: str, inputs: list[str], output: str, attributes: bytes = b""
) -> bytes:
    encoded_inputs = b"".join(encode_proto_field(1, name) for name in inputs)
    return encode_proto_field(
        1,
        encoded_inputs
        + encode_proto_field(2, output)
        + encode_proto_field(4, op_type)
        + attributes,
    )


def encode_tensor_info(name: str, element_type: int) -> bytes:
    return encode_proto_field(1, name) + encode_proto_field(
        2, encode_proto_field(1, encode_proto_field(1, element_type))
    )


def write_network(model_dir, n_classes: int) -> str:
    """Write a tokenizer and an ONNX model that sums the ``LOGITS`` of the unmasked tokens."""
    weights = np.array(list(LOGITS.values()), "<f4")[:, :n_classes]
    shape = b"".join(encode_proto_field(1, size) for size in weights.shape)
    equation = encode_proto_field(
        5,
        encode_proto_field(1, "equation")
        + encode_proto_field(4, "bt,btc->bc")
        + encode_proto_field(20, 3),
    )
    graph = [
        node("Gather", ["table", "input_ids"], "vectors"),
        node("CastLike", ["attention_mask", "table"], "mask"),
        node("Einsum", ["mask", "vectors"], "logits", equation),
        encode_proto_field(
            5,
            shape
            + encode_proto_field(2, 1)
            + encode_proto_field(8, "table")
            + encode_proto_field(9, weights.tobytes()),
        ),
        encode_proto_field(11, encode_tensor_info("input_ids", 7)),
        encode_proto_field(11, encode_tensor_info("attention_mask", 7)),
        encode_proto_field(12, encode_tensor_info("logits", 1)),
    ]
    model = (
        encode_proto_field(1, 8)
        + encode_proto_field(7, b"".join(graph))
        + encode_proto_field(8, encode_proto_field(2, 17))
    )
    (model_dir / "model.onnx").write_bytes(model)
    vocabulary = {token: index for index, token in enumerate(LOGITS)}
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(vocabulary, "[UNK]"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(model_dir / "tokenizer.json"))
    return str(model_dir)


def logistic(value: float) -> float:
    return 1 / (1 + math.exp(-value))


def test_scores_full_text_and_ignores_padding(spark, tmp_path):
    expected = [
        ("good", logistic(1)),
        ("bad bad good x", logistic(-1)),
        ("x x x x good good good good bad", (0.5 + logistic(4) + logistic(-1)) / 3),
        ("", 0.5),
        (None, None),
    ] * 100
    posts = make_df(spark, [row[:1] for row in expected], "text string").coalesce(1)
    scorer = OnnxScorer(spark, write_network(tmp_path, 2), max_tokens=4)
    assert_rows(scorer(posts).select("text", "sentiment"), expected)


def test_neutral_class_counts_as_half_positive(spark, tmp_path):
    scorer = OnnxScorer(
        spark, write_network(tmp_path, 3), ["negative", "positive", "neutral"]
    )
    row = scorer(make_df(spark, [("good",)], "text string")).first()
    assert row.sentiment == pytest.approx((math.e + 0.5) / (math.e + 2))
    assert set(row.annotations[0].metadata) == {
        "sentence",
        "positive",
        "negative",
        "neutral",
    }


def test_reads_class_labels_from_model_config(spark, tmp_path):
    config_json = '{"id2label": {"2": "Negative", "0": "Neutral", "1": "POSITIVE"}}'
    (tmp_path / "config.json").write_text(config_json)
    scorer = OnnxScorer(spark, write_network(tmp_path, 3))
    scored = scorer(make_df(spark, [("good",), ("bad",)], "text string")).select(
        "text", "sentiment"
    )
    assert_rows(scored, [("good", (math.e + 0.5) / (math.e + 2)), ("bad", 0.5)])


def test_label_count_mismatch_raises(spark, tmp_path):
    scorer = OnnxScorer(spark, write_network(tmp_path, 3))
    with pytest.raises(PythonException, match="3 classes, but 2 are labelled"):
        scorer(make_df(spark, [("good",)], "text string")).collect()


def test_output_annotations_are_readable_by_downstream_jobs(spark, tmp_path):
    posts = [
        make_post("Good, GOOD Kyiv!", post_id=1),
        make_post("bad bad bad", post_id=2, lang="fr"),
    ]
    data_dir = write_tables(tmp_path, country_posts=posts)
    scored = pretrained_sentiment_scores(
        spark, data_dir, model=write_network(tmp_path, 2)
    )
    p = logistic(2)
    assert_rows(scored.drop("annotations"), [(1, "Chile", DAY, 1, p, 1 - p, p)])
    assert_rows(unpack_annotations(scored), [(1, 1, p, p)])


def test_stored_model_scores_match_direct_onnx_inference(spark, sample_dir):
    model_files_sql = "SELECT file_name, from_base64(content_base64) FROM model_files"
    files = dict(run_sql(sample_dir, model_files_sql))
    tokenizer = tokenizers.Tokenizer.from_buffer(files["tokenizer.json"])
    onnx_session = onnxruntime.InferenceSession(files["model.onnx"])

    def predict_positive_probability(text: str) -> float:
        ids = np.array([tokenizer.encode(text).ids])
        return onnx_session.run(
            None, {"input_ids": ids, "attention_mask": np.ones_like(ids)}
        )[0][0, 1]

    texts = run_sql(sample_dir, f"SELECT text FROM ({CLEAN_POSTS})")
    scored = pretrained_sentiment_scores(spark, sample_dir).collect()
    assert {len(row.annotations) for row in scored} == {1}
    expected = sorted(predict_positive_probability(text) for (text,) in texts)
    assert sorted(row.sentiment for row in scored) == pytest.approx(expected, abs=1e-5)


def test_missing_model_fails_fast_on_driver(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="model.onnx"):
        OnnxScorer(spark, str(tmp_path))
