"""Tests for language ID: forward algorithm vs. enumeration, held-out accuracy. All texts are synthetic."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from random import Random
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from moodatlas.llm import queries
from moodatlas.llm.language_id import identify_languages, train_language_models
from moodatlas.llm.piece_lattice import Lattice, Vocabulary
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.builders import (
    index_by_doc_id,
    run_corpus_sql,
    documents,
    random_text,
    make_docs_df,
    with_conflicting_columns,
)

VOCABULARY = Vocabulary(
    map(str.encode, [" a", " ab", "ab", "ba", "aba", "é", "bé", "b a"])
)
LABELED_SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = {"en": "th er on an ing", "de": "sch ung ei ber ü", "uk": "на ко ві ст ли"}


def segmentations(word: bytes) -> Iterator[list[int]]:
    if not word:
        yield []
    for piece_id, piece in enumerate(VOCABULARY.pieces):
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


@pytest.fixture(scope="module")
def models(spark):
    rng = Random(0)
    texts = [
        (random_text(rng, 60, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for _ in range(8)
    ]
    texts += [(None, "en"), ("123", "xx"), ("sch ung", None)]
    rows = [(doc_id, *row) for doc_id, row in enumerate(texts)] * 2 + [
        (None, "na", "yy")
    ]
    labeled_df = make_df(spark, rows, LABELED_SCHEMA)
    return train_language_models(with_conflicting_columns(labeled_df))


def test_lattice_sums_over_all_segmentations():
    words = ["ababa", "a", "bébé", "abababab", "x"]
    counts = np.array([2, 1, 5, 1, 3])
    probs = np.random.default_rng(0).dirichlet(np.ones(len(VOCABULARY.pieces)), 2)
    paths_by_word = [list(segmentations(f" {word}".encode())) for word in words]
    likelihoods = np.array(
        [
            [sum(math.prod(p[path]) for path in paths) for paths in paths_by_word]
            for p in probs
        ]
    )
    lattice = Lattice(VOCABULARY, pa.array(words))
    assert np.allclose(lattice.log_likelihoods(np.log(probs)), np.log(likelihoods))

    expected = np.zeros(len(VOCABULARY.pieces))
    for paths, count, likelihood in zip(paths_by_word, counts, likelihoods[0]):
        for path in paths:
            np.add.at(expected, path, count * math.prod(probs[0][path]) / likelihood)
    assert np.allclose(lattice.expected_counts(np.log(probs[0]), counts), expected)


def test_identifies_language_of_short_unseen_texts(spark, models):
    rng, languages = Random(1), [*SYLLABLES] * 30
    docs = documents(
        spark, [random_text(rng, 3, SYLLABLES[lang]).title() for lang in languages]
    )
    predictions = index_by_doc_id(identify_languages(docs, models))
    assert [predictions[doc_id].lang_pred for doc_id in range(90)] == languages


def test_handles_edge_case_rows(spark, models):
    mostly_german = "thing on " * 20_000 + "schung ber " * 100_000
    rows = [(0, None), (1, ""), (2, "12 + 3! 😀 \u0301"), (3, mostly_german)]
    rows += [(4, "вістко" * 100_000), (None, "thing"), (5, "(thing)"), (5, "(thing)")]
    predictions = identify_languages(make_docs_df(spark, rows), models).collect()
    expected = [(0, "und"), (1, "und"), (2, "und"), (3, "de"), (4, "uk"), (None, "en")]
    assert_rows([row[:2] for row in predictions], [*expected, (5, "en"), (5, "en")])
    assert all(
        score == 0 if lang == "und" else 0.9 < score <= 1
        for _, lang, score in predictions
    )
    assert models.languages == ("de", "en", "uk")


def test_ties_resolve_to_first_language(spark):
    docs = make_df(spark, [(0, "aba", "b"), (1, "aba", "a")], LABELED_SCHEMA)
    tied_models = train_language_models(docs, VOCABULARY, n_iterations=1)
    assert_rows(identify_languages(docs, tied_models), [(0, "a", 0.5), (1, "a", 0.5)])


def test_empty_tables(spark, models):
    empty_df = documents(spark, [])
    assert identify_languages(empty_df, models).collect() == []
    untrained_models = train_language_models(empty_df, VOCABULARY)
    assert_rows(
        identify_languages(documents(spark, ["thing"]), untrained_models),
        [(0, "und", 0.0)],
    )


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    true_langs = dict(run_corpus_sql(sample_dir, "SELECT doc_id, lang FROM documents"))
    predictions = index_by_doc_id(queries.document_languages(spark, sample_dir))
    held_out_ids = {n for n in true_langs if zlib.crc32(str(n).encode()) % 4 == 2}
    assert predictions.keys() == true_langs.keys()
    assert held_out_ids == {n for n, row in predictions.items() if row.held_out}
    assert mean(predictions[n].lang_pred == true_langs[n] for n in held_out_ids) >= 0.99
