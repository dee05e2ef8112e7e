"""Tests for I-Match fingerprints. All texts are synthetic."""

from __future__ import annotations

import math
from collections import Counter
from random import Random
from statistics import mean

import pytest
from pyspark.sql import functions as F

from moodatlas.llm.imatch import (
    build_lexicon,
    fingerprint_documents,
    estimate_similarity,
)
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.builders import (
    assert_no_python,
    index_by_doc_id,
    documents,
    make_docs_df,
)


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.range(100_000).select(
        F.xxhash64(F.format_string("w%d", "id")).alias("term")
    )


def terms(start: int, stop: int) -> str:
    return " ".join(f"w{n}" for n in range(start, stop))


def compute_similarities(spark, pairs: list[tuple]) -> list:
    pairs_df = make_df(spark, pairs, "a string, b string")
    return [
        row[0]
        for row in pairs_df.select(
            estimate_similarity(pairs_df.a, pairs_df.b)
        ).collect()
    ]


def test_lexicon_contains_terms_with_mid_range_idf(spark):
    rng = Random(0)
    texts = [[f"w{int(rng.paretovariate(0.5))}" for _ in range(30)] for _ in range(243)]
    doc_freqs = Counter(word for text in texts for word in set(text))
    idfs = {word: round(math.log(243 / n, 243), 9) for word, n in doc_freqs.items()}
    mid_idf_terms = [
        (word, doc_freqs[word]) for word, idf in idfs.items() if 0.2 <= idf <= 0.8
    ]
    assert min(n for _, n in mid_idf_terms) == 3 and max(doc_freqs.values()) > 81
    expected = make_df(spark, mid_idf_terms, "word string, n bigint").select(
        F.xxhash64("word"), "n"
    )
    assert_rows(build_lexicon(documents(spark, map(" ".join, texts))), expected)


def test_fingerprint_ignores_order_case_duplicates_and_out_of_lexicon_terms(
    spark, lexicon
):
    texts = [
        terms(0, 20),
        f"{terms(10, 20).upper()}, the typo! {terms(0, 15)}",
        terms(0, 21),
    ]
    fingerprints_df = fingerprint_documents(documents(spark, texts), lexicon)
    original, shuffled, longer = (
        row.fingerprint for _, row in sorted(index_by_doc_id(fingerprints_df).items())
    )
    assert original == shuffled != longer
    assert compute_similarities(spark, [(original, shuffled), (original, None)]) == [
        1.0,
        None,
    ]
    assert 0.7 < compute_similarities(spark, [(original, longer)])[0] < 1
    assert_no_python(fingerprints_df)


@pytest.mark.parametrize("n_terms", [40, 400])
def test_estimated_similarity_approximates_jaccard(spark, lexicon, n_terms):
    shifts = (0, n_terms // 20, n_terms // 4, n_terms)
    starts = [1000 * trial + shift for trial in range(60) for shift in shifts]
    docs = documents(spark, [terms(start, start + n_terms) for start in starts])
    rows_by_id = index_by_doc_id(fingerprint_documents(docs, lexicon))
    for offset, shift in enumerate(shifts):
        pairs = [
            (rows_by_id[n].fingerprint, rows_by_id[n + offset].fingerprint)
            for n in range(0, 240, 4)
        ]
        exact_jaccard = (n_terms - shift) / (n_terms + shift)
        assert mean(compute_similarities(spark, pairs)) == pytest.approx(
            exact_jaccard, rel=0.12
        )


def test_handles_edge_case_rows(spark, lexicon):
    padding = "filler " * 300_000
    rows = [
        (0, None),
        (1, ""),
        (2, "w1 unknown"),
        (3, "w1 other"),
        (None, "w1"),
        (4, terms(0, 9)),
    ]
    rows += [(4, terms(0, 9)), (5, padding + terms(0, 9)), (6, padding + terms(0, 10))]
    fingerprints_df = fingerprint_documents(make_docs_df(spark, rows), lexicon)
    fingerprints = {
        doc_id: row.fingerprint
        for doc_id, row in index_by_doc_id(fingerprints_df).items()
    }
    assert (
        fingerprints.keys() == set(range(7))
        and fingerprints[4] == fingerprints[5] != fingerprints[6]
    )
    pairs = [
        (fingerprints[0], fingerprints[1]),
        (fingerprints[2], fingerprints[3]),
        (fingerprints[2], fingerprints[4]),
    ]
    assert compute_similarities(spark, pairs) == [1.0, 0.0, 0.0]


@pytest.mark.parametrize("texts", [[], ["only one"]])
def test_empty_and_single_document_corpora(spark, texts):
    docs = documents(spark, texts)
    assert fingerprint_documents(docs, build_lexicon(docs)).count() == len(texts)
