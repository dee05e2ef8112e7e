"""Tests for the document classifier and site priors. All texts and URLs are synthetic."""

from __future__ import annotations

import os
from random import Random
from statistics import mean

import pytest
from pyspark.sql import functions as F

from moodatlas.llm import queries
from moodatlas.llm.corpus import TABLES, load
from moodatlas.llm.document_classifier import train_classifier
from moodatlas.llm.site_quality import combine_with_site_priors, score_quality
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.builders import index_by_doc_id, run_corpus_sql, documents, make_docs_df

CLASSIFIED_SCHEMA = "doc_id bigint, url string, has_words boolean, good_log_odds double, toxic_log_odds double"
GOOD, BAD = 30.0, -30.0


def score_without_urls(docs, classifier) -> list:
    return score_quality(
        docs.withColumn("url", F.lit(None).cast("string")), classifier
    ).collect()


def combined(spark, url_log_odds: list[tuple[str | None, float]]) -> dict:
    rows = [
        (doc_id, url, True, log_odds, -9.0)
        for doc_id, (url, log_odds) in enumerate(url_log_odds)
    ]
    return index_by_doc_id(
        combine_with_site_priors(
            make_df(spark, rows, CLASSIFIED_SCHEMA), training_share=0.5
        )
    )


@pytest.fixture(scope="module")
def rated_dir():
    """Return the sample directory with enough toxic documents per language for training."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="module")
def classifier(spark, rated_dir):
    train_labels_df = load(spark, rated_dir, "labels").filter("doc_id % 4 != 0")
    return train_classifier(load(spark, rated_dir, "documents"), train_labels_df)


def test_predicts_held_out_labels(spark, rated_dir, classifier):
    docs = load(spark, rated_dir, "documents").withColumn("url", F.col("source"))
    scores = index_by_doc_id(score_quality(docs.filter("doc_id % 4 = 0"), classifier))
    held_out = run_corpus_sql(rated_dir, "SELECT * FROM labels WHERE doc_id % 4 = 0")
    assert mean((scores[n].quality >= 0.5) == good for n, good, _ in held_out) >= 0.95
    assert (
        mean(scores[n].keep for n, good, toxic in held_out if good and not toxic)
        >= 0.97
    )
    assert mean(scores[n].keep for n, _, toxic in held_out if toxic) <= 0.1


def test_site_prior_determines_outcome_for_ambiguous_text(spark):
    sites = [
        "good.example/a/",
        "spam.example/a/",
        "mixed.example/news/",
        "mixed.example/ads/",
    ]
    url_log_odds = [(url, 0.0) for url in [*sites, "spam.example/new/", "new.example/"]]
    url_log_odds += [("spam.example/a/", GOOD)]
    url_log_odds += [*zip(sites, [GOOD, BAD, GOOD, BAD])] * 40
    scores = combined(spark, url_log_odds)
    assert [scores[n].keep for n in range(5)] == [True, False, True, False, False]
    assert scores[5].quality == pytest.approx(0.5, abs=0.01)
    assert scores[6].keep


def test_prior_strength_is_estimated_from_corpus(spark):
    rng, prior_strength = Random(0), 10
    rates = [
        rng.betavariate(0.7 * prior_strength, 0.3 * prior_strength) for _ in range(600)
    ]
    url_log_odds = [("few.example", 0.0), ("many.example", 0.0)]
    url_log_odds += [("few.example", BAD)] * 2 + [("many.example", BAD)] * 40
    for host, rate in enumerate(rates):
        url_log_odds += [
            (f"h{host}", GOOD if rng.random() < rate else BAD) for _ in range(20)
        ]
    scores = combined(spark, url_log_odds)
    for doc_id, n_bad in enumerate((2, 40)):
        expected = 0.7 * prior_strength / (prior_strength + n_bad)
        assert scores[doc_id].host_quality == pytest.approx(expected, abs=0.03)
        assert scores[doc_id].quality == pytest.approx(expected, abs=0.04)


def test_parses_host_and_path_from_url(spark):
    expected_by_url = {
        "HTTPS://ann@WWW.Site.example:8080/News/2022/a.html?x=/y/": (
            "site.example",
            "news",
        ),
        "site.example/page.html": ("site.example", ""),
        "http://m.site.example?next=/a/b": ("m.site.example", ""),
        "": ("", ""),
        None: ("", ""),
    }
    scores = combined(spark, [(url, GOOD) for url in expected_by_url])
    assert [(scores[n].host, scores[n].path) for n in range(5)] == list(
        expected_by_url.values()
    )


def test_handles_edge_case_rows(spark, rated_dir, classifier):
    sql_prefix = "SELECT text FROM documents JOIN labels USING (doc_id) WHERE quality = 1 AND toxic ="
    clean, toxic = (
        [row[0] for row in run_corpus_sql(rated_dir, f"{sql_prefix} {n}")]
        for n in (0, 1)
    )
    rows = [(0, None), (1, ""), (2, clean[0]), (2, clean[0]), (None, clean[0])]
    rows += [(3, "\n".join(clean[:300] + toxic[:40]))]
    scores = score_without_urls(make_docs_df(spark, rows), classifier)
    expected = [(0, False), (1, False), (2, True), (2, True), (None, True), (3, False)]
    assert_rows([(row.doc_id, row.keep) for row in scores], expected)
    assert next(row.toxicity for row in scores if row.doc_id == 3) > 0.5


@pytest.mark.parametrize(
    "labels", [[], [(0, 1, 0), (0, 1, None), (1, None, None), (None, 0, 1)]]
)
def test_keeps_all_documents_without_low_quality_or_toxic_training_examples(
    spark, labels
):
    docs = make_docs_df(spark, [(0, "some words"), (0, "some words"), (1, "$$$ more")])
    untrained_classifier = train_classifier(
        docs, make_df(spark, labels, TABLES["labels"])
    )
    assert [row.keep for row in score_without_urls(docs, untrained_classifier)] == [
        True
    ] * 3


def test_empty_input_produces_no_scores(spark, classifier):
    assert score_without_urls(documents(spark, []), classifier) == []


def test_sample_documents_use_page_host_or_fall_back_to_source(spark, sample_dir):
    scores = index_by_doc_id(queries.quality_scores(spark, sample_dir))
    sources = dict(run_corpus_sql(sample_dir, "SELECT doc_id, source FROM documents"))
    assert scores.keys() == sources.keys()
    assert {
        row.host == sources[n] or "example" in row.host for n, row in scores.items()
    } == {True}
    assert 0 < mean(row.host == sources[n] for n, row in scores.items()) < 1
