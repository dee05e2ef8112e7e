"""Tests for domain posteriors and the sampling rates fitted to them. All texts are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from moodatlas.llm import queries
from moodatlas.llm.domain_classifier import predict_domains, train_domain_classifier
from moodatlas.llm.soft_mixing import apply_mix, sample_copy_counts, fit_mix
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.builders import (
    assert_no_python,
    index_by_doc_id,
    documents,
    make_docs_df,
    words,
)

MEMBERSHIPS_SCHEMA = "doc_id bigint, n_tokens bigint, posteriors array<double>"
LABELS_SCHEMA = "doc_id bigint, domain string"


def make_memberships_df(spark, token_counts, posteriors):
    rows = [
        (n, int(count), list(posteriors[n])) for n, count in enumerate(token_counts)
    ]
    return make_df(spark, rows, MEMBERSHIPS_SCHEMA)


def collect_rates(mix) -> np.ndarray:
    return np.array([row.rate for row in mix.rates.orderBy("doc_id").collect()])


def test_predicts_posteriors_for_unlabelled_documents(spark):
    rng = Random(0)
    texts = [words(rng, 50, prefix, 30) for prefix in ["code", "law"] * 20]
    texts.append(texts[0] + texts[1])
    docs_df = documents(spark, map(" ".join, texts))
    labels_df = make_df(
        spark, [(n, ("code", "law")[n % 2]) for n in range(20)], LABELS_SCHEMA
    )
    classifier = train_domain_classifier(docs_df, labels_df)
    predictions = index_by_doc_id(predict_domains(docs_df, classifier))
    assert classifier.domains == ("code", "law")
    assert all(predictions[n].posteriors[n % 2] > 0.99 for n in range(20, 40))
    assert (predictions[40].n_tokens, predictions[40].posteriors) == (
        100,
        pytest.approx([0.5, 0.5]),
    )


def test_soft_memberships_meet_token_targets_with_clipped_rates(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(1, 900, 400)
    posteriors = rng.dirichlet([2, 1, 0.5], 400)
    mix = fit_mix(
        make_memberships_df(spark, token_counts, posteriors),
        "abc",
        {"a": 13, "b": 14, "c": 13},
    )
    rates = collect_rates(mix)
    domain_tokens = (rates * token_counts) @ posteriors
    assert domain_tokens == pytest.approx(
        token_counts.sum() * np.array([0.325, 0.35, 0.325]), rel=0.005
    )
    assert list(mix.expected_tokens.values()) == pytest.approx(domain_tokens)
    assert rates.min() == 0 and rates.max() <= 4 and mix.n_iterations > 8
    assert_no_python(mix.rates)


def test_hard_memberships_give_exact_ratios_and_unweighted_domain_keeps_share(spark):
    memberships_df = make_memberships_df(spark, [600, 200, 200], np.eye(3))
    mix = fit_mix(
        memberships_df, "abc", {"a": 1, "b": 1, "unknown": 5}, total_tokens=500
    )
    assert collect_rates(mix) == pytest.approx([1 / 3, 1, 1 / 2])


def test_infeasible_targets_return_closest_feasible_mix(spark):
    memberships_df = make_memberships_df(spark, [900, 100], np.eye(2))
    mix = fit_mix(memberships_df, "ab", {"a": 1, "b": 1}, total_tokens=1000, max_rate=2)
    assert mix.expected_tokens == pytest.approx({"a": 500, "b": 200})
    auto_sized_mix = fit_mix(memberships_df, "ab", {"a": 1, "b": 1}, max_rate=2)
    assert auto_sized_mix.expected_tokens == pytest.approx({"a": 200, "b": 200})


def test_corpus_matching_target_weights_is_not_resampled(spark):
    memberships_df = make_memberships_df(
        spark, [500, 300, 200], [[1.0, 0.0], [0.0, 1.0], [0.5, 0.5]]
    )
    assert list(
        collect_rates(fit_mix(memberships_df, "ab", {"a": 6, "b": 4}, max_rate=1))
    ) == [1, 1, 1]


def test_soft_mix_defaults_to_largest_feasible_token_total(spark):
    memberships_df = make_memberships_df(spark, [1000, 100], [[0.9, 0.1], [0.0, 1.0]])
    mix = fit_mix(memberships_df, "ab", {"a": 1, "b": 1}, max_rate=1)
    assert collect_rates(mix) == pytest.approx([0.125, 1], rel=0.005)
    assert mix.target_tokens == pytest.approx({"a": 112.5, "b": 112.5}, rel=0.005)


def test_infeasible_weights_return_non_empty_mix(spark):
    mix = fit_mix(
        make_memberships_df(spark, [1000], [[0.8, 0.2]]),
        "ab",
        {"a": 1, "b": 1},
        max_rate=1,
    )
    assert mix.expected_tokens == pytest.approx({"a": 320, "b": 80})


def test_sampled_copy_counts_are_unbiased(spark):
    sampled_df = sample_copy_counts(
        spark.range(20_000).selectExpr("id AS doc_id", "1.3D AS rate")
    )
    counts = dict(sampled_df.groupBy("copies").count().collect())
    assert counts == pytest.approx({1: 14_000, 2: 6_000}, rel=0.03)


def test_handles_null_blank_duplicate_and_large_documents(spark):
    rows = [
        (0, None),
        (1, " "),
        (2, "a a"),
        (2, "a a"),
        (None, "a"),
        (3, "b " * 300_000),
    ]
    docs_df = make_docs_df(spark, rows)
    labels_df = make_df(
        spark,
        [(2, "a"), (2, "a"), (3, "b"), (0, "c"), (None, "d"), (1, None)],
        LABELS_SCHEMA,
    )
    classifier = train_domain_classifier(docs_df, labels_df)
    predictions_df = predict_domains(docs_df, classifier)
    assert_rows(
        predictions_df.select("doc_id", "n_tokens"),
        [(0, 0), (1, 0), (2, 2), (3, 300_000)],
    )
    nulls_df = make_df(spark, [(4, None, None)], MEMBERSHIPS_SCHEMA)
    mix = fit_mix(
        predictions_df.union(nulls_df), classifier.domains, {}, total_tokens=600_004
    )
    assert list(collect_rates(mix)) == [0, 0, 2, 2, 0]
    mixed_df = apply_mix(docs_df, sample_copy_counts(mix.rates))
    assert mixed_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in mixed_df.collect()) == [2, 2, 3, 3]


@pytest.mark.parametrize("texts", [[], ["a b", "c"]])
def test_rates_default_to_one_without_labels(spark, texts):
    docs_df = documents(spark, texts)
    classifier = train_domain_classifier(docs_df, make_df(spark, [], LABELS_SCHEMA))
    mix = fit_mix(predict_domains(docs_df, classifier), classifier.domains, {"a": 1})
    assert list(collect_rates(mix)) == [1] * len(texts)


def test_stored_documents_are_mixed_to_production_weights(
    spark, sample_dir, stored_plans
):
    rates_df = queries.mixing_rates(spark, sample_dir).selectExpr(
        "domain", "rate * n_tokens AS n"
    )
    domain_tokens = dict(rates_df.groupBy("domain").sum("n").collect())
    shares = {
        domain: n / sum(domain_tokens.values()) for domain, n in domain_tokens.items()
    }
    assert shares == pytest.approx(dict(queries.DOMAIN_WEIGHTS), abs=0.01)
    assert_no_python(rates_df, stored_plans)
