"""Quality scoring with hierarchical empirical Bayes over hosts and paths.

A host's share of good documents is modeled as a beta distribution around the corpus share, and a
path's share as one around its host's. The prior strength at each level is estimated from the corpus
by the method of moments. Sites with few documents therefore shrink toward their parent, while large
sites are dominated by their own data. The path's posterior serves as the prior for each document
and is updated with that document's own evidence.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodatlas.llm.document_classifier import DocumentClassifier, classify
from moodatlas.llm.expressions import text_or_empty
from moodatlas.operators.lookups import lookup_side
from moodatlas.workspace import materialize

# Captures a URL's host (without scheme, user, "www." or port) and the first directory of its path.
_SITE = (
    r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#]*?)(?::\d+)?"
    r"(?:/([^/?#]*)/|[/?#]|$)"
)
# Minimum and maximum prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTH_RANGE = (2.0, 1e6)


def score_quality(
    docs: DataFrame,
    classifier: DocumentClassifier,
    *,
    min_quality: float = 0.5,
    max_toxicity: float = 0.5,
) -> DataFrame:
    """Score ``(doc_id, text, url)`` rows as described in ``combine_with_site_priors``.

    Texts are never truncated. Other columns are ignored.
    """
    classified = classify(docs.select("doc_id", "url", "text"), classifier)
    return combine_with_site_priors(
        classified,
        classifier.good_share,
        min_quality=min_quality,
        max_toxicity=max_toxicity,
    )


def combine_with_site_priors(
    classified: DataFrame,
    training_share: float,
    *,
    min_quality: float = 0.5,
    max_toxicity: float = 0.5,
) -> DataFrame:
    """Combine each row's classifier score with the host and path priors for its ``url``.

    ``training_share`` is the share of good documents that the classifier's odds assume. Returns
    ``doc_id``, ``host``, ``path``, the classifier's own ``text_quality``, the shrinkage estimates
    ``host_quality`` and ``path_quality``, the combined ``quality``, ``toxicity`` and ``keep``.
    Site estimates are leave-one-out, so a document's evidence is not counted twice.

    A document is kept if its quality is at least ``min_quality`` and its toxicity is below
    ``max_toxicity``, unless its text is null or has no words. Rows without a URL share the empty
    host. Every row is scored, including duplicates and rows with a null id, and empty input gives
    empty output.
    """
    normalized_url = F.lower(F.trim(text_or_empty("url")))
    docs = classified.withColumns(
        {
            "host": F.regexp_extract(normalized_url, _SITE, 1),
            "path": F.regexp_extract(normalized_url, _SITE, 2),
            "text_quality": _sigmoid(F.col("good_log_odds")),
        }
    )
    text_quality = F.col("text_quality")
    paths = docs.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.sum(text_quality).alias("good")
    )
    paths = materialize(paths, "paths")
    hosts = paths.groupBy("host").agg(
        F.sum("n").alias("host_n"), F.sum("good").alias("host_good")
    )
    hosts = materialize(hosts, "hosts")
    sites = materialize(paths.join(lookup_side(hosts), "host"), "sites")

    n, good, host_n, host_good = map(F.col, ("n", "good", "host_n", "host_good"))
    corpus_n, corpus_good = hosts.agg(F.sum(host_n), F.sum(host_good)).first()
    host_prior = F.lit(((corpus_good or 0) + training_share) / ((corpus_n or 0) + 1))
    host_strength = _estimate_prior_strength(hosts, host_n, host_good, host_prior)
    path_prior = _posterior_mean(
        host_n - n, host_good - good, host_prior, host_strength
    )
    path_strength = _estimate_prior_strength(sites, n, good, path_prior)
    path_quality = _posterior_mean(
        n - 1, good - text_quality, path_prior, path_strength
    )

    log_likelihood_ratio = F.col("good_log_odds") - math.log(
        training_share / (1 - training_share)
    )
    scored = docs.join(lookup_side(sites), ["host", "path"]).select(
        "doc_id",
        "host",
        "path",
        text_quality,
        _posterior_mean(
            host_n - 1, host_good - text_quality, host_prior, host_strength
        ).alias("host_quality"),
        path_quality.alias("path_quality"),
        _sigmoid(log_likelihood_ratio + _log_odds(path_quality)).alias("quality"),
        _sigmoid(F.col("toxic_log_odds")).alias("toxicity"),
        "has_words",
    )
    meets_thresholds = (F.col("quality") >= min_quality) & (
        F.col("toxicity") < max_toxicity
    )
    return scored.withColumn("keep", F.col("has_words") & meets_thresholds).drop(
        "has_words"
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _log_odds(probability: Column) -> Column:
    clipped = F.least(F.greatest(probability, F.lit(1e-9)), F.lit(1 - 1e-9))
    return F.log(clipped / (1 - clipped))


def _posterior_mean(n: Column, good: Column, prior: Column, strength: float) -> Column:
    """Return the posterior mean share of good documents under a beta prior."""
    return (F.greatest(good, F.lit(0.0)) + strength * prior) / (n + strength)


def _estimate_prior_strength(
    groups: DataFrame, n: Column, good: Column, prior: Column
) -> float:
    """Estimate the prior strength, as a document pseudo-count, from the groups' overdispersion.

    A beta-binomial group's squared standardized residual averages ``1 + (n - 1) / (strength + 1)``.
    Each group is weighted by ``1 / n``, so that one very large site does not dominate the estimate.
    """
    residual = F.try_divide(F.pow(good - n * prior, 2), n * prior * (1 - prior))
    correlation = (
        groups.filter(n > 1)
        .agg(F.sum((residual - 1) / n) / F.sum(1 - 1 / n))
        .first()[0]
    )
    min_strength, max_strength = _PRIOR_STRENGTH_RANGE
    if correlation is None or correlation <= 0:
        return max_strength
    return min(max(1 / correlation - 1, min_strength), max_strength)
