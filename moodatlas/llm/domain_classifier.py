"""Soft domain classification by naive Bayes over hashed words, using only DataFrame operations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodatlas.llm.corpus import sample_labelled_docs, deduplicate_by_id
from moodatlas.llm.expressions import let, text_or_empty
from moodatlas.operators.execution import repartition_if_small
from moodatlas.workspace import materialize

# Together these bound the broadcast model at 2**22 weights.
N_BUCKETS = 1 << 16
MAX_DOMAINS = 64
# Interpolation weight for smoothing each domain's word distribution towards the cross-domain mean.
_SMOOTHING = 0.2


@dataclass(frozen=True)
class DomainClassifier:
    """Domain names and, for each word ``bucket``, an array of per-domain log-likelihood ratios."""

    domains: tuple[str, ...]
    weights: DataFrame


def _hash_tokens(docs: DataFrame, key: str) -> DataFrame:
    """Hash each whitespace-delimited token to a ``bucket``. Blank text gets a null bucket."""
    token = F.col("token")
    bucket = F.when(token != "", F.pmod(F.xxhash64(token), F.lit(N_BUCKETS)))
    tokens = F.explode(F.split(F.lower(text_or_empty()), r"\s+"))
    return docs.select(key, tokens.alias("token")).select(key, bucket.alias("bucket"))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def train_domain_classifier(
    docs: DataFrame, domain_labels: DataFrame, max_docs_per_domain: int = 1000
) -> DomainClassifier:
    """Train on the documents labelled by a table of ``(doc_id, domain)``.

    Samples up to ``max_docs_per_domain`` documents per domain. Rows with a null or no matching
    document are ignored, duplicate rows count once, and domains with no tokens are omitted. Raises
    ``ValueError`` for more than ``MAX_DOMAINS`` domains.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    labels = (
        domain_labels.select("doc_id", F.col("domain").cast("string"))
        .dropna()
        .distinct()
    )
    sample = sample_labelled_docs(texts, labels, max_docs_per_domain, "domain")
    counts = _hash_tokens(sample, "domain").dropna().groupBy("domain", "bucket").count()
    counts = materialize(counts, "domain-words")
    totals = dict(
        counts.groupBy("domain").sum("count").limit(MAX_DOMAINS + 1).collect()
    )
    if len(totals) > MAX_DOMAINS:
        raise ValueError(f"there are more than {MAX_DOMAINS} domains")

    domains = tuple(sorted(totals))
    probs = (
        F.sum(F.when(F.col("domain") == domain, F.col("count")).otherwise(0))
        / totals[domain]
        for domain in domains
    )
    by_bucket = counts.groupBy("bucket").agg(
        F.array(*probs).cast("array<double>").alias("shares")
    )

    def log_ratios(total: Column) -> Column:
        scale = (1 - _SMOOTHING) * len(domains) / total
        return F.transform("shares", lambda prob: F.log(_SMOOTHING + scale * prob))

    weights = by_bucket.select(
        "bucket", let(_array_sum(F.col("shares")), log_ratios).alias("weights")
    )
    return DomainClassifier(domains, materialize(weights, "domain-weights"))


def predict_domains(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Materialize ``doc_id``, ``n_tokens`` and per-domain ``posteriors`` for each document.

    Text is split on whitespace and is not truncated. Summed log-likelihood ratios are scaled by
    ``1 / sqrt(n_tokens)``, because plain naive Bayes is overconfident on long texts. Null or blank
    text has no tokens and uniform posteriors. Rows with a null id are dropped, and duplicate ids
    keep the greatest text.
    """
    texts = repartition_if_small(deduplicate_by_id(docs.select("doc_id", "text")))
    n_tokens = F.count("bucket")
    logits = (
        F.coalesce(
            F.sum(F.col("weights")[i]) / F.sqrt(F.nullifzero(n_tokens)), F.lit(0.0)
        )
        for i in range(len(classifier.domains))
    )
    scores = (
        _hash_tokens(texts, "doc_id")
        .join(F.broadcast(classifier.weights), "bucket", "left")
        .groupBy("doc_id")
        .agg(
            n_tokens.alias("n_tokens"),
            F.array(*logits).cast("array<double>").alias("evidence"),
        )
    )
    odds = F.transform("evidence", lambda logit: F.exp(logit - F.array_max("evidence")))
    posteriors = let(
        odds, lambda odds: F.transform(odds, lambda x: x / _array_sum(odds))
    )
    return materialize(
        scores.select("doc_id", "n_tokens", posteriors.alias("posteriors")),
        "posteriors",
    )
