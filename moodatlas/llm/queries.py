"""Queries that apply the corpus operators to full stored tables with production settings."""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodatlas.llm.corpus import load
from moodatlas.llm.decontamination import flag_contamination
from moodatlas.llm.document_classifier import classify, train_classifier
from moodatlas.llm.domain_classifier import predict_domains, train_domain_classifier
from moodatlas.llm.expressions import constant, text_or_empty
from moodatlas.llm.hilbert_sharding import plan_shards
from moodatlas.llm.language_id import identify_languages, train_language_models
from moodatlas.llm.license_scan import scan_licenses
from moodatlas.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from moodatlas.llm.near_duplicates import find_near_duplicates
from moodatlas.llm.site_quality import combine_with_site_priors
from moodatlas.llm.soft_mixing import Mix, sample_copy_counts, fit_mix
from moodatlas.workspace import materialize

N_SHARDS = 40
LOW_QUALITY = "low_quality"
# Target token share per domain: high-quality text by language, and all low-quality text combined.
DOMAIN_WEIGHTS = MappingProxyType(
    {"en": 0.51, "de": 0.16, "fr": 0.16, "es": 0.11, LOW_QUALITY: 0.06}
)
# Captures the number at the end of a URL path, before any extension, query or fragment.
_DOCUMENT_NUMBER = r"^[^?#]*/(\d+)(?:\.\w+|/)?(?:[?#]|$)"


def hilbert_shards(
    spark: SparkSession, data_dir: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, by language, source and length."""
    plan = plan_shards(load(spark, data_dir, "documents"), n_shards, balance="bytes")
    return plan.places.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word bigram sets have a Jaccard similarity of at least 0.8."""
    return find_near_duplicates(
        load(spark, data_dir, "documents"), shingle_words=2, threshold=0.8
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by its text and its site, and flag whether to keep it.

    A document's URL is the lexicographically smallest one in ``pages`` whose path ends in its id.
    If there is none, its source is used as the host and its language as the path.
    """
    docs = load(spark, data_dir, "documents")
    classifier = train_classifier(docs, load(spark, data_dir, "labels"))
    url_doc_id = F.regexp_extract("url", _DOCUMENT_NUMBER, 1).try_cast("bigint")
    pages = (
        load(spark, data_dir, "pages")
        .select(url_doc_id.alias("doc_id"), "url")
        .dropna()
    )
    urls = pages.groupBy("doc_id").agg(F.min("url").alias("url"))
    fallback_url = F.format_string(
        "%s/%s/", text_or_empty("source"), text_or_empty("lang")
    )
    classified = (
        classify(
            docs.select("doc_id", fallback_url.alias("by_source"), "text"), classifier
        )
        .join(urls, "doc_id", "left")
        .withColumn("url", F.coalesce("url", "by_source"))
    )
    return combine_with_site_priors(
        materialize(classified, "addressed"), classifier.good_share
    )


def mix_by_domain(
    docs: DataFrame, labels: DataFrame, weights: Mapping[str, float], max_rate: float
) -> Mix:
    """Fit sampling rates for ``docs`` using a domain classifier trained on the labeled subset."""
    domain = F.when(F.col("quality") == 0, LOW_QUALITY).when(
        F.col("quality") > 0, F.col("lang")
    )
    labeled = labels.select("doc_id", "quality").join(
        docs.select("doc_id", "lang"), "doc_id"
    )
    classifier = train_domain_classifier(
        docs, labeled.select("doc_id", domain.alias("domain"))
    )
    memberships = predict_domains(docs, classifier)
    return fit_mix(memberships, classifier.domains, weights, max_rate=max_rate)


def mixing_rates(
    spark: SparkSession, data_dir: str, weights: Mapping[str, float] = DOMAIN_WEIGHTS
) -> DataFrame:
    """Return each document's most likely domain, sampling rate (at most 4) and copy count."""
    docs, labels = (load(spark, data_dir, name) for name in ("documents", "labels"))
    mix = mix_by_domain(docs, labels, weights, max_rate=4.0)
    domains = constant([*mix.target_tokens], "array<string>")
    posterior = F.array_max("posteriors")
    return sample_copy_counts(mix.rates).select(
        "doc_id",
        "n_tokens",
        F.get(
            domains, (F.array_position("posteriors", posterior) - 1).cast("int")
        ).alias("domain"),
        posterior.alias("posterior"),
        "rate",
        "copies",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents and hash the remaining text.

    A line of 40 or more characters found in at least 5 documents is kept only in the document with
    the largest id.
    """
    docs = load(spark, data_dir, "documents")
    deduped = apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_chars=40, min_docs=5, keep_in="largest")
    )
    digest = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_lines", "n_dropped", digest)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document grants."""
    return scan_licenses(load(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a fixed quarter held out from training."""
    docs = load(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(
        2
    )
    predicted = identify_languages(docs, train_language_models(docs.filter(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage, and report the matching items."""
    return flag_contamination(
        *(load(spark, data_dir, name) for name in ("documents", "benchmark"))
    )
