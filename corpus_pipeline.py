"""Five-stage pipeline that turns raw documents into training shards using ``moodatlas.llm``.

Each stage takes a Spark session, the previous stage's output, and the directory of the other input
tables. All but the last return the columns of ``documents`` unchanged.

Every stage ignores extra columns and returns an empty result for empty input. The first four drop
rows with a null ``doc_id`` and deduplicate on ``doc_id``, preferring the maximum ``text`` value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodatlas.llm.corpus import load, deduplicate_by_id, exclude_ids
from moodatlas.llm.decontamination import contaminated_ids
from moodatlas.llm.hilbert_sharding import apply_shard_plan, plan_shards
from moodatlas.llm.language_id import (
    identify_languages,
    train_language_models,
    with_background_models,
)
from moodatlas.llm.near_duplicates import find_near_duplicates
from moodatlas.llm.queries import DOMAIN_WEIGHTS, N_SHARDS, mix_by_domain
from moodatlas.llm.soft_mixing import apply_mix, sample_copy_counts
from moodatlas.workspace import materialize_in, new_folder_path, scratch_scope

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or do not confidently match a corpus language.

    Language models are trained on rows with a ``lang`` label and applied to all rows. A language
    must outscore both the other languages and the background (non-language) models. If no row is
    labelled, no model can be trained, so only documents without letters are dropped.
    """
    docs = deduplicate_by_id(docs.select(*COLUMNS))
    models = with_background_models(train_language_models(docs))
    if not models.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    rejected = identify_languages(docs, models).filter(
        F.col("score") < MIN_LANGUAGE_SCORE
    )
    return exclude_ids(docs, rejected)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` per near-duplicate cluster (five-word shingles, 80% similarity).

    Null and blank texts never match another document and are kept.
    """
    docs = deduplicate_by_id(docs.select(*COLUMNS))
    clusters = find_near_duplicates(docs, shingle_words=5, threshold=0.8)
    return exclude_ids(docs, clusters.filter(~F.col("kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` passage. Null and empty texts are kept."""
    docs = deduplicate_by_id(docs.select(*COLUMNS))
    return exclude_ids(docs, contaminated_ids(docs, load(spark, sf_dir, "benchmark")))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample domains that exceed their target weight. Null and blank texts are dropped.

    Sampling rates are capped at 1 to avoid reintroducing duplicates. The output is as large as the
    weights allow, so a corpus that already matches them is kept in full.
    """
    docs = docs.select(*COLUMNS)
    mix = mix_by_domain(
        docs, load(spark, sf_dir, "labels"), DOMAIN_WEIGHTS, max_rate=1.0
    )
    return apply_mix(docs, sample_copy_counts(mix.rates))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every row, without filtering, and sort by them."""
    docs = docs.select(*COLUMNS)
    return apply_shard_plan(docs, plan_shards(docs, N_SHARDS))


PIPELINE_STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_domains),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result to the shared folder as Parquet.

    A stage's intermediate tables are deleted as soon as its result is written.
    """
    docs = load(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        output_path = new_folder_path(spark, name)
        with scratch_scope(spark):
            docs = materialize_in(stage(spark, docs, sf_dir), output_path)
    return docs
