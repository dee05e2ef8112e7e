"""Corpus table definitions and helpers to filter, deduplicate and sample by ``doc_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodatlas.filesystem import escape_glob
from moodatlas.llm.expressions import constant, uniform_hash
from moodatlas.operators.lookups import lookup_side
from moodatlas.operators.ranking import top_k_per_group
from moodatlas.workspace import materialize

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
MAX_LABELS = 256


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table ``<data_dir>/<name>.parquet`` and cast it to its declared schema."""
    df = spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))
    columns = map(str.split, TABLES[name].split(","))
    return df.select(*(F.col(column).cast(data_type) for column, data_type in columns))


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur in more than one row, reading only that column."""
    return df.select(key).groupBy(key).count().filter(F.col("count") > 1).select(key)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id``, as required by operators that key their output by document id.

    Rows with a null id are dropped. Among duplicates, the row with the greatest ``text`` is kept,
    with ties broken by the other columns. Only duplicate rows are shuffled in full.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = find_duplicate_keys(docs, "doc_id")
    if duplicate_ids.isEmpty():
        return docs
    row = F.struct("*")
    deduplicated = (
        keep_ids(docs, duplicate_ids)
        .select(
            "doc_id", row.alias("row"), F.struct("text", F.to_json(row)).alias("rank")
        )
        .groupBy("doc_id")
        .agg(F.max_by("row", "rank").alias("row"))
    )
    return exclude_ids(docs, duplicate_ids).union(deduplicated.select("row.*"))


def keep_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep rows whose ``doc_id`` is in ``ids``. Small id sets are broadcast to avoid a shuffle."""
    return _filter_by_ids(docs, ids, "left_semi")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is in ``ids``. Small id sets are broadcast."""
    return _filter_by_ids(docs, ids, "left_anti")


def _filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    id_lookup = lookup_side(materialize(ids.select("doc_id"), "ids"))
    return docs.join(id_lookup, docs["doc_id"] == id_lookup["doc_id"], how)


def sample_rows(
    df: DataFrame, max_rows: int, stratify_by: str | None = None
) -> DataFrame:
    """Sample up to ``max_rows`` rows by id hash, in total or per label in ``stratify_by``.

    Rows are counted first so the scan can prefilter to about twice the sample size, which stops a
    dominant label from skewing one task. Raises ``ValueError`` for more than ``MAX_LABELS`` labels.
    """
    label = F.col(stratify_by).cast("string") if stratify_by else F.lit("")
    label_counts = df.groupBy(label).count().take(MAX_LABELS + 1)
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"{stratify_by} has more than {MAX_LABELS} values")
    fractions = {value: (2 * max_rows + 100) / count for value, count in label_counts}
    candidates = df.filter(
        uniform_hash("doc_id") < constant(fractions, "map<string, double>")[label]
    )
    sort_keys = [uniform_hash("doc_id"), *map(F.col, df.columns)]
    if stratify_by:
        return top_k_per_group(candidates, [stratify_by], sort_keys, max_rows).drop(
            "position"
        )
    return candidates.orderBy(*sort_keys).limit(max_rows)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, stratify_by: str | None = None
) -> DataFrame:
    """Sample the ``labels`` that have a matching document with ``sample_rows`` and join the text.

    Sampling happens before any text is read. The result is repartitioned across all cores.
    """
    matched_labels = materialize(
        labels.join(docs.select("doc_id"), "doc_id", "left_semi"), "labels"
    )
    sampled_labels = materialize(
        sample_rows(matched_labels, max_rows, stratify_by), "sample"
    )
    sample = docs.select("doc_id", "text").join(lookup_side(sampled_labels), "doc_id")
    return sample.repartition(docs.sparkSession.sparkContext.defaultParallelism)
