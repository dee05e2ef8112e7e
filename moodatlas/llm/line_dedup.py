"""Cross-document line deduplication using a range-partitioned sort of line hashes.

Each line is shuffled once, as just a 128-bit hash, a document id and a position. These rows are
range-partitioned by hash, and each partition is scanned in hash, document and position order to
find first occurrences. Lines frequent enough to skew a partition are first salted by document, and
the salt buckets are merged afterwards. The result is a run-length encoded bitmap of the lines to
keep, which ``apply_bitmaps`` turns into text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodatlas.llm.corpus import deduplicate_by_id
from moodatlas.llm.expressions import let, uniform_hash, text_or_empty
from moodatlas.operators.execution import shuffle_partitions, repartition_if_small
from moodatlas.operators.lookups import lookup_side
from moodatlas.workspace import materialize

_HASH_COLUMNS = ("hash_high", "hash_low")
# Per keep_in option: the sort order that ranks the retained document first, and the aggregate
# that selects it.
_KEEP_STRATEGIES = {"largest": (F.desc, F.max), "smallest": (F.asc, F.min)}
# Sampled lines per range partition and per salt bucket, so a bucket is a fifth of a partition.
_SAMPLED_PER_RANGE, _SAMPLED_PER_LANE = 100, 20


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, *, keep_in: str = "largest"
) -> DataFrame:
    """Build a bitmap of the lines to keep in each document.

    Texts are split on line feeds. A line's key is the line trimmed of ASCII whitespace, with A-Z
    lowercased. A key of at least ``min_chars`` code points that appears in ``min_docs`` or more
    documents is kept only in the document with the ``"largest"`` or ``"smallest"`` id, which
    retains all of its occurrences.

    Returns one row per document with ``doc_id``, ``n_lines``, ``n_dropped`` and ``keep_runs``, the
    runs of set bits in its bitmap as structs of ``start`` (zero-based) and ``length``.

    A null or empty text counts as one empty line, and texts are never truncated. Rows with a null
    id are dropped, and duplicate ids are reduced to the row with the greatest text. Other columns
    are ignored, and empty input gives empty output.
    """
    if keep_in not in _KEEP_STRATEGIES:
        raise ValueError("keep_in must be 'largest' or 'smallest'")
    texts = deduplicate_by_id(docs.select(F.col("doc_id").cast("bigint"), "text"))
    hashed = materialize(
        _hash_lines(repartition_if_small(texts), min_chars), "line-hashes"
    )
    duplicates = _find_duplicate_occurrences(
        hashed.filter(F.col(_HASH_COLUMNS[0]).isNotNull()), min_docs, keep_in
    )
    drops_by_doc = duplicates.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("position")).alias("dropped")
    )
    line_counts = hashed.groupBy("doc_id").agg((F.max("position") + 1).alias("n_lines"))
    dropped = F.coalesce("dropped", F.array())
    return line_counts.join(drops_by_doc, "doc_id", "left").select(
        "doc_id",
        F.col("n_lines").cast("bigint"),
        F.size(dropped).cast("bigint").alias("n_dropped"),
        _kept_line_runs(dropped, F.col("n_lines")).alias("keep_runs"),
    )


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _hash_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per line with its hash, null if the key is shorter than ``min_chars``."""
    stripped = F.btrim("line", F.lit(string.whitespace))
    n_chars = F.length(stripped)
    # Unicode lowercasing is much faster than translate, and equivalent on pure ASCII lines.
    key = (
        F.when(n_chars < min_chars, None)
        .when(n_chars == F.octet_length(stripped), F.lower(stripped))
        .otherwise(
            F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    lines = texts.select(
        "doc_id", F.posexplode(_split_lines()).alias("position", "line")
    )
    keyed = lines.select("doc_id", "position", key.alias("key"))
    hash_cols = (
        F.when(F.col("key").isNotNull(), F.xxhash64(F.lit(seed), "key")).alias(name)
        for seed, name in enumerate(_HASH_COLUMNS)
    )
    return keyed.select("doc_id", "position", *hash_cols)


def _salt_frequent_lines(occurrences: DataFrame) -> DataFrame:
    """Add the salt column ``lane``, which splits frequent lines by document and is null otherwise.

    Frequent lines are detected from a sample, which affects partition balance but not the result.
    """
    sample_fraction = (
        shuffle_partitions(occurrences)
        * _SAMPLED_PER_RANGE
        / max(occurrences.count(), 1)
    )
    sampled = occurrences.filter(uniform_hash("doc_id", "position") < sample_fraction)
    bucket_counts = sampled.groupBy(*_HASH_COLUMNS).agg(
        F.ceil(F.count("*") / _SAMPLED_PER_LANE).alias("n_lanes")
    )
    hot_keys = lookup_side(
        materialize(bucket_counts.filter(F.col("n_lanes") > 1), "common-lines")
    )
    salt = F.pmod(F.xxhash64("doc_id"), F.col("n_lanes"))
    return (
        occurrences.join(hot_keys, list(_HASH_COLUMNS), "left")
        .withColumn("lane", salt)
        .drop("n_lanes")
    )


def _find_duplicate_occurrences(
    occurrences: DataFrame, min_docs: int, keep_in: str
) -> DataFrame:
    """Return occurrences of hashes found in ``min_docs`` or more documents.

    Occurrences in the document that retains the line are excluded.
    """
    sort_order, keeper_agg = _KEEP_STRATEGIES[keep_in]
    window = Window.partitionBy(*_HASH_COLUMNS, "lane")
    doc_order = sort_order("doc_id")
    ranked = (
        _salt_frequent_lines(occurrences)
        .repartitionByRange(*_HASH_COLUMNS, "lane")
        .withColumn(
            "is_first", F.row_number().over(window.orderBy(doc_order, "position")) == 1
        )
        .withColumn("rank", F.dense_rank().over(window.orderBy(doc_order)))
        .withColumn("n_docs", F.max("rank").over(window))
    )
    is_salted = F.col("lane").isNotNull()
    is_duplicate = (F.col("n_docs") >= min_docs) & (F.col("rank") > 1)
    candidates = materialize(ranked.filter(is_salted | is_duplicate), "repeated-lines")

    merged_buckets = (
        candidates.filter(is_salted & F.col("is_first"))
        .groupBy(*_HASH_COLUMNS)
        .agg(keeper_agg("doc_id").alias("keeper"), F.sum("n_docs").alias("n_holders"))
    )
    is_global_duplicate = (F.col("n_holders") >= min_docs) & (
        F.col("doc_id") != F.col("keeper")
    )
    reconciled = candidates.join(
        lookup_side(merged_buckets), list(_HASH_COLUMNS), "left"
    )
    return reconciled.filter(~is_salted | is_global_duplicate)


def _kept_line_runs(dropped: Column, n_lines: Column) -> Column:
    def run_between(prev_drop: Column, next_drop: Column) -> Column:
        return F.struct(
            (prev_drop + 1).alias("start"), (next_drop - prev_drop - 1).alias("length")
        )

    runs = F.zip_with(
        F.array_prepend(dropped, -1), F.array_append(dropped, n_lines), run_between
    )
    return F.filter(runs, lambda run: run["length"] > 0)


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``n_lines``, ``n_dropped`` and kept lines as ``text``.

    A document with no dropped lines keeps its original text, even if null, and one with every line
    dropped gets an empty string. Only bitmaps that drop a line are joined. If there are few, they
    are broadcast to avoid shuffling the text.
    """
    texts = repartition_if_small(deduplicate_by_id(docs.select("doc_id", "text")))
    changes = bitmaps.filter(F.col("n_dropped") > 0).select(
        "doc_id", "n_dropped", "keep_runs"
    )

    def concat_kept_lines(lines: Column) -> Column:
        runs = F.transform(
            "keep_runs", lambda run: F.slice(lines, run["start"] + 1, run["length"])
        )
        return F.array_join(F.flatten(runs), "\n")

    is_changed = F.col("keep_runs").isNotNull()
    return texts.join(
        lookup_side(materialize(changes, "bitmaps")), "doc_id", "left"
    ).select(
        "doc_id",
        F.size(_split_lines()).cast("bigint").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
        F.when(is_changed, let(_split_lines(), concat_kept_lines))
        .otherwise(F.col("text"))
        .alias("text"),
    )
