"""Deterministic fixed-size sampling of tables without a primary key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodatlas.operators.lookups import join_null_safe, lookup_side
from moodatlas.operators.ranking import top_k_per_group
from moodatlas.workspace import materialize

_RANDOM_BITS = 52


def _uniform_variate(*columns: Column | str) -> Column:
    """Derive a uniform variate in the open interval (0, 1) from the hash of ``columns``."""
    bits = F.shiftrightunsigned(F.xxhash64(*columns), 64 - _RANDOM_BITS)
    return (bits + 0.5) / 2**_RANDOM_BITS


def _exponential_variate(*columns: Column | str) -> Column:
    return -F.log(_uniform_variate(*columns))


def sample_per_group(
    df: DataFrame, keys: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows from each group, uniformly and without replacement.

    Each row gets a random priority and the lowest are selected. Priorities derive from row content,
    so the sample does not depend on files, partitioning, order or task retries. Sampling runs on
    row hashes, and a second scan fetches the selected rows.

    Duplicate rows must not share a priority, or either all or none of them would be selected. They
    are counted instead, and the lowest priorities among that many copies are generated directly:
    the gap before the i-th lowest of n exponential variates is exponential with rate n - i + 1.
    A row with a billion copies thus costs no more than ``size`` rows.
    """
    # The hash skips nulls, so add flags that identify which columns are null.
    null_flags = [F.col(name).isNull() for name in df.columns]
    hashed = df.withColumn("_content", F.xxhash64(*df.columns, *null_flags))
    row_key = [*keys, "_content"]
    n_copies = F.col("_copies")
    draw_idx = F.col("_draw")
    gap = _exponential_variate(F.lit(seed), "_content", draw_idx) / (
        n_copies - draw_idx + 1
    )
    candidates = (
        hashed.groupBy(*row_key)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_draw", F.explode(F.sequence(F.lit(1), F.least(n_copies, F.lit(size))))
        )
        .withColumn(
            "_priority", F.sum(gap).over(Window.partitionBy(*row_key).orderBy(draw_idx))
        )
    )
    sampled = top_k_per_group(
        candidates, keys, [F.asc("_priority"), F.asc("_content")], size
    )
    counts = materialize(
        sampled.groupBy(*row_key).agg(F.count("*").alias("_wins")), "winners"
    )
    return (
        join_null_safe(hashed, lookup_side(counts), row_key)
        .groupBy(*row_key, "_wins")
        .agg(F.min(F.struct(*df.columns)).alias("_row"))
        .select(F.inline(F.array_repeat("_row", F.col("_wins").cast("int"))))
    )
