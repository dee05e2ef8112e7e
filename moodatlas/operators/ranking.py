"""Rank rows within groups without shuffling a large group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodatlas.operators.lookups import join_null_safe, lookup_side
from moodatlas.workspace import materialize

MAX_ROWS_PER_TASK = 100_000
_TOP_K_SHARDS = 256


def keep_last_by_key(
    df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``sequence_col``.

    Null keys compare equal. Partial aggregation reduces a hot key to one row per task before the
    shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), sequence_col).alias("_last")
    )
    return latest.select(
        *(name if name in keys else f"_last.{name}" for name in df.columns)
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group in a total ``order``, with a 1-based ``position``.

    Spark limits each task to ``k`` rows per group before the shuffle, but only for ``k`` up to a
    configured threshold. Above it, each group is first reduced to its top ``k`` per hash shard.
    """

    def take_top_k(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        position = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn("position", position).filter(
            F.col("position") <= k
        )

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_k(
            df, *keys, F.pmod(F.xxhash64(*df.columns), F.lit(_TOP_K_SHARDS))
        )
    return take_top_k(df, *keys)


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Number each group's rows from 1 in a total ``order``, as a bigint column ``position``.

    Group sizes are computed first. Regular groups are numbered by a window; those with more than
    ``max_rows_per_task`` rows are range-partitioned into slices that are numbered in parallel.
    """
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    hot_groups = group_sizes.filter(F.col("_rows") > max_rows_per_task)
    n_hot_rows = hot_groups.agg(F.sum("_rows")).first()[0]
    if not n_hot_rows:
        return _with_row_number(df, keys, order)

    hot_keys = lookup_side(materialize(hot_groups.select(*keys), "hot-groups"))
    regular_rows = _with_row_number(
        join_null_safe(df, hot_keys, keys, "left_anti"), keys, order
    )
    n_slices = max(
        n_hot_rows // max_rows_per_task + 1,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    hot_rows = join_null_safe(df, hot_keys, keys, "left_semi")
    return regular_rows.unionByName(
        _with_row_number_by_slice(hot_rows, keys, order, n_slices)
    )


def _with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position.cast("bigint"))


def _with_row_number_by_slice(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n_slices: int
) -> DataFrame:
    # The range bounds are sampled, so materialize the slices before reading them twice.
    partitioned = df.repartitionByRange(n_slices, *keys, *order)
    sliced = materialize(
        partitioned.withColumn("_slice", F.spark_partition_id()), "slices"
    )
    slice_keys = [*keys, "_slice"]
    running_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = (
        sliced.groupBy(*slice_keys)
        .agg(F.count("*").alias("_rows"))
        .select(*slice_keys, (running_count - F.col("_rows")).alias("_rows_before"))
    )
    return (
        join_null_safe(
            _with_row_number(sliced, slice_keys, order),
            lookup_side(offsets),
            slice_keys,
        )
        .withColumn("position", F.col("position") + F.col("_rows_before"))
        .drop("_slice", "_rows_before")
    )
