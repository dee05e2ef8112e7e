"""Helpers that tune query execution without changing results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark's default minimum file split size.
_SMALL_SCAN_BYTES_PER_CORE = 4 << 20
_SMALL_WRITE_BYTES_PER_CORE = 256 << 20
_MIN_FILE_BYTES = 1 << 20


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the source files of ``df`` without triggering a Spark job."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(scan: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it is too small to produce a split for each.

    Cleaning text costs far more than shuffling it. Larger scans are returned unchanged.
    """
    cores = _default_parallelism(scan)
    is_small = input_bytes(scan) < cores * _SMALL_SCAN_BYTES_PER_CORE
    return scan.repartition(cores) if is_small else scan


def small_write_settings(df: DataFrame) -> dict[str, str]:
    """Return Spark settings that parallelize a small write across all cores; empty if it is large.

    Adaptive query execution (AQE) sizes tasks for large jobs. By default, a single task would
    write all of a small job's many files, or its one skewed partition.
    """
    bytes_per_core = input_bytes(df) // _default_parallelism(df)
    if bytes_per_core >= _SMALL_WRITE_BYTES_PER_CORE:
        return {}
    task_bytes = max(bytes_per_core // 4, _MIN_FILE_BYTES)
    return {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{task_bytes}b",
    }


def with_column_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream filters.

    Predicate pushdown inlines a projected expression everywhere the filter references it.
    Wrapping the expression in a generator prevents this.
    """
    return df.withColumn(name, F.explode(F.array(expression)))
