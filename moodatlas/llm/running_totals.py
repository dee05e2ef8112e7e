"""Global running totals, computed without shuffling the table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodatlas.llm.expressions import constant
from moodatlas.workspace import materialize


class RunningTotalsResult(NamedTuple):
    """Rows with ``rows_before`` and ``weight_before``, plus the total row count and weight."""

    rows: DataFrame
    n_rows: int
    weight: int


def compute_running_totals(
    df: DataFrame, order_cols: Sequence[str], weight_col: str
) -> RunningTotalsResult:
    """Count the rows preceding each row by ``order_cols``, and sum their integer ``weight_col``.

    The table is range-partitioned and each partition is summed in its own task. One pair of totals
    per partition is collected to the driver to compute the partition offsets.
    """
    partitioned = df.repartitionByRange(*order_cols).withColumn(
        "slice", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both reads the same partitions.
    materialized = materialize(partitioned, "slices")
    totals = (
        materialized.groupBy("slice").agg(F.count("*"), F.sum(weight_col)).collect()
    )
    n_partitions = max((partition_id for partition_id, _, _ in totals), default=0) + 1
    counts = [0] * n_partitions
    weights = [0] * n_partitions
    for partition_id, count, total in totals:
        counts[partition_id], weights[partition_id] = count, total

    window = (
        Window.partitionBy("slice")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rows_offset, weight_offset = (
        constant([0, *accumulate(partition_totals)], "array<bigint>")[F.col("slice")]
        for partition_totals in (counts, weights)
    )
    running_cols = {
        "rows_before": rows_offset + F.row_number().over(window) - 1,
        "weight_before": weight_offset
        + F.sum(weight_col).over(window)
        - F.col(weight_col),
    }
    return RunningTotalsResult(
        materialized.withColumns(running_cols).drop("slice"), sum(counts), sum(weights)
    )
