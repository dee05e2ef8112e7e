"""Approximate aggregates from mergeable sketches, whose size is independent of the post count."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# With 2^14 registers the standard error of a distinct count is 0.8%.
_HLL_PRECISION = 14
# A quantile's rank error, relative to the group size, is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# A frequent-items sketch with m counters over n items overcounts by at most this factor * n / m.
_OVERCOUNT_FACTOR = 3.5
_MERGE_GROUPS = 512


def _distinct_count_sketch(values: Column) -> Column:
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    return F.hll_sketch_agg(
        F.when(values.isNotNull(), F.xxhash64(values)), _HLL_PRECISION
    )


def reach(posts: DataFrame) -> DataFrame:
    """Estimate distinct authors and links per country and day; a null day marks the country total.

    The totals are unions of the daily sketches, so the posts are scanned once.
    """
    daily = posts.groupBy("country", "batch_date").agg(
        F.count("*").alias("n_rows"),
        _distinct_count_sketch(F.lower("username")).alias("authors"),
        _distinct_count_sketch(F.col("link")).alias("links"),
    )
    return (
        daily.withColumn("batch_date", F.explode(F.array("batch_date", F.lit(None))))
        .groupBy("country", "batch_date")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("n_authors"),
            F.hll_sketch_estimate(F.hll_union_agg("links")).alias("n_links"),
        )
    )


def estimate_score_quantiles(scored: DataFrame, *keys: str) -> DataFrame:
    """Return the score count ``n`` and approximate 10th, 50th and 90th percentiles per ``keys``."""
    percents = (10, 50, 90)
    quantiles = F.percentile_approx(
        "sentiment", [p / 100 for p in percents], _QUANTILE_ACCURACY
    )
    return (
        scored.filter(F.col("sentiment").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            *(
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(percents)
            ),
        )
    )


def estimate_frequent_terms(
    occurrences: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return terms that make up at least ``min_share`` of all occurrences, with estimated counts.

    The count error is at most a quarter of that share, and no term with less than half of it is
    reported. Each task keeps a fixed number of counters, so the vocabulary is never shuffled. The
    sketches are merged in two stages, so no single task has to merge all of them.
    """
    tolerance = min_share / 4
    n_counters = math.ceil(_OVERCOUNT_FACTOR / tolerance)
    sketches = occurrences.groupBy(
        (F.spark_partition_id() % _MERGE_GROUPS).alias("group")
    ).agg(
        F.expr(f"approx_top_k_accumulate(term, {n_counters})").alias("sketch"),
        F.count("*").alias("total"),
    )
    estimates = f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {n_counters})"
    return (
        # Without a grouping key, Spark's merge fails in any task that has no sketch to merge.
        sketches.groupBy(F.lit(True))
        .agg(F.expr(estimates).alias("estimates"), F.sum("total").alias("total"))
        .select(F.inline("estimates").alias("term", "n"), "total")
        .filter(F.col("n") >= (min_share - tolerance) * F.col("total"))
        .drop("total")
    )
