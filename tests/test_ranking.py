"""Tests for per-group row numbering, top-k and deduplication, with regular and skewed keys."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from moodatlas.operators.ranking import keep_last_by_key, top_k_per_group, with_position
from moodatlas.session import temporary_settings
from tests.builders import make_df
from tests.comparison import assert_rows

SCHEMA = "key string, value int, id int"


@pytest.fixture(scope="module")
def rows():
    rng = Random(0)
    keys = ["hot"] * 10 + [None] * 8 + list("abcdefghijkl")
    return [
        (rng.choice(keys), rng.choice([None, 1, 1, 1, 2]), id_) for id_ in range(3000)
    ]


def reference_row_numbers(rows: list[tuple]) -> list[tuple]:
    counts_by_key = Counter()
    numbered = []
    for row in sorted(rows, key=lambda row: (-(row[1] or 0), row[2])):
        counts_by_key[row[0]] += 1
        numbered.append((*row, counts_by_key[row[0]]))
    return numbered


@pytest.mark.parametrize("max_rows_per_task", [10_000, 200])
def test_positions_match_reference_row_numbers(spark, rows, max_rows_per_task):
    order_by = [F.desc("value"), F.asc("id")]
    numbered = with_position(
        make_df(spark, rows, SCHEMA), ["key"], order_by, max_rows_per_task
    )
    assert_rows(numbered, reference_row_numbers(rows))


def test_skewed_group_is_numbered_across_multiple_tasks(spark):
    skewed_df = spark.range(20_000).withColumn("key", F.lit("hot"))
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = with_position(
            skewed_df, ["key"], [F.asc("id")], max_rows_per_task=500
        )
        rows = numbered.select(
            "id", "position", F.spark_partition_id().alias("task")
        ).collect()
    assert all(row.position == row.id + 1 for row in rows)
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 3


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_k_matches_reference_row_numbers(spark, rows, threshold):
    order_by = [F.desc("value"), F.asc("id")]
    with temporary_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    ):
        top_rows = top_k_per_group(
            make_df(spark, rows, SCHEMA), ["key"], order_by, 5
        ).collect()
    assert_rows(top_rows, [row for row in reference_row_numbers(rows) if row[-1] <= 5])


def test_keep_last_returns_full_rows_regardless_of_partitioning(spark, rows):
    expected = list({row[0]: row for row in rows}.values())
    deduplicated = keep_last_by_key(
        make_df(spark, rows[::-1], SCHEMA).repartition(7), ["key"], "id"
    )
    assert_rows(deduplicated, expected)
    assert_rows(keep_last_by_key(deduplicated, ["key"], "id"), expected)
