"""Tests for Hilbert curve indexing and sharding."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product
from random import Random

import pytest
from pyspark.sql import functions as F

from moodatlas.llm import queries
from moodatlas.llm.corpus import TABLES
from moodatlas.llm.hilbert_curve import hilbert_index
from moodatlas.llm.hilbert_sharding import (
    apply_shard_plan,
    plan_shards,
    read_shards,
    build_shard_manifest,
    write_shards,
)
from tests.builders import make_df
from tests.comparison import assert_rows, physical_plan
from tests.llm.builders import (
    assert_no_python,
    run_corpus_sql,
    documents,
    get_shuffle_partitionings,
    with_conflicting_columns,
)

SHARD_POSITION_COLUMNS = ("doc_id", "shard", "slot")


def assert_shards_contiguous_on_curve(rows: list) -> dict[int, list]:
    shards = defaultdict(list)
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    for row in sorted_rows:
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    assert all(
        prev.curve_index <= curr.curve_index for prev, curr in pairwise(sorted_rows)
    )
    return shards


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_curve_visits_every_cell_in_unit_steps_with_contiguous_subcubes(
    spark, n_axes, bits
):
    cells = list(product(range(1 << bits), repeat=n_axes))
    grid_df = make_df(spark, cells, ", ".join(f"x{axis} int" for axis in range(n_axes)))
    indexed_cells = grid_df.select(
        hilbert_index([*map(F.col, grid_df.columns)], bits), "*"
    ).collect()
    assert sorted(row[0] for row in indexed_cells) == list(range(len(cells)))
    path = [row[1:] for row in sorted(indexed_cells)]
    assert all(sum(abs(a - b) for a, b in zip(*step)) == 1 for step in pairwise(path))
    subcubes = {(row[0] >> n_axes, *(x >> 1 for x in row[1:])) for row in indexed_cells}
    assert len(subcubes) == len(cells) >> n_axes


@pytest.mark.usefixtures("many_partitions")
def test_sample_document_shards_are_balanced_by_bytes(spark, sample_dir, stored_plans):
    sharded_df = queries.hilbert_shards(spark, sample_dir)
    rows = sharded_df.collect()
    texts = run_corpus_sql(sample_dir, "SELECT doc_id, encode(text) FROM documents")
    assert_rows(
        [row[:3] for row in rows], [(n, len(t) + 16, zlib.crc32(t)) for n, t in texts]
    )
    shards = assert_shards_contiguous_on_curve(rows)
    mean_shard_size = sum(row.size for row in rows) / 40
    max_row_size = max(row.size for row in rows)
    assert all(
        abs(sum(row.size for row in shards[n]) - mean_shard_size) <= max_row_size
        for n in range(40)
    )
    assert_no_python(sharded_df, stored_plans)


@pytest.mark.usefixtures("many_partitions")
def test_duplicate_rows_are_sharded_evenly_and_deterministically(spark):
    rows = [(7, "same", "en", "web", 4)] * 70 + [
        (n, str(n), "de", f"s{n}", n) for n in range(33)
    ]
    docs = make_df(spark, rows, TABLES["documents"])
    plan = plan_shards(docs, 10, balance="rows")
    assignments = plan.places.collect()
    assert {
        len(shard_rows)
        for shard_rows in assert_shards_contiguous_on_curve(assignments).values()
    } == {10, 11}
    assert_rows(
        plan_shards(docs.repartition(3), 10, balance="rows").places, assignments
    )
    assert_rows(
        apply_shard_plan(docs, plan).select(*SHARD_POSITION_COLUMNS),
        plan.places.select(*SHARD_POSITION_COLUMNS),
    )


def test_apply_shard_plan_shuffles_once_without_skew_from_duplicate_texts(spark):
    docs = documents(spark, ["the same text"] * 400 + ["x" * n for n in range(400)])
    plan = plan_shards(docs, 3)
    sharded_df = apply_shard_plan(docs, plan)
    assert len(get_shuffle_partitionings(physical_plan(sharded_df))) == 1
    rows = sharded_df.select(
        *SHARD_POSITION_COLUMNS, F.spark_partition_id().alias("task")
    ).collect()
    assert_rows([row[:3] for row in rows], plan.places.select(*SHARD_POSITION_COLUMNS))
    assert rows == sorted(rows, key=lambda row: (row.shard, row.slot))
    assert max(Counter(row.task for row in rows).values()) <= 2 * len(rows) / 8


def test_filter_on_any_dimension_prunes_most_shards(spark, tmp_path):
    rng = Random(0)
    points = [
        (rng.lognormvariate(0, 3), f"{rng.randrange(100):02}") for _ in range(4000)
    ]
    rows = [(doc_id, "x", *point) for doc_id, point in enumerate(points)]
    docs = make_df(spark, rows, "doc_id bigint, text string, score double, site string")
    plan = plan_shards(docs, 64, ["score", "site"])
    manifest = build_shard_manifest(plan).collect()
    write_shards(docs, plan, str(tmp_path))
    for column, low, high in (("score", 1.0, 2.0), ("site", "40", "45")):
        assert (
            sum(
                entry.least[column] <= high and entry.most[column] >= low
                for entry in manifest
            )
            <= 20
        )
        filtered_df = read_shards(spark, str(tmp_path), {column: (low, high)}).select(
            docs.columns
        )
        assert_rows(filtered_df, docs.filter(F.col(column).between(low, high)))


def test_edge_case_rows_are_planned_and_sharded(spark):
    long_text = "é" * 500_000
    rows = [(None,) * 5, (None,) * 5, (1, "", "en", None, 0), (1, "a", None, "b", None)]
    rows += [(2, long_text, "fr", "b", len(long_text))]
    docs = with_conflicting_columns(make_df(spark, rows, TABLES["documents"]))
    plan = plan_shards(docs, 3)
    assert_shards_contiguous_on_curve(plan.places.collect())
    assert Counter(row.size for row in plan.places.collect()) == {
        16: 3,
        17: 1,
        1_000_016: 1,
    }
    sharded_df = apply_shard_plan(docs, plan)
    assert sorted(sharded_df.columns) == sorted(docs.columns)
    assert_rows([row[:5] for row in sharded_df.collect()], rows)
    assert_rows(
        sharded_df.select(*SHARD_POSITION_COLUMNS),
        plan.places.select(*SHARD_POSITION_COLUMNS),
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    docs = documents(spark, [])
    write_shards(docs, plan_shards(docs, 4), str(tmp_path))
    assert read_shards(spark, str(tmp_path)).collect() == []
