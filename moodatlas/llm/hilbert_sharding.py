"""Hilbert curve sharding, which enables data skipping for filters on any of several columns.

Each dimension is quantised by its exact quantiles, documents are sorted by the Hilbert index of
their cell, and the sorted rows are split into contiguous ranges. The curve preserves locality in
every dimension, so each range has a small bounding box. Planning uses only a few keys per document;
the text is not shuffled until the plan is applied.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodatlas.filesystem import escape_glob
from moodatlas.llm.expressions import constant, search_sorted, text_or_empty
from moodatlas.llm.hilbert_curve import hilbert_index
from moodatlas.llm.running_totals import compute_running_totals
from moodatlas.operators.execution import shuffle_partitions
from moodatlas.workspace import materialize

DIMENSIONS = ("lang", "source", "n_chars")
ROW_OVERHEAD_BYTES = 16
_SORT_KEYS = ("curve_index", "text_crc32", "doc_id", "row_hash")


@dataclass(frozen=True)
class ShardPlan:
    """Shard assignments, plus the metadata ``apply_shard_plan`` needs to apply them without a join.

    Attributes:
        places: each row's ``doc_id``, ``size``, ``text_crc32``, ``curve_index``, ``shard`` and
            ``slot``, with its dimension values in the ``point`` struct.
        curve_index: the expression that maps a ``point`` to its Hilbert index.
        shard_starts: the starting row offset of each shard, followed by the total row count.
        size: the total size of all rows, in bytes.
    """

    places: DataFrame
    curve_index: Column
    shard_starts: list[int]
    size: int


def plan_shards(
    docs: DataFrame,
    n_shards: int,
    dimensions: Sequence[str] = DIMENSIONS,
    *,
    balance: str = "bytes",
    bits: int = 8,
) -> ShardPlan:
    """Assign each row a ``shard`` below ``n_shards`` and a consecutive, zero-based ``slot`` in it.

    ``dimensions`` are columns of any orderable scalar type, each binned into ``2**bits`` quantile
    cells. With ``balance="bytes"``, a shard's ``size`` (UTF-8 text bytes plus 16 per row) differs
    from the mean by at most the size of the largest document. With ``"rows"``, row counts differ by
    at most one. Skewed cells and heavily duplicated texts are split like any other range.

    Every input row is assigned, including duplicates and rows with a null id. Null text is treated
    as empty, and null dimension values sort first. Ties on the Hilbert index are broken by
    ``text_crc32``, which keeps identical texts adjacent, and then by id. Shards can be empty if
    there are too few documents, or next to a text larger than a shard. Other columns are used only
    as tie-breakers.
    """
    if n_shards < 1 or balance not in ("bytes", "rows"):
        raise ValueError("n_shards must be positive, and balance 'bytes' or 'rows'")
    # Allows identical rows to be split across shards. Their order does not affect the result.
    tie_breaker = F.monotonically_increasing_id().alias("serial")
    keys_df = materialize(
        docs.select(*_placement_columns(docs, dimensions), tie_breaker), "shard-keys"
    )
    curve_index = hilbert_index(_quantile_cells(keys_df, bits), bits)
    indexed_df = keys_df.withColumn("curve_index", curve_index)
    totals = compute_running_totals(indexed_df, [*_SORT_KEYS, "serial"], "size")
    if balance == "bytes":
        shard = _weighted_bucket(
            F.col("weight_before"), F.col("size"), totals.weight, n_shards
        )
    else:
        shard = _weighted_bucket(
            F.col("rows_before"), F.lit(0), totals.n_rows, n_shards
        )
    assigned_df = materialize(
        totals.rows.withColumn("shard", shard).drop("serial"), "shard-runs"
    )
    offsets = _bucket_offsets(assigned_df, F.col("shard"), n_shards)
    return ShardPlan(
        assigned_df.withColumn("slot", _slot_in_shard(offsets)),
        curve_index,
        offsets,
        totals.weight,
    )


def _placement_columns(docs: DataFrame, dimensions: Sequence[str]) -> list[Column]:
    """Return the columns that determine a row's shard and slot."""
    text_bytes = text_or_empty().cast("binary")
    metadata_cols = docs.drop("text", "shard", "slot").columns
    metadata = F.to_json(
        F.struct(*("`" + name.replace("`", "``") + "`" for name in metadata_cols))
    )
    return [
        F.col("doc_id").cast("bigint"),
        (F.length(text_bytes).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.xxhash64("text", metadata).alias("row_hash"),
        F.struct(*dimensions).alias("point"),
    ]


def _bucket_offsets(df: DataFrame, bucket: Column, n_buckets: int) -> list[int]:
    """Return the starting row offset of each bucket, followed by the total row count."""
    row_counts = dict(df.select(bucket.alias("run")).groupBy("run").count().collect())
    return [
        0,
        *accumulate(row_counts.get(bucket_id, 0) for bucket_id in range(n_buckets)),
    ]


def _slot_in_shard(shard_offsets: list[int]) -> Column:
    return (
        F.col("rows_before") - constant(shard_offsets, "array<bigint>")[F.col("shard")]
    )


def _weighted_bucket(
    weight_before: Column, weight: Column, total_weight: int, n_buckets: int
) -> Column:
    """Return the equal-weight bucket that contains a row's midpoint, using exact arithmetic."""
    doubled_midpoint = (2 * weight_before + weight).cast("decimal(20, 0)")
    return F.call_function(
        "div", doubled_midpoint * n_buckets, F.lit(2 * max(total_weight, 1))
    ).cast("int")


def _quantile_cells(keys_df: DataFrame, bits: int) -> list[Column]:
    """Return each dimension's quantile cell, collecting at most ``2**bits`` bounds for each."""
    fields = keys_df.schema["point"].dataType.fields
    values = [F.col("point")[field.name] for field in fields]

    def mask_other_axes(axis: int) -> Column:
        masked = (F.when(F.lit(i == axis), value) for i, value in enumerate(values))
        return F.struct(*(value.alias(f"axis_{i}") for i, value in enumerate(masked)))

    unpivoted = F.posexplode(F.array(*map(mask_other_axes, range(len(fields))))).alias(
        "axis", "value"
    )
    counts_df = keys_df.select(unpivoted).groupBy("axis", "value").count()
    totals = compute_running_totals(counts_df, ["axis", "value"], "count")
    n_rows = totals.weight // len(fields)
    offset_in_axis = F.col("weight_before") - F.col("axis").cast("bigint") * n_rows
    cell = _weighted_bucket(offset_in_axis, F.col("count"), n_rows, 1 << bits).alias(
        "cell"
    )
    cell_minimums = (
        totals.rows.groupBy("axis", cell).agg(F.min("value").alias("value")).collect()
    )

    cells = []
    for axis, (field, value) in enumerate(zip(fields, values)):
        bounds = {
            row.cell: row.value[axis] for row in cell_minimums if row.axis == axis
        }
        cell_ids = sorted(
            cell_id for cell_id, bound in bounds.items() if bound is not None
        )
        sorted_bounds = F.array(
            *(F.lit(bounds[cell_id]).cast(field.dataType) for cell_id in cell_ids)
        )
        position = search_sorted(sorted_bounds, len(cell_ids), value)
        cells.append(constant([0, *cell_ids], "array<int>")[position])
    return cells


def apply_shard_plan(docs: DataFrame, plan: ShardPlan) -> DataFrame:
    """Partition and sort the rows that ``plan`` was built from by ``shard`` and ``slot``.

    Both columns are added, replacing existing columns of the same name. The text is shuffled once:
    each task receives a range of the curve, computed from each row's own values. A large shard
    therefore spans many tasks, and only rows that are identical in every column, including the id,
    are guaranteed to share a task.
    """
    n_partitions = shuffle_partitions(docs)
    partition_id = _curve_partition_id(plan, n_partitions)
    partition_offsets = constant(
        _bucket_offsets(plan.places, partition_id, n_partitions), "array<bigint>"
    )
    index_in_partition = (
        F.row_number().over(Window.partitionBy("stretch").orderBy(*_SORT_KEYS)) - 1
    )
    shard_offsets = constant(plan.shard_starts, "array<bigint>")
    shard = (
        search_sorted(shard_offsets, len(plan.shard_starts), F.col("rows_before")) - 1
    )
    return (
        docs.drop("shard", "slot")
        .select(
            *_placement_columns(docs, _dimensions(plan)), F.struct("*").alias("row")
        )
        .withColumn("curve_index", plan.curve_index)
        .withColumn("stretch", partition_id)
        .repartitionById(n_partitions, "stretch")
        .withColumn(
            "rows_before", partition_offsets[F.col("stretch")] + index_in_partition
        )
        .withColumn("shard", shard)
        .select("row.*", "shard", _slot_in_shard(plan.shard_starts).alias("slot"))
    )


def _dimensions(plan: ShardPlan) -> list[str]:
    return plan.places.schema["point"].dataType.names


def _curve_partition_id(plan: ShardPlan, n_partitions: int) -> Column:
    """Return a row's range partition on the curve, collecting one bound per partition.

    Bytes and rows are weighted equally, so a partition gets at most about twice its share of either.
    """

    def partition_at(n_bytes: Column, n_rows: Column) -> Column:
        return F.floor(
            (n_bytes / plan.size + n_rows / plan.shard_starts[-1]) / 2 * n_partitions
        )

    n_bytes = F.col("weight_before")
    n_rows = F.col("rows_before")
    is_boundary = partition_at(n_bytes, n_rows) < partition_at(
        n_bytes + F.col("size"), n_rows + 1
    )
    boundary_rows = sorted(
        plan.places.filter(is_boundary).select(n_rows, F.struct(*_SORT_KEYS)).collect()
    )
    bounds = [key.asDict() for _, key in boundary_rows[:-1]]
    fields = ", ".join(f"{name}: bigint" for name in _SORT_KEYS)
    return search_sorted(
        constant(bounds, f"array<struct<{fields}>>"), len(bounds), F.struct(*_SORT_KEYS)
    )


def build_shard_manifest(plan: ShardPlan) -> DataFrame:
    """Return each shard's ``n_rows``, ``size`` and min/max structs (``least`` and ``most``)."""
    min_values, max_values = (
        F.struct(
            *(agg_func(F.col("point")[name]).alias(name) for name in _dimensions(plan))
        )
        for agg_func in (F.min, F.max)
    )
    return plan.places.groupBy("shard").agg(
        F.count("*").alias("n_rows"),
        F.sum("size").alias("size"),
        min_values.alias("least"),
        max_values.alias("most"),
    )


def write_shards(docs: DataFrame, plan: ShardPlan, path: str) -> None:
    """Write ``<path>/shards/shard=<n>``, then ``schema`` and ``manifest``. Fails if any exists."""
    sharded_df = apply_shard_plan(docs, plan)
    # A partitioned write sorts by shard anyway, and would not preserve slot order on its own.
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(f"{path}/shards")
    sharded_df.limit(0).write.parquet(f"{path}/schema")
    build_shard_manifest(plan).write.parquet(f"{path}/manifest")


def read_shards(
    spark: SparkSession,
    path: str,
    ranges: Mapping[str, tuple[object, object]] | None = None,
) -> DataFrame:
    """Read rows within the inclusive dimension ``ranges``, pruning shards by min/max statistics."""
    root = escape_glob(path)
    manifest_df = spark.read.parquet(f"{root}/manifest")
    df = spark.read.schema(spark.read.parquet(f"{root}/schema").schema).parquet(
        f"{root}/shards"
    )
    for name, (low, high) in (ranges or {}).items():
        manifest_df = manifest_df.filter(
            (F.col("least")[name] <= high) & (F.col("most")[name] >= low)
        )
        df = df.filter(F.col(name).between(low, high))
    return df.filter(
        F.col("shard").isin(
            [row.shard for row in manifest_df.select("shard").collect()]
        )
    )
