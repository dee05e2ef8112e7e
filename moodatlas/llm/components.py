"""Connected components of a graph stored as an edge list.

Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond",
2014) alternate with local edge contraction within each task. Both steps use an aggregate and a
join, so even a skewed node with a third of all edges never has them collected in one place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodatlas.llm.batches import Batches, map_and_materialize
from moodatlas.workspace import materialize

LINKS_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node ID reachable from it.

    ``edges`` is a materialized table with two bigint columns. Root nodes are omitted from the
    result.
    """
    forest = _contract(edges.toDF("node", "component"), edges_per_task)
    while not _is_flat(forest):
        forest = _contract(_small_star(_large_star(forest)), edges_per_task)
    return forest


def _is_flat(forest: DataFrame) -> bool:
    """Check that every non-root node has exactly one parent and every parent is a root."""
    nodes = forest.select(
        F.posexplode(F.array("node", "component")).alias("is_parent", "node")
    )
    stats = nodes.groupBy("node").agg(
        F.count("*").alias("n"), F.min("is_parent").alias("is_root")
    )
    return stats.filter((F.col("is_root") == 0) & (F.col("n") > 1)).isEmpty()


def _min_parents(forest: DataFrame) -> DataFrame:
    return materialize(
        forest.groupBy("node").agg(F.min("component").alias("least")), "parents"
    )


def _large_star(forest: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    grandparents = _min_parents(forest).withColumnRenamed("node", "component")
    joined = forest.join(grandparents, "component", "left")
    parent = F.coalesce("least", "component").alias("component")
    return materialize(joined.select("node", parent), "links")


def _small_star(forest: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest among them."""
    min_parents = _min_parents(forest)
    other_parents = forest.join(min_parents, "node").filter(
        F.col("component") != F.col("least")
    )
    new_edges = min_parents.union(other_parents.select("component", "least")).distinct()
    return materialize(new_edges.toDF("node", "component"), "links")


def _contract(edges: DataFrame, edges_per_task: int) -> DataFrame:
    def contract_partition(batches: Batches) -> Batches:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(batch)
            n_buffered += batch.num_rows
            if n_buffered >= edges_per_task:
                yield _local_components(buffer)
                buffer, n_buffered = [], 0
        if buffer:
            yield _local_components(buffer)

    n_tasks = edges.count() // edges_per_task + 1
    schema = "node bigint, component bigint"
    return map_and_materialize(
        edges.coalesce(n_tasks), contract_partition, schema, "forest"
    )


def _local_components(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Return one edge from each non-root node to the smallest node reachable within ``batches``."""
    ids = np.concatenate(
        [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
    )
    nodes, node_indices = np.unique(ids, return_inverse=True)
    left, right = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        left, right = root[left], root[right]
    is_child = nodes[root] != nodes
    return pa.record_batch(
        {"node": nodes[is_child], "component": nodes[root][is_child]}
    )
