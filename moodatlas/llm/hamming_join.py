"""Join signatures within a Hamming radius using multi-index hashing.

Two signatures that differ in at most ``radius`` symbols must have a chunk that differs in at most
``radius // n_chunks``. Each chunk is therefore indexed once for every way to ignore that many
symbols, which guarantees that any such pair shares a key (Norouzi, Punjani and Fleet, "Fast Search
in Hamming Space with Multi-Index Hashing", 2012).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodatlas.llm.expressions import constant
from moodatlas.llm.group_linking import VALUES_PER_BLOCK, link_within_groups
from moodatlas.workspace import materialize


@dataclass(frozen=True)
class MultiIndex:
    """Index layout: ``n_chunks`` chunks of ``chunk_length`` symbols, and the errors per chunk."""

    n_chunks: int
    chunk_length: int = 5
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if self.n_chunks < 1 or not 0 <= self.chunk_errors < self.chunk_length:
            raise ValueError(
                "there must be a chunk, and it must be longer than its errors"
            )

    @property
    def length(self) -> int:
        """The number of symbols in a signature."""
        return self.n_chunks * self.chunk_length

    @property
    def radius(self) -> int:
        """The maximum Hamming distance that guarantees a chunk within ``chunk_errors``."""
        return self.n_chunks * (self.chunk_errors + 1) - 1

    def key_positions(self) -> list[tuple[int, ...]]:
        """Return each key's symbol positions: one chunk with ``chunk_errors`` positions omitted."""
        key_length = self.chunk_length - self.chunk_errors
        starts = range(0, self.length, self.chunk_length)
        chunks = (range(start, start + self.chunk_length) for start in starts)
        return [
            positions
            for chunk in chunks
            for positions in combinations(chunk, key_length)
        ]

    def matches(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two signatures are within the radius."""
        return np.count_nonzero(left != right) <= self.radius

    def searcher(
        self, targets: Sequence[np.ndarray]
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps a signature to a mask of ``targets`` within the radius."""
        matrix = np.array(targets)
        return (
            lambda signature: (matrix != signature).sum(axis=1, dtype=np.uint16)
            <= self.radius
        )


class HammingJoinResult(NamedTuple):
    """Spanning ``(left, right)`` pairs, their components, and each ``node`` with a hot key."""

    links: DataFrame
    components: DataFrame
    crowded: DataFrame


def hamming_join(
    signatures: DataFrame,
    index: MultiIndex,
    values_per_block: int = VALUES_PER_BLOCK,
    *,
    crowded_above: int | None = None,
) -> HammingJoinResult:
    """Connect all pairs of rows within the radius in a materialized ``(node, signature)`` table.

    Rows that share a key are first compared with the smallest node for that key, then with each
    other if still unconnected. Frequent keys are not dropped, and all pairs are never enumerated.

    The second step can be quadratic in the rows per key. A caller with a stricter predicate than
    the radius can take over that step for hot keys (more than ``crowded_above`` rows), whose nodes
    are all returned in ``crowded``. Two rows within the radius are then either connected or both
    in ``crowded``.
    """
    key_positions = index.key_positions()
    positions = F.col("positions")
    signature = F.col("signature")
    symbols = (signature[positions[i]] for i in range(len(key_positions[0])))
    exploded_keys = F.posexplode(constant(key_positions, "array<array<int>>"))
    entries = signatures.select(
        "node", signature, exploded_keys.alias("table", "positions")
    ).select(F.xxhash64("table", *symbols).alias("group"), "node")
    buckets = entries.groupBy("group").agg(
        F.min("node").alias("pivot"), F.count("*").alias("n")
    )
    shared_keys = materialize(buckets.filter(F.col("n") > 1), "shared-keys")
    non_pivots = entries.join(shared_keys, "group").filter(
        F.col("node") != F.col("pivot")
    )
    non_pivots = materialize(non_pivots, "key-holders")
    is_hot_key = F.lit(False) if crowded_above is None else F.col("n") > crowded_above
    hot_key_nodes = non_pivots.filter(is_hot_key).select("node")
    hot_key_nodes = hot_key_nodes.union(
        shared_keys.filter(is_hot_key).select("pivot")
    ).distinct()
    link_result = link_within_groups(
        non_pivots.filter((F.col("n") > 2) & ~is_hot_key).select("group", "node"),
        non_pivots.select(
            F.col("pivot").alias("left"), F.col("node").alias("right")
        ).distinct(),
        signatures.select("node", signature.alias("payload")),
        index,
        values_per_block,
    )
    return HammingJoinResult(*link_result, materialize(hot_key_nodes, "crowded"))
