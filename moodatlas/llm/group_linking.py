"""Find connected components within candidate groups without enumerating all pairs.

A few candidate pairs per member are verified first, which links most duplicates. Any missing link
must involve a member outside its group's largest component. Those members are compared with the
whole group in tiles of bounded size, one block against another, and each tile emits only the links
that merge two components. The components are identical to those of an all-pairs comparison within
each group, regardless of group size. The number of tiles is quadratic in a group's block count, so
callers should split multi-block groups first where possible.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodatlas.llm.batches import Batches, as_arrays, map_and_materialize
from moodatlas.llm.components import connected_components
from moodatlas.workspace import materialize

VALUES_PER_BLOCK = 1 << 18
# Minimum weight per payload, which bounds a tile's comparison count as well as its size in bytes.
_MIN_WEIGHT = 512
_LINKS = "left bigint, right bigint"
_LINKS_PER_BATCH = 10_000


class Matcher(Protocol):
    """A symmetric match predicate on two payloads (numeric arrays)."""

    def matches(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two payloads match."""

    def searcher(
        self, targets: Sequence[np.ndarray]
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps a payload to a boolean mask of matching ``targets``."""


class LinkResult(NamedTuple):
    """Connected components and a set of matching ``(left, right)`` pairs that spans them."""

    links: DataFrame
    components: DataFrame


def link_within_groups(
    members: DataFrame,
    candidate_pairs: DataFrame,
    payloads: DataFrame,
    matcher: Matcher,
    values_per_block: int = VALUES_PER_BLOCK,
) -> LinkResult:
    """Connect matching nodes that either share a group or form a candidate pair.

    ``members`` has columns ``(group, node)`` and ``candidate_pairs`` has ``(left, right)``.
    ``payloads`` is a materialized table with one ``(node, payload)`` row for each of their nodes.
    """
    links = _verify_pairs(candidate_pairs, payloads, matcher)
    components = connected_components(links)
    tiles = _assign_tiles(members, components, payloads, values_per_block)
    new_links = _test_tiles(tiles.join(payloads, "node"), matcher)
    if new_links.isEmpty():
        return LinkResult(links, components)
    return LinkResult(
        links.union(new_links), connected_components(components.union(new_links))
    )


def block_capacity(payload_length: int, values_per_block: int) -> int:
    """Return how many members with the given payload length fit into a block."""
    return values_per_block // max(payload_length, _MIN_WEIGHT)


def oversized_groups(
    members: DataFrame, payloads: DataFrame, values_per_block: int
) -> DataFrame:
    """Return each ``group`` whose members do not fit into one block."""
    member_weights = members.join(payloads.select("node", _payload_weight()), "node")
    totals = member_weights.groupBy("group").agg(F.sum("weight").alias("total"))
    oversized = totals.filter(F.col("total") > values_per_block).select("group")
    return materialize(oversized, "oversized-groups")


def _payload_weight() -> Column:
    return F.greatest(F.size("payload"), F.lit(_MIN_WEIGHT)).alias("weight")


def _verify_pairs(pairs: DataFrame, payloads: DataFrame, matcher: Matcher) -> DataFrame:
    def filter_matches(batches: Batches) -> Batches:
        for batch in batches:
            is_match = map(
                matcher.matches, as_arrays(batch["one"]), as_arrays(batch["other"])
            )
            yield batch.select(["left", "right"]).filter(np.fromiter(is_match, bool))

    # Many pairs share a left node. Joining it last avoids shuffling copies of its payload, and
    # leaves a plain join whose skewed partitions adaptive query execution can split.
    pairs_with_payloads = pairs.join(payloads.toDF("right", "other"), "right").join(
        payloads.toDF("left", "one"), "left"
    )
    return map_and_materialize(pairs_with_payloads, filter_matches, _LINKS, "links")


def _assign_tiles(
    members: DataFrame,
    components: DataFrame,
    payloads: DataFrame,
    values_per_block: int,
) -> DataFrame:
    """Assign comparison tiles to the members of groups that still have multiple components.

    Outliers (members outside the group's largest component) fill the first blocks. A tile compares
    the outliers in block ``low`` against all of block ``high``. A small group is a single tile.
    """
    nodes = payloads.join(components, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"), _payload_weight()
    )
    labelled_members = materialize(members.join(nodes, "node"), "members")
    total = F.col("total")
    main_weight = F.col("main.weight")
    n_main_blocks = F.when(
        total > values_per_block, F.ceil(main_weight / values_per_block)
    )
    disconnected_groups = (
        labelled_members.groupBy("group", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            F.max(F.struct("weight", "component")).alias("main"),
            F.sum("weight").alias("total"),
        )
        .filter(total > main_weight)
        .select(
            "group",
            F.col("main.component").alias("main"),
            F.ceil((total - main_weight) / values_per_block).alias("n_stray"),
            n_main_blocks.otherwise(0).alias("n_main"),
        )
    )
    n_outlier = F.col("n_stray")
    n_main = F.col("n_main")
    node_hash = F.xxhash64("node")
    is_outlier = F.col("component") != F.col("main")
    block = F.when(is_outlier | (n_main == 0), F.pmod(node_hash, n_outlier)).otherwise(
        n_outlier + F.pmod(node_hash, n_main)
    )
    n_paired_blocks = F.when(is_outlier, n_outlier + n_main).otherwise(n_outlier)
    paired_block = F.col("partner")
    return (
        labelled_members.join(
            materialize(disconnected_groups, "divided-groups"), "group"
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .select(
            "group",
            F.least(block, paired_block).alias("low"),
            F.greatest(block, paired_block).alias("high"),
            "node",
            "component",
            (is_outlier & (block <= paired_block)).alias("is_probe"),
            (block >= paired_block).alias("is_target"),
        )
    )


def _test_tiles(tiles: DataFrame, matcher: Matcher) -> DataFrame:
    tile_key = ("group", "low", "high")
    scalar_cols = (*tile_key, "node", "component", "is_probe", "is_target")

    def iter_rows(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            columns = (
                batch[name].to_numpy(zero_copy_only=False).tolist()
                for name in scalar_cols
            )
            yield from zip(*columns, as_arrays(batch["payload"]))

    def find_links(batches: Batches) -> Batches:
        links = (
            link
            for _, tile in groupby(
                iter_rows(batches), key=lambda row: row[: len(tile_key)]
            )
            for link in _spanning_links(matcher, *list(zip(*tile))[len(tile_key) :])
        )
        while link_batch := list(islice(links, _LINKS_PER_BATCH)):
            left, right = zip(*link_batch)
            yield pa.record_batch({"left": left, "right": right})

    sorted_tiles = tiles.repartition(*tile_key).sortWithinPartitions(*tile_key, "node")
    return map_and_materialize(sorted_tiles, find_links, _LINKS, "links")


def _spanning_links(
    matcher: Matcher,
    nodes: Sequence[int],
    components: Sequence[int],
    is_probe: Sequence[bool],
    is_target: Sequence[bool],
    payloads: Sequence[np.ndarray],
) -> Iterator[tuple[int, int]]:
    """Yield the matches in a tile that merge two components: at most n - 1 for n members."""
    component_ids = np.array(components)
    probes = np.flatnonzero(is_probe)
    targets = np.flatnonzero(is_target)
    if not (len(probes) and len(targets)):
        return
    search = matcher.searcher([payloads[target] for target in targets])
    for probe in probes:
        in_other_component = component_ids[targets] != component_ids[probe]
        if not in_other_component.any():
            continue
        matches = targets[in_other_component & search(payloads[probe])]
        if len(matches):
            matched_components, first_indices = np.unique(
                component_ids[matches], return_index=True
            )
            component_ids[np.isin(component_ids, matched_components)] = component_ids[
                probe
            ]
            yield from (
                (nodes[probe], nodes[target]) for target in matches[first_indices]
            )
