"""Near-duplicate detection by a multi-index Hamming join of b-bit MinHash signatures.

1. Compute one signature per text, and collapse documents with equal shingle sets into one node.
2. Use a Hamming join to connect all nodes whose signatures are within a radius, chosen so that a
   pair at the similarity threshold is missed with probability at most one in a million.
3. Reread only the candidate texts and verify their links against the full shingle sets.

Signatures are too coarse for dense clusters, such as pages from one template or many near copies.
When a key or candidate group is too large for one block, all its texts are reread and regrouped by
their rarest shingles (prefix filtering), which adds no false negatives.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from moodatlas.llm.batches import Batches, to_list_array, map_and_materialize
from moodatlas.llm.corpus import deduplicate_by_id, keep_ids
from moodatlas.llm.group_linking import (
    VALUES_PER_BLOCK,
    LinkResult,
    block_capacity,
    link_within_groups,
    oversized_groups,
)
from moodatlas.llm.hamming_join import HammingJoinResult, MultiIndex, hamming_join
from moodatlas.llm.prefix_filter import group_by_prefix
from moodatlas.llm.shingles import JaccardMatcher, MinHasher, shingle_set
from moodatlas.operators.execution import repartition_if_small
from moodatlas.operators.lookups import lookup_side
from moodatlas.workspace import materialize

MISS_PROBABILITY = 1e-6
_MAX_CHUNKS = 40
_CHUNK_LENGTHS = (5, 4, 3, 2)


def choose_index(
    threshold: float, miss_probability: float = MISS_PROBABILITY
) -> MultiIndex:
    """Return the index with the most selective keys that meets ``miss_probability``.

    For a pair at ``threshold``, each signature symbol differs with probability at most
    ``1 - threshold``, so the Hamming distance is binomial. For 0.8, this gives 24 chunks of 5
    symbols and a radius of 47.
    """
    for chunk_length in _CHUNK_LENGTHS:
        for n_chunks in range(1, _MAX_CHUNKS + 1):
            index = MultiIndex(n_chunks, chunk_length)
            tail_probability = sum(
                math.comb(index.length, distance)
                * (1 - threshold) ** distance
                * threshold ** (index.length - distance)
                for distance in range(index.radius + 1, index.length + 1)
            )
            if tail_probability <= miss_probability:
                return index
    raise ValueError(f"no default index serves the threshold {threshold}; pass one")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    index: MultiIndex | None = None,
    seed: int = 0,
    values_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Group the documents linked by a Jaccard similarity of ``threshold`` or more.

    Each document is represented by its set of ``shingle_words``-word shingles, split on ASCII
    whitespace with A-Z lowercased. A shorter text is a single shingle. Texts are never truncated.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in its connected component) and ``kept``, which is true for that smallest id.

    A null, empty or blank text has no shingles, matches nothing and is kept. The threshold is
    inclusive. Rows with a null id are dropped, and duplicate ids are reduced to the row with the
    greatest text. Other columns are ignored, and empty input gives empty output.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    index = index or choose_index(threshold)
    texts = deduplicate_by_id(docs.select(F.col("doc_id").cast("bigint"), "text"))
    sketches = _compute_sketches(texts, shingle_words, MinHasher(index.length, seed))
    nodes = (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), F.any_value("signature").alias("signature"))
    )
    nodes = materialize(nodes, "distinct-sets")

    capacity = block_capacity(index.length, values_per_block)
    candidates = hamming_join(nodes, index, values_per_block, crowded_above=capacity)
    matcher = JaccardMatcher(Fraction(threshold).limit_denominator())
    verified = _verify_candidates(
        candidates, texts, shingle_words, matcher, values_per_block
    )

    digest_components = nodes.join(verified.components, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component")
    )
    component = F.coalesce("component", "doc_id")
    return sketches.join(
        materialize(digest_components, "classes"), "digest", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )


def _verify_candidates(
    candidates: HammingJoinResult,
    texts: DataFrame,
    shingle_words: int,
    matcher: JaccardMatcher,
    values_per_block: int,
) -> LinkResult:
    """Link nodes by exact Jaccard similarity within candidate groups and among hot-key nodes."""
    non_roots = candidates.components.select(F.col("component").alias("group"), "node")
    members = non_roots.union(non_roots.select("group", "group").distinct())
    candidate_ids = members.select("node").union(candidates.crowded).toDF("doc_id")
    sets = _compute_shingle_sets(keep_ids(texts, candidate_ids), shingle_words)
    likely_pairs = candidates.links

    oversized = oversized_groups(members, sets, values_per_block)
    if not (oversized.isEmpty() and candidates.crowded.isEmpty()):
        skewed_nodes = (
            members.join(oversized, "group").select("node").union(candidates.crowded)
        )
        skewed_nodes = lookup_side(materialize(skewed_nodes, "crowd"))
        regrouped = group_by_prefix(
            sets.join(skewed_nodes, "node", "left_semi"), matcher.threshold
        )
        members = members.join(oversized, "group", "left_anti").union(regrouped)
        likely_pairs = likely_pairs.union(regrouped)
    return link_within_groups(members, likely_pairs, sets, matcher, values_per_block)


def _shingle_batch(batch: pa.RecordBatch, shingle_words: int) -> list[np.ndarray]:
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    return [shingle_set(text, shingle_words) for text in texts]


def _compute_sketches(
    texts: DataFrame, shingle_words: int, hasher: MinHasher
) -> DataFrame:
    def sketch_partition(batches: Batches) -> Batches:
        for batch in batches:
            sets = _shingle_batch(batch, shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "digest": pa.array(map(xxh3_128_digest, sets), pa.binary()),
                    "signature": to_list_array([*map(hasher.sign, sets)], np.int16),
                }
            )

    schema = (
        "doc_id bigint, n_shingles bigint, digest binary, signature array<smallint>"
    )
    return map_and_materialize(
        repartition_if_small(texts), sketch_partition, schema, "sketches"
    )


def _compute_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_partition(batches: Batches) -> Batches:
        for batch in batches:
            sets = to_list_array(_shingle_batch(batch, shingle_words), np.int64)
            yield pa.record_batch({"node": batch["doc_id"], "payload": sets})

    schema = "node bigint, payload array<bigint>"
    return map_and_materialize(
        repartition_if_small(texts), shingle_partition, schema, "shingle-sets"
    )
