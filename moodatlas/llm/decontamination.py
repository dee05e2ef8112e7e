"""Detect benchmark contamination in training text with spaced seeds, allowing word substitutions.

A seed hashes the words at the 1 bits of a fixed mask and ignores those at the 0 bits, so it can
span a substitution. Document seeds are joined against benchmark seeds. Only documents with a hit
are read again, and the context around each hit is verified word by word.

Benchmark positions with the same seed and context form an equivalence class. A hit is verified once
per class, and a membership table maps each class back to its items. An item that is shorter than
every mask has a single seed, the hash of all its words.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodatlas.llm.corpus import deduplicate_by_id, keep_ids
from moodatlas.llm.expressions import text_or_empty, word_hashes
from moodatlas.operators.execution import repartition_if_small, with_column_once
from moodatlas.operators.lookups import lookup_side
from moodatlas.workspace import materialize


@dataclass(frozen=True)
class SeedFamily:
    """Seed masks for overlaps of ``window`` aligned words with at most ``max_substitutions``.

    The masks must be lossless: for any set of substituted positions, some mask placement avoids
    all of them.
    """

    masks: tuple[str, ...] = ("11101111", "111110011", "11010010111")
    window: int = 13
    max_substitutions: int = 2

    def __post_init__(self) -> None:
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.max_substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(f"no mask avoids substitutions at {substituted}")

    @property
    def shortest(self) -> int:
        """The length of the shortest mask, in words."""
        return min(map(len, self.masks))

    @property
    def reach(self) -> int:
        """The maximum offset of a seed from the start of a window that contains it."""
        return self.window - self.shortest


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


DEFAULT_SEEDS = SeedFamily()


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SeedFamily = DEFAULT_SEEDS
) -> DataFrame:
    """Find document passages that match an item in ``benchmark`` (``item_id``, ``text``).

    Words are lower-cased runs of letters and digits, so case, punctuation and line breaks are
    ignored. The default seeds always detect 11 matching words out of 13. Shorter items must match
    in full and have no minimum length, so an item that is a common phrase matches every occurrence.

    Returns one row per alignment: ``doc_id``, ``item_id``, and the span as ``first_word`` (0-based)
    and ``n_words``. A passage that occurs in several items, or several times in one item, produces
    a row per occurrence. ``contaminated_ids`` is cheaper when item ids are not needed.

    Null and empty texts never match, and long texts are not truncated. Documents with a null id are
    dropped, and duplicate ids keep the greatest text. Duplicate item rows count once, identical
    items with different ids are all reported, and an item with a null id is reported as null. Other
    columns are ignored.
    """
    return _compute_overlaps(
        deduplicate_by_id(docs.select("doc_id", "text")), benchmark, seeds
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SeedFamily = DEFAULT_SEEDS
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids`` and ``longest_overlap`` per document.

    Overlaps are measured in words. Matching, null handling and deduplication follow
    ``find_overlaps``. An empty benchmark flags no documents, and empty ``docs`` returns no rows.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    overlaps = (
        _compute_overlaps(texts, benchmark, seeds)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("n_words").alias("longest"),
        )
    )
    return (
        texts.select("doc_id")
        .join(overlaps, "doc_id", "left")
        .select(
            "doc_id",
            F.col("longest").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("longest", F.lit(0)).alias("longest_overlap"),
        )
    )


def contaminated_ids(
    docs: DataFrame, benchmark: DataFrame, seeds: SeedFamily = DEFAULT_SEEDS
) -> DataFrame:
    """Return the distinct ``doc_id`` values of ``find_overlaps``, skipping the join to items."""
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    return (
        _match_seeds(texts, _build_seed_index(benchmark, seeds), seeds)
        .select("doc_id")
        .distinct()
    )


def _compute_overlaps(
    texts: DataFrame, benchmark: DataFrame, seeds: SeedFamily
) -> DataFrame:
    seed_index = _build_seed_index(benchmark, seeds)
    members = lookup_side(seed_index.select("class_id", "item_id", "item_position"))
    shift = F.col("position") - F.col("item_position")
    first, last = F.min("first"), F.max("last")
    # An inner match lies between two others in its alignment, so it cannot extend the span. Keeping
    # it would cross join every word of a repetitive text with every word of a repetitive item.
    return (
        _match_seeds(texts, seed_index, seeds)
        .filter(~F.col("is_inner"))
        .join(members, "class_id")
        .groupBy("doc_id", "item_id", shift.alias("shift"))
        .agg(first.alias("first_word"), (last - first + 1).alias("n_words"))
        .drop("shift")
    )


def _match_seeds(
    texts: DataFrame, seed_index: DataFrame, seeds: SeedFamily
) -> DataFrame:
    """Return a row per verified seed hit and class, with its word span ``first`` to ``last``."""
    classes = seed_index.select("class_id", "seed", "wanted", "n_needed").distinct()
    class_index = materialize(classes, "benchmark-seeds")
    benchmark_seeds = lookup_side(class_index.select("seed").distinct())
    short_lengths = (
        class_index.select("n_needed")
        .filter(F.col("n_needed") < seeds.shortest)
        .distinct()
    )
    masks = [
        *seeds.masks,
        *sorted("1" * length for (length,) in short_lengths.collect()),
    ]
    doc_seeds = _explode_seeds(repartition_if_small(texts), "doc_id", masks)
    hits = doc_seeds.drop("words").join(benchmark_seeds, "seed", "semi")
    hits = hits.groupBy("doc_id").agg(
        F.collect_list(F.struct("position", "seed")).alias("hits")
    )
    hits = materialize(hits, "seed-hits")
    hit_contexts = (
        keep_ids(texts, hits)
        .join(hits, "doc_id")
        .select("doc_id", word_hashes(text_or_empty()).alias("words"), "hits")
        .select("doc_id", "words", F.inline("hits"))
        .select("doc_id", "position", "seed", _seed_context(seeds).alias("found"))
    )
    aligned = hit_contexts.join(lookup_side(class_index), "seed")
    compared = with_column_once(aligned, "equal", _matching_offsets(seeds))
    verified = with_column_once(compared, "ends", _match_bounds(seeds)).filter(
        F.size("ends") > 0
    )
    context_start = F.col("position") - seeds.reach
    is_exact_match = F.size("equal") == seeds.reach + seeds.window
    return verified.select(
        "doc_id",
        "position",
        "class_id",
        (context_start + F.array_min("ends")).alias("first"),
        (context_start + F.array_max("ends")).alias("last"),
        (is_exact_match & F.lit(seeds.reach > 0)).alias("is_inner"),
    )


def _seed_hash(mask: str) -> Column:
    """Hash the ``words`` selected by the mask's 1 bits, starting at ``position``."""
    words = F.col("words")
    position = F.col("position")
    return F.xxhash64(
        F.lit(mask), *(words[position + offset] for offset in _mask_offsets(mask))
    )


def _explode_seeds(texts: DataFrame, key: str, masks: Sequence[str]) -> DataFrame:
    """Return a row of ``key``, ``words``, ``position`` and ``seed`` per valid mask placement."""
    words = F.col("words")
    position = F.col("position")
    last_position = F.size(words) - min(map(len, masks))
    positions = F.when(last_position >= 0, F.sequence(F.lit(0), last_position))
    hashes = (
        F.when(position + len(mask) <= F.size(words), _seed_hash(mask))
        for mask in masks
    )
    return (
        texts.select(key, word_hashes(text_or_empty()).alias("words"))
        .withColumn("position", F.explode(positions))
        .withColumn("seed", F.explode(F.array(*hashes)))
        .filter(F.col("seed").isNotNull())
    )


def _short_item_seeds(benchmark: DataFrame, seeds: SeedFamily) -> DataFrame:
    """Return a row in the ``_explode_seeds`` schema per non-empty item too short for any mask."""
    hashes = (
        F.when(F.size("words") == n, _seed_hash("1" * n))
        for n in range(1, seeds.shortest)
    )
    return (
        benchmark.select("item_id", word_hashes(text_or_empty()).alias("words"))
        .withColumn("position", F.lit(0))
        .withColumn("seed", F.explode(F.array(*hashes)))
        .filter(F.col("seed").isNotNull())
    )


def _seed_context(seeds: SeedFamily) -> Column:
    """Return the words of all windows around the seed at ``position``; null if out of bounds."""
    offsets = range(-seeds.reach, seeds.window)
    return F.array(*(F.get("words", F.col("position") + offset) for offset in offsets))


def _build_seed_index(benchmark: DataFrame, seeds: SeedFamily) -> DataFrame:
    """Index every benchmark seed with its context ``wanted`` and a ``class_id`` for the pair."""
    item_seeds = _explode_seeds(benchmark, "item_id", seeds.masks).unionByName(
        _short_item_seeds(benchmark, seeds)
    )
    seed_index = item_seeds.select(
        "item_id",
        F.col("position").alias("item_position"),
        "seed",
        _seed_context(seeds).alias("wanted"),
        F.least(F.size("words"), F.lit(seeds.window - seeds.max_substitutions)).alias(
            "n_needed"
        ),
    )
    # Hashing the array directly would skip its nulls, which mark the item's boundaries.
    class_id = F.xxhash64("seed", F.to_json("wanted"), "n_needed")
    return materialize(seed_index.withColumn("class_id", class_id), "benchmark-places")


def _matching_offsets(seeds: SeedFamily) -> Column:
    """Return the offsets at which the ``found`` and ``wanted`` contexts have the same word."""
    offsets = F.sequence(F.lit(0), F.lit(seeds.reach + seeds.window - 1))
    return F.filter(
        offsets, lambda offset: F.col("found")[offset] == F.col("wanted")[offset]
    )


def _match_bounds(seeds: SeedFamily) -> Column:
    """Return the first and last offset of each span of ``n_needed`` matches within one window."""
    offsets = F.col("equal")
    n_needed = F.col("n_needed")
    spans = F.transform(
        offsets, lambda first, i: F.array(first, F.get(offsets, i + n_needed - 1))
    )
    return F.flatten(F.filter(spans, lambda span: span[1] - span[0] < seeds.window))
