"""Breadth-first search of the hashtag co-occurrence graph from each topic's seed tags.

Two tags share an edge if they co-occur in at least two distinct posts. Each row tracks only the min
and max post id instead of the full set of ids: these differ exactly when there are multiple posts,
and they can be partially aggregated before a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodatlas.functions.text import hashtag_set
from moodatlas.functions.topics import contains_any
from moodatlas.operators.execution import with_column_once
from moodatlas.study import DEFAULT_STUDY, Study
from moodatlas.workspace import materialize

MAX_NARROW_TAGS = 8
_NEIGHBOUR_SPLITS = 32


def find_reachable_tags(
    posts: DataFrame,
    study: Study = DEFAULT_STUDY,
    max_narrow_tags: int = MAX_NARROW_TAGS,
) -> DataFrame:
    """Return every reachable ``tag`` per ``topic``, with its minimum ``hops`` from a seed tag.

    Runs a breadth-first search until the frontier is empty. Each level is materialized, so the
    query plan stays short and losing an executor recomputes at most one level.

    Posts are first deduplicated into distinct tag sets. Edges of narrow sets (up to
    ``max_narrow_tags`` tags) are precomputed, which yields a bounded number of rows per set. Wide
    sets are never self-joined. At each level, a wide set's most frequent frontier tag is paired
    with its unvisited tags, and only tags still unresolved are paired with the rest of its
    frontier. Tags that occur in the same sets have the same edges, so wide sets use one
    representative per equivalence class.
    """
    tag_sets = materialize(_distinct_tag_sets(posts), "tag-sets")
    sets_with_ids = tag_sets.filter(F.col("least_id").isNotNull())
    is_narrow = F.size("tags") <= max_narrow_tags
    wide_members = _explode_wide_sets(sets_with_ids, is_narrow)
    edges = _build_narrow_edges(sets_with_ids.filter(is_narrow))
    if wide_members is None:
        edges = edges.filter(_has_multiple_posts())
    edges = materialize(edges, "tag-links")

    levels = [materialize(_get_seed_tags(tag_sets, study), "tag-level")]
    while not levels[-1].isEmpty():
        hops = len(levels) - 1
        # The graph is undirected, so any visited neighbour is in one of the last two levels.
        visited = reduce(DataFrame.union, levels[-2:])
        out_edges = levels[-1].drop("hops").join(edges, "tag")
        if wide_members is not None:
            out_edges = _filter_supported_edges(
                out_edges.unionByName(
                    _expand_wide_frontier(wide_members, visited, hops, study)
                )
            )
            out_edges = _add_equivalent_tags(out_edges, wide_members)
        candidates = visited.union(
            out_edges.select("topic", "neighbour", F.lit(hops + 1))
        )
        min_hops = candidates.groupBy("topic", "tag").agg(F.min("hops").alias("hops"))
        levels.append(materialize(min_hops.filter(F.col("hops") > hops), "tag-level"))
    return reduce(DataFrame.union, levels)


def _has_multiple_posts() -> Column:
    return F.col("least_id") < F.col("greatest_id")


def _id_range_aggregates() -> list[Column]:
    return [
        F.min("least_id").alias("least_id"),
        F.max("greatest_id").alias("greatest_id"),
    ]


def _merge_id_ranges(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*_id_range_aggregates())


def _filter_supported_edges(edges: DataFrame) -> DataFrame:
    return _merge_id_ranges(edges, "topic", "tag", "neighbour").filter(
        _has_multiple_posts()
    )


def _distinct_tag_sets(posts: DataFrame) -> DataFrame:
    candidates = posts.filter(F.col("hashtags").contains("'")).withColumns(
        {"least_id": F.col("post_id"), "greatest_id": F.col("post_id")}
    )
    tagged = with_column_once(
        candidates, "tags", F.sort_array(hashtag_set(F.col("hashtags")))
    )
    return _merge_id_ranges(tagged, "tags").withColumn(
        "set_id", F.monotonically_increasing_id()
    )


def _get_seed_tags(tag_sets: DataFrame, study: Study) -> DataFrame:
    topics = [
        F.when(contains_any(F.col("tag"), study.topics[name]), code)
        for name, code in study.topic_codes.items()
    ]
    return (
        tag_sets.select(F.explode("tags").alias("tag"))
        .select(
            F.explode(F.array(*topics)).alias("topic"), "tag", F.lit(0).alias("hops")
        )
        .filter(F.col("topic").isNotNull())
        .distinct()
    )


def _build_narrow_edges(tag_sets: DataFrame) -> DataFrame:
    edges = tag_sets.withColumn("tag", F.explode("tags")).withColumn(
        "neighbour", F.explode(F.array_remove("tags", F.col("tag")))
    )
    return _merge_id_ranges(edges, "tag", "neighbour")


def _explode_wide_sets(tag_sets: DataFrame, is_narrow: Column) -> DataFrame | None:
    """Return one row per wide set and tag, with the tag's ``n_sets`` and ``class``.

    ``class`` is the tag's equivalence class, a 128-bit hash of all sets that contain it. Tags found
    in only one post have no edges and are dropped. Returns ``None`` if there are no wide sets.
    """
    if tag_sets.filter(~is_narrow).isEmpty():
        return None
    members = tag_sets.withColumn("tag", F.explode("tags"))
    tag_class = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(salt), "set_id")) for salt in range(2))
    )
    tag_stats = members.groupBy("tag").agg(
        *_id_range_aggregates(), F.count("*").alias("n_sets"), tag_class.alias("class")
    )
    shared_tags = tag_stats.filter(_has_multiple_posts()).select(
        "tag", "n_sets", "class"
    )
    shared_tags = materialize(shared_tags, "shared-tags")
    return materialize(
        members.filter(~is_narrow).drop("tags").join(shared_tags, "tag"), "wide-sets"
    )


def _expand_wide_frontier(
    members: DataFrame, visited: DataFrame, hops: int, study: Study
) -> DataFrame:
    """Return candidate edges in wide sets from tags at depth ``hops`` to tags not in ``visited``.

    One edge is enough to reach a tag. Posts with near-duplicate tag lists share the same most
    frequent tag, so that hub tag alone reaches the whole list, using one row per tag and set.
    """
    topics = F.explode(F.lit(list(study.topic_codes.values())))
    with_hops = members.withColumn("topic", topics).join(
        visited, ["topic", "tag"], "left"
    )
    set_keys = ["topic", "set_id"]
    id_cols = ["least_id", "greatest_id"]
    frontier = with_hops.filter(F.col("hops") == hops)
    unvisited = (
        with_hops.filter(F.isnull("hops")).groupBy(*set_keys, "class").agg(F.min("tag"))
    )
    unvisited = unvisited.drop("class").toDF(*set_keys, "neighbour")

    hub_tag = F.max_by("tag", F.struct("n_sets", "tag")).alias("tag")
    hubs = frontier.groupBy(*set_keys, *id_cols).agg(hub_tag)
    hub_edges = materialize(
        _filter_supported_edges(hubs.join(unvisited, set_keys)), "tag-steps"
    )

    # Salt the join by neighbour to spread a single set's remaining pairs across many tasks.
    unresolved = unvisited.join(
        hub_edges, ["topic", "neighbour"], "left_anti"
    ).withColumn("split", F.pmod(F.hash("neighbour"), F.lit(_NEIGHBOUR_SPLITS)))
    representatives = (
        frontier.groupBy(*set_keys, *id_cols, "class")
        .agg(F.min("tag").alias("tag"))
        .withColumn(
            "split", F.explode(F.sequence(F.lit(0), F.lit(_NEIGHBOUR_SPLITS - 1)))
        )
    )
    pairs = representatives.join(unresolved, [*set_keys, "split"])
    return hub_edges.unionByName(pairs.select(*hub_edges.columns))


def _add_equivalent_tags(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Return each ``topic`` and ``neighbour``, plus all tags in the same equivalence class."""
    reached = materialize(edges.select("topic", "neighbour").distinct(), "tag-steps")
    classes = members.select(F.col("tag").alias("neighbour"), "class").distinct()
    reached_classes = (
        reached.join(classes, "neighbour").select("topic", "class").distinct()
    )
    return reached.unionByName(reached_classes.join(classes, "class").drop("class"))
