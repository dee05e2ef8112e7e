"""Prefix filtering: group sets by their rarest members so that every similar pair is covered.

With members in one global order, rarest first, the overlap of two sets is bounded by either set's
suffix from their first common member. A set is therefore indexed only under members that leave a
long enough suffix, and only where a set of compatible size is also indexed (Xiao, Wang, Lin and Yu,
"Efficient Similarity Joins for Near Duplicate Detection", 2008). Pages from one template and
heavily edited copies have too many unique members to pass these filters, so they share no group.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodatlas.workspace import materialize


def group_by_prefix(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Group ``(node, payload)`` sets to cover all pairs with Jaccard similarity >= ``threshold``.

    Returns ``(group, node)``. A group is identified by its pivot, the set that the others are most
    likely to match, which has no row of its own in the group. Any two similar sets either share a
    group or appear as a ``(group, node)`` row.
    """
    size = F.col("size")
    max_match_size = F.col("reach")
    prefixes = materialize(_prefixes(sets, threshold), "prefixes")
    # The smaller set of a pair has a size limit that admits the larger set, and so also itself.
    bounds = (
        prefixes.filter(size <= max_match_size)
        .groupBy("member")
        .agg(
            F.min_by("node", F.struct(size - max_match_size, "node")).alias("group"),
            F.min(size).alias("min_size"),
            F.max(max_match_size).alias("max_reach"),
        )
    )
    may_match = (max_match_size >= F.col("min_size")) & (size <= F.col("max_reach"))
    non_pivots = prefixes.join(materialize(bounds, "prefix-bounds"), "member").filter(
        may_match & (F.col("node") != F.col("group"))
    )
    return materialize(non_pivots.select("group", "node").distinct(), "prefix-groups")


def _prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix: the members that can be the first it shares with a similar set.

    ``reach`` is the maximum size of the other set when that member is the first they share.
    """
    size = F.col("size")
    suffix_length = F.col("n_left")
    members = sets.withColumn("size", F.size("payload").cast("bigint")).select(
        "node", size, F.explode("payload").alias("member")
    )
    shared_members = (
        members.groupBy("member").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("n"), "member")
    numerator, denominator = threshold.as_integer_ratio()
    max_total_size = F.call_function(
        "div", suffix_length * (numerator + denominator), F.lit(numerator)
    )
    return (
        members.join(materialize(shared_members, "shared-members"), "member")
        .withColumn("n_left", F.row_number().over(frequency_window).cast("bigint"))
        .filter(suffix_length * denominator >= size * numerator)
        .select("member", "node", size, (max_total_size - size).alias("reach"))
    )
