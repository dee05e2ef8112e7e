"""Tests for prefix filtering (grouping sets by their rarest elements) against brute force."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from moodatlas.llm.prefix_filter import group_by_prefix
from tests.builders import make_df


def get_similarity_groups(
    spark, sets: list[set[int]], threshold: Fraction
) -> dict[int, set[int]]:
    sets_df = make_df(
        spark, list(enumerate(map(sorted, sets))), "node bigint, payload array<bigint>"
    )
    groups = {}
    for pivot, node in group_by_prefix(sets_df, threshold).collect():
        groups.setdefault(pivot, {pivot}).add(node)
    return groups


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_every_similar_pair_shares_a_group(spark, threshold):
    rng = Random(0)
    base_sets = [rng.sample(range(300), rng.randint(4, 14)) for _ in range(100)]
    sets = [
        set(rng.sample(base_set, len(base_set) - rng.randint(0, 3)))
        for base_set in rng.choices(base_sets, k=400)
    ]
    jaccard_by_pair = {
        (i, j): Fraction(len(sets[i] & sets[j]), len(sets[i] | sets[j]))
        for i, j in combinations(range(len(sets)), 2)
    }
    groups = get_similarity_groups(spark, sets, threshold).values()
    candidate_pairs = {
        pair for group in groups for pair in combinations(sorted(group), 2)
    }
    assert threshold in jaccard_by_pair.values()
    assert {
        pair for pair, jaccard in jaccard_by_pair.items() if jaccard >= threshold
    } <= candidate_pairs
    assert len(candidate_pairs) < len(jaccard_by_pair) / 10


def test_sets_sharing_only_frequent_elements_are_not_grouped(spark):
    sets = [{*range(40), *range(100 * n, 100 * n + 6)} for n in range(1, 50)]
    assert get_similarity_groups(spark, sets, Fraction(4, 5)) == {}


def test_original_set_is_pivot_for_its_variants(spark):
    original = set(range(40))
    variants = [original - {n, n + 20} | {100 + n, 200 + n} for n in range(20)]
    assert get_similarity_groups(spark, [*variants, original], Fraction(4, 5)) == {
        20: set(range(21))
    }
