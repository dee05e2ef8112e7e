"""Tests for the Hamming join and near-duplicate grouping against brute force. All texts are synthetic."""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import combinations
from random import Random

import pytest

from moodatlas.llm import group_linking, queries, queries_sql
from moodatlas.llm.hamming_join import MultiIndex, hamming_join
from moodatlas.llm.near_duplicates import find_near_duplicates, choose_index
from moodatlas.llm.shingles import MinHasher, shingle_set
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.builders import run_corpus_sql, documents, make_docs_df, words


def components(items: list, is_linked: Callable) -> list[int]:
    labels = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        low, high = sorted((labels[i], labels[j]))
        if low != high and is_linked(items[i], items[j]):
            labels = [low if label == high else label for label in labels]
    return labels


def near_dedup_by_brute_force(texts: list[str], n: int) -> list[tuple]:
    tokenized = [re.findall(r"[^ \t-\r]+", text) for text in texts]
    shingle_sets = [
        {tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, 1))} for w in tokenized
    ]
    labels = components(shingle_sets, lambda a, b: 100 * len(a & b) >= 80 * len(a | b))
    return [
        (i, len(shingle_sets[i]), label, i == label) for i, label in enumerate(labels)
    ]


def apply_random_edits(
    rng: Random, original: list, n_edits: int, replacements: list
) -> list:
    edits = dict(zip(rng.sample(range(len(original)), n_edits), replacements))
    return [edits.get(pos, item) for pos, item in enumerate(original)]


@pytest.mark.parametrize(
    "index", [MultiIndex(3, 3, 1), MultiIndex(2, 5, 2), MultiIndex(4, 2, 0)]
)
def test_signatures_within_radius_always_share_a_join_key(index):
    def has_matching_key(mismatches: tuple[int, ...]) -> bool:
        return any(set(mismatches).isdisjoint(key) for key in index.key_positions())

    assert all(map(has_matching_key, combinations(range(index.length), index.radius)))
    assert not all(
        map(has_matching_key, combinations(range(index.length), index.radius + 1))
    )


def test_hamming_join_components_match_brute_force(spark):
    rng, index = Random(0), MultiIndex(3, 6, 1)
    signatures = [rng.choices(range(3), [6, 2, 2], k=index.length) for _ in range(300)]
    labels = components(
        signatures, lambda a, b: sum(map(int.__ne__, a, b)) <= index.radius
    )
    assert 20 < len(set(labels)) < 280
    signatures_df = make_df(
        spark, list(enumerate(signatures)), "node bigint, signature array<smallint>"
    )
    components_df = hamming_join(signatures_df, index, values_per_block=4096).components
    assert_rows(
        components_df,
        [(node, label) for node, label in enumerate(labels) if node != label],
    )


def test_pairs_within_radius_are_connected_or_both_in_oversized_buckets(spark):
    rng, index = Random(0), MultiIndex(3, 6, 1)
    signatures = [rng.choices(range(3), [6, 2, 2], k=index.length) for _ in range(300)]
    signatures_df = make_df(
        spark, list(enumerate(signatures)), "node bigint, signature array<smallint>"
    )
    join_result = hamming_join(signatures_df, index, crowded_above=8)
    labels = dict(join_result.components.collect())
    oversized_bucket_nodes = {n for (n,) in join_result.crowded.collect()}
    unlinked_pairs = [
        {i, j}
        for i, j in combinations(range(len(signatures)), 2)
        if sum(map(int.__ne__, signatures[i], signatures[j])) <= index.radius
        and labels.get(i, i) != labels.get(j, j)
    ]
    assert unlinked_pairs and len(oversized_bucket_nodes) < len(signatures)
    assert all(pair <= oversized_bucket_nodes for pair in unlinked_pairs)


def test_pairs_at_similarity_threshold_fall_within_hamming_radius():
    index, distances = choose_index(0.8), []
    hasher = MinHasher(index.length, seed=0)
    for pair_id in range(2000):
        tokens = [f"{pair_id}-{n}" for n in range(50)]
        texts = " ".join(tokens[5:]), " ".join(tokens[:-5])
        left, right = (shingle_set(text.encode(), 1) for text in texts)
        distances.append((hasher.sign(left) != hasher.sign(right)).sum())
    assert sum(distances) / 2000 == pytest.approx(0.2 * index.length, rel=0.02)
    assert max(distances) <= index.radius


@pytest.mark.parametrize(
    ("shingle_words", "values_per_block"), [(2, 1 << 18), (5, 8192)]
)
def test_groups_near_threshold_match_brute_force(
    spark, shingle_words, values_per_block
):
    rng = Random(shingle_words)
    base = mutated = words(rng, 30 * shingle_words)
    variants = [
        apply_random_edits(rng, base, rng.randint(1, 5), words(rng, 5))
        for _ in range(150)
    ]
    for _ in range(40):
        mutated = apply_random_edits(rng, mutated, 3, words(rng, 3))
        variants += [mutated, words(rng, 20) + base[:30]]
    texts = [" ".join(variant) for variant in rng.choices(variants, k=300)]
    expected = near_dedup_by_brute_force(texts, shingle_words)
    assert 30 < sum(row[3] for row in expected) < 150
    docs = documents(spark, texts)
    groups_df = find_near_duplicates(
        docs, shingle_words, values_per_block=values_per_block
    )
    assert_rows(groups_df, expected)


def crowd(n: int) -> list[str]:
    """Return ``n`` templated pages, near-duplicates of some, then ``n`` variants and their original."""
    rng = Random(0)
    template = words(rng, 70)
    original = words(rng, 100)
    pages = [template + words(rng, 30) for _ in range(n)]
    pages += [page + words(rng, 2) for page in pages[::10]]
    variants = [
        apply_random_edits(rng, original, rng.randint(3, 9), words(rng, 9))
        for _ in range(n)
    ]
    return [" ".join(text) for text in (*pages, *variants, original)]


def test_oversized_buckets_match_brute_force_with_linear_tile_growth(
    spark, monkeypatch
):
    original_test_tiles = group_linking._test_tiles
    tile_row_counts = []

    def count_and_test_tiles(tiles, matcher):
        tile_row_counts[-1] += tiles.count()
        return original_test_tiles(tiles, matcher)

    monkeypatch.setattr(group_linking, "_test_tiles", count_and_test_tiles)
    for texts in (crowd(100), crowd(400)):
        tile_row_counts.append(0)
        groups_df = find_near_duplicates(
            documents(spark, texts), 2, values_per_block=8192
        )
        assert_rows(groups_df, near_dedup_by_brute_force(texts, 2))
    assert tile_row_counts[1] <= 5 * tile_row_counts[0]


def test_handles_edge_case_rows(spark):
    long_doc_words = words(Random(0), 200_000, vocabulary=10**9)
    letters = "a b c d e f"
    rows = [
        (0, None),
        (1, ""),
        (2, " \n"),
        (3, "One"),
        (4, "\vone\f"),
        (5, "É x"),
        (6, "é x"),
    ]
    rows += [
        (7, letters),
        (-8, letters[:-2]),
        (9, "p\xa0q"),
        (9, None),
        (None, "One"),
        (3, "One"),
    ]
    rows += [
        (10, " ".join(long_doc_words)),
        (11, " ".join(long_doc_words[:170_000])),
        (12, " ".join(long_doc_words[:100_000])),
    ]
    expected = [
        (0, 0, 0),
        (1, 0, 1),
        (2, 0, 2),
        (3, 1, 3),
        (4, 1, 3),
        (5, 1, 5),
        (6, 1, 6),
    ]
    expected += [(7, 5, -8), (-8, 4, -8), (9, 1, 9)]
    expected += [(10, 199_999, 10), (11, 169_999, 10), (12, 99_999, 12)]
    groups_df = find_near_duplicates(make_docs_df(spark, rows), shingle_words=2)
    assert_rows(groups_df, [(*row, row[0] == row[2]) for row in expected])


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_sample_documents_match_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, queries_sql.NEAR_DUPLICATE_GROUPS)
    assert_rows(queries.near_duplicate_groups(spark, sample_dir), expected)
