"""Tests for benchmark overlap detection against brute force. All test data is synthetic."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from random import Random

import pytest

from moodatlas.llm import queries
from moodatlas.llm.corpus import TABLES
from moodatlas.llm.decontamination import (
    SeedFamily,
    contaminated_ids,
    find_overlaps,
    flag_contamination,
)
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.builders import (
    assert_no_python,
    run_corpus_sql,
    documents,
    make_docs_df,
    words,
)

BENCHMARK_ITEM = [f"q{n}" for n in range(30)]


def benchmark(spark, *items: list[str]):
    return make_df(spark, list(enumerate(map(" ".join, items))), TABLES["benchmark"])


def get_contamination_flags(
    spark, texts: list[list[str]], *items: list[str]
) -> list[bool]:
    flags_df = flag_contamination(
        documents(spark, map(" ".join, texts)), benchmark(spark, *items)
    )
    return [row.contaminated for row in sorted(flags_df.collect())]


def overlaps_by_brute_force(text: list[str], item: list[str]) -> bool:
    for shift in range(-len(item), len(text)):
        matches = [
            0 <= pos + shift < len(text) and text[pos + shift] == w
            for pos, w in enumerate(item)
        ]
        if any(sum(matches[start : start + 13]) >= 11 for start in range(len(item))):
            return True
    return False


def passages_by_brute_force(
    text: list[str], item: list[str]
) -> Iterator[tuple[int, int]]:
    for shift in range(-len(item), len(text)):
        matches = [
            pos
            for pos, w in enumerate(item, shift)
            if 0 <= pos < len(text) and text[pos] == w
        ]
        spans = [
            (first, last)
            for first, last in zip(matches, matches[10:])
            if last - first < 13
        ]
        if spans:
            yield spans[0][0], spans[-1][1] - spans[0][0] + 1


def test_window_tolerates_two_substitutions_but_not_three(spark):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        ["x" if pos in positions else BENCHMARK_ITEM[pos] for pos in range(13)]
        for positions in substitutions
    ]
    assert get_contamination_flags(spark, texts, BENCHMARK_ITEM[:13]) == [
        len(positions) == 2 for positions in substitutions
    ]


def test_noisy_passages_match_brute_force(spark):
    rng = Random(0)
    items = [words(rng, 40, vocabulary=12) for _ in range(4)]
    texts = []
    for _ in range(150):
        passage = rng.choice(items)[rng.randint(2, 12) : rng.randint(20, 38)]
        noisy = ["x" if rng.random() < 0.25 else word for word in passage]
        texts.append(
            words(rng, 9, vocabulary=12) + noisy + words(rng, 9, vocabulary=12)
        )
    expected = [
        any(overlaps_by_brute_force(text, item) for item in items) for text in texts
    ]
    assert 30 < sum(expected) < 120
    assert get_contamination_flags(spark, texts, *items) == expected


def test_finds_overlaps_ignoring_case_and_punctuation(spark, stored_plans):
    text = f"One, two. {', '.join(BENCHMARK_ITEM).upper()}!\nthree {' '.join(BENCHMARK_ITEM[5:20])}"
    overlaps_df = find_overlaps(
        documents(spark, [text]), benchmark(spark, BENCHMARK_ITEM)
    )
    assert_rows(overlaps_df, [(0, 0, 2, 30), (0, 0, 33, 15)])
    assert_no_python(overlaps_df, stored_plans)


def test_shared_prompt_is_reported_for_every_item(spark):
    items = [
        [*BENCHMARK_ITEM[:15], *words(Random(n), 20, stem=f"i{n}w")] for n in range(200)
    ]
    texts = [[*BENCHMARK_ITEM[:15], "something", "else"], items[77]]
    overlaps_df = find_overlaps(
        documents(spark, map(" ".join, texts)), benchmark(spark, *items)
    )
    expected = [
        (d, n, 0, 35 if (d, n) == (1, 77) else 15) for d in (0, 1) for n in range(200)
    ]
    assert_rows(overlaps_df, expected)


def test_nested_items_are_reported_without_truncating_longest_overlap(spark):
    docs = documents(spark, map(" ".join, [BENCHMARK_ITEM, BENCHMARK_ITEM[5:25]]))
    flags_df = flag_contamination(
        docs,
        benchmark(
            spark,
            BENCHMARK_ITEM[:28],
            BENCHMARK_ITEM[5:25],
            BENCHMARK_ITEM[2:],
            BENCHMARK_ITEM,
        ),
    )
    assert_rows(flags_df, [(0, True, [0, 1, 2, 3], 30), (1, True, [0, 1, 2, 3], 20)])


def test_alignments_of_overlapping_and_repetitive_items_match_brute_force(spark):
    rng = Random(1)
    sources = [words(rng, 60), ["la"] * 60, ["la", "di", "da"] * 20]

    def sample_excerpt() -> list[str]:
        passage = rng.choice(sources)[rng.randint(0, 25) : rng.randint(36, 60)]
        noise_rate = rng.choice([0, 0.05, 0.3])
        return [
            f"x{rng.randrange(9)}" if rng.random() < noise_rate else w for w in passage
        ]

    texts = [sample_excerpt() for _ in range(40)]
    items = [sample_excerpt() for _ in range(15)]
    expected = [
        (doc_id, item_id, *passage)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for passage in passages_by_brute_force(text, item)
    ]
    tables = documents(spark, map(" ".join, texts)), benchmark(spark, *items)
    assert_rows(find_overlaps(*tables), expected)
    assert_rows(contaminated_ids(*tables), list({row[:1] for row in expected}))


def test_short_items_require_full_match(spark):
    texts = [
        ["a", *BENCHMARK_ITEM[:9], "b"],
        [*BENCHMARK_ITEM[:8], "b"],
        BENCHMARK_ITEM[20:27],
    ]
    assert get_contamination_flags(
        spark, texts, BENCHMARK_ITEM[:9], BENCHMARK_ITEM[20:27]
    ) == [True, False, True]


def test_finds_items_shorter_than_every_mask(spark, stored_plans):
    items = [BENCHMARK_ITEM[:length] for length in range(1, 9)]
    texts = [
        ["a", *BENCHMARK_ITEM[:7]],
        ["Q0!"],
        [*BENCHMARK_ITEM[:3], "x", *BENCHMARK_ITEM[4:8]],
        BENCHMARK_ITEM[1:8],
    ]
    tables = documents(spark, map(" ".join, texts)), benchmark(
        spark, *items, ["?!"], BENCHMARK_ITEM
    )
    overlaps_df = find_overlaps(*tables)
    expected = [(0, n, 1, n + 1) for n in range(7)] + [
        (2, n, 0, n + 1) for n in range(3)
    ]
    assert_rows(overlaps_df, [*expected, (1, 0, 0, 1)])
    assert_rows(contaminated_ids(*tables), [(0,), (1,), (2,)])
    assert_no_python(overlaps_df, stored_plans)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask avoids"):
        SeedFamily(masks=("11101111",))


def test_handles_edge_case_rows(spark):
    item = " ".join(BENCHMARK_ITEM)
    reversed_item = " ".join(reversed(BENCHMARK_ITEM))
    items = [
        (4, item),
        (3, item),
        (None, reversed_item),
        (5, None),
        (6, ""),
        (7, "la " * 2000),
    ]
    rows = [
        (0, None),
        (1, ""),
        (2, "filler " * 200_000 + item),
        (3, reversed_item),
        (3, reversed_item),
    ]
    rows += [(None, item), (4, "la " * 3000)]
    flags_df = flag_contamination(
        make_docs_df(spark, rows), make_df(spark, items, TABLES["benchmark"])
    )
    expected = [
        (0, False, []),
        (1, False, []),
        (2, True, [3, 4]),
        (3, True, []),
        (4, True, [7]),
    ]
    assert_rows(flags_df.drop("longest_overlap"), expected)


def test_empty_tables(spark):
    assert get_contamination_flags(spark, [], BENCHMARK_ITEM) == []
    assert get_contamination_flags(spark, [BENCHMARK_ITEM]) == [False]


def test_flags_sample_documents_containing_a_benchmark_item(spark, sample_dir):
    exact_match_sql = "SELECT DISTINCT doc_id FROM documents d, benchmark b WHERE contains(d.text, b.text)"
    expected = {doc_id for (doc_id,) in run_corpus_sql(sample_dir, exact_match_sql)}
    flagged_rows = (
        queries.benchmark_contamination(spark, sample_dir)
        .filter("contaminated")
        .collect()
    )
    assert expected and expected <= {row.doc_id for row in flagged_rows}
    assert len(flagged_rows) <= 1.25 * len(expected)
