"""Tests for line deduplication against brute force. All texts are synthetic."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest

from moodatlas.llm import queries, queries_sql
from moodatlas.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tests.comparison import assert_rows
from tests.llm.builders import (
    assert_no_python,
    index_by_doc_id,
    run_corpus_sql,
    documents,
    get_shuffle_partitionings,
    make_docs_df,
)


def dedup_lines_by_brute_force(
    texts: list[str], min_chars: int, min_docs: int, select_doc_id
) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for line in text.split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    duplicate_lines = [
        k
        for k, ids in doc_ids_by_line.items()
        if len(k) >= min_chars and len(ids) >= min_docs
    ]
    canonical_doc_by_line = {
        k: select_doc_id(doc_ids_by_line[k]) for k in duplicate_lines
    }
    results = []
    for doc_id, text in enumerate(texts):
        lines = text.split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return results


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("min_docs", "keep_in", "choose"),
    [(5, "largest", max), (70, "smallest", min), (119, "largest", max)],
)
def test_lines_spanning_range_partitions_match_brute_force(
    spark, min_docs, keep_in, choose
):
    rng = Random(0)
    lines = [
        "banner",
        " BANNER\t\r",
        "\x0bBanner\x0c",
        "banner\xa0",
        "ÉCOLE",
        "éCOLE",
        "École",
    ]
    lines += ["four", "😀😀😀😀", "", *(f"line {n}" for n in range(40))]
    weights = [30] * 3 + [3] * 7 + [1] * 40
    texts = [
        "\n".join(rng.choices(lines, weights, k=rng.randint(1, 9))) for _ in range(120)
    ]
    docs = documents(spark, texts)
    deduped_df = apply_bitmaps(
        docs, build_keep_bitmaps(docs, 5, min_docs, keep_in=keep_in)
    )
    assert_rows(deduped_df, dedup_lines_by_brute_force(texts, 5, min_docs, choose))


def test_keep_bitmaps_are_run_length_encoded(spark):
    texts = ["a\nb\nmenu\nmenu\nc\nmenu", "menu", "menu\nmenu", "x\n" * 1000]
    bitmaps = index_by_doc_id(
        build_keep_bitmaps(documents(spark, texts), min_chars=4, min_docs=2)
    )
    runs = [[tuple(run) for run in bitmaps[doc_id].keep_runs] for doc_id in range(4)]
    assert runs == [[(0, 2), (4, 1)], [], [(0, 2)], [(0, 1001)]]


def test_first_occurrence_window_reuses_range_partitioning(spark, stored_plans):
    build_keep_bitmaps(documents(spark, ["menu\nabout"] * 50), min_chars=4)
    (window_plan,) = (plan for plan in stored_plans if "Window" in plan)
    assert get_shuffle_partitionings(window_plan) == ["rangepartitioning"]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"menu\n{n}" for n in range(50_000))
    rows = [
        (0, None),
        (1, ""),
        (2, long_text),
        (3, "menu"),
        (3, "menu"),
        (None, "menu"),
        (4, "\n"),
    ]
    rows += [(5, "twice only here"), (5, "twice only here")]
    docs = make_docs_df(spark, rows)
    expected = [
        (0, 1, 0, None),
        (1, 1, 0, ""),
        (2, 100_000, 50_000, long_text.replace("menu\n", "")),
    ]
    expected += [(3, 1, 0, "menu"), (4, 2, 0, "\n"), (5, 1, 0, "twice only here")]
    assert_rows(
        apply_bitmaps(docs, build_keep_bitmaps(docs, min_chars=4, min_docs=2)), expected
    )


def test_empty_input_produces_no_bitmaps(spark):
    docs = documents(spark, [])
    assert apply_bitmaps(docs, build_keep_bitmaps(docs)).collect() == []


def test_sample_documents_match_reference_sql(spark, sample_dir, stored_plans):
    deduped_df = queries.deduplicated_lines(spark, sample_dir)
    assert_rows(deduped_df, run_corpus_sql(sample_dir, queries_sql.DEDUPLICATED_LINES))
    assert_no_python(deduped_df, stored_plans)
