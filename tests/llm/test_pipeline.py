"""Tests for the pipeline stages on a synthetic corpus with injected test cases."""

from __future__ import annotations

from random import Random
from string import ascii_lowercase

import pytest

from corpus_pipeline import COLUMNS, PIPELINE_STAGES, run
from moodatlas.filesystem import find_folders
from moodatlas.llm.corpus import TABLES
from moodatlas.workspace import get_shared_folder
from tests.builders import make_df
from tests.llm.builders import documents, random_text, with_conflicting_columns

RANDOM = Random(0)
BENCHMARK_ITEM = random_text(RANDOM, 30)
ENGLISH = [random_text(RANDOM, 120) for _ in range(90)]
GERMAN = [random_text(RANDOM, 120, "sch ung ei ber ü keit zu") for _ in range(10)]
INJECTED_DOCS = {
    100: "12345 !!!",
    101: None,
    102: "",
    103: ENGLISH[0],
    104: ENGLISH[1] + " anon",
    105: f"{random_text(RANDOM, 60_000)} {BENCHMARK_ITEM}",
}
ROWS = [
    *((n, text, "en", "web", len(text)) for n, text in enumerate(ENGLISH)),
    *((n, text, "de", "web", len(text)) for n, text in enumerate(GERMAN, start=90)),
    *((n, text, None, None, None) for n, text in INJECTED_DOCS.items()),
]
DROPPED_IDS_BY_STAGE = {
    "language_id": {100, 101, 102},
    "near_dedup": {103, 104},
    "decontamination": {105},
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, 1, 0) for n in range(0, 100, 2)]
    for name, rows in {
        "documents": ROWS,
        "benchmark": [(0, BENCHMARK_ITEM)],
        "labels": labels,
    }.items():
        make_df(spark, rows, TABLES[name]).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(("name", "stage"), PIPELINE_STAGES)
def test_each_stage_retains_expected_documents_with_edge_case_rows(
    spark, data_dir, name, stage
):
    rows = [*ROWS, ROWS[5], (None, ENGLISH[6], "en", "web", 1)]
    docs = with_conflicting_columns(make_df(spark, rows, TABLES["documents"]))
    output_df = stage(spark, docs, data_dir)
    output_rows = [row[:5] for row in output_df.collect()]
    ids = [row[0] for row in output_rows]
    assert set(output_rows) <= set(rows)
    if name == "sharding":
        assert output_df.columns == [*COLUMNS, "shard", "slot"] and len(
            output_rows
        ) == len(rows)
        return
    assert output_df.columns == list(COLUMNS) and len(ids) == len(set(ids))
    if name == "mixing":
        assert (
            0 < sum(n < 90 for n in ids) < 45 and sum(90 <= n < 100 for n in ids) >= 7
        )
    else:
        assert set(ids) == set(range(106)) - DROPPED_IDS_BY_STAGE[name]


@pytest.mark.parametrize(("name", "stage"), PIPELINE_STAGES)
def test_each_stage_handles_empty_input(spark, data_dir, name, stage):
    assert stage(spark, documents(spark, []), data_dir).collect() == []


def test_language_id_without_labels_drops_only_texts_without_letters(spark, data_dir):
    unlabeled_df = make_df(spark, ROWS[100:], TABLES["documents"])
    filtered_df = dict(PIPELINE_STAGES)["language_id"](spark, unlabeled_df, data_dir)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [103, 104, 105]


@pytest.mark.parametrize(
    "labelled", [ROWS[:90], ROWS[:100]], ids=["one language", "two languages"]
)
def test_language_id_drops_texts_in_unknown_languages(spark, data_dir, labelled):
    # The gibberish, languages and key are synthetic test data.
    rng = Random(1)
    unknown_lang_syllables = [
        " ".join(ascii_lowercase),
        "на ко ві ст ли",
        "ta ri ne do ah it",
    ]
    random_key = "".join(rng.choices(ascii_lowercase, k=400))
    texts = [random_text(rng, 20), f"{random_text(rng, 20)} {random_key}"]
    texts += [random_text(rng, 60, syllables) for syllables in unknown_lang_syllables]
    rows = [
        *labelled,
        *((n, text, None, None, None) for n, text in enumerate(texts, start=200)),
    ]
    filtered_df = dict(PIPELINE_STAGES)["language_id"](
        spark, make_df(spark, rows, TABLES["documents"]), data_dir
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        *range(len(labelled)),
        200,
        201,
    ]


def test_pipeline_end_to_end(spark, data_dir):
    def list_materialized_tables() -> set[str]:
        app_paths = find_folders(
            spark, get_shared_folder(spark), f"*{spark.sparkContext.applicationId}/*"
        )
        return {path.split("/")[-1] for path in app_paths}

    tables_before = list_materialized_tables()
    output_rows = run(spark, data_dir).collect()
    assert {
        name.rpartition("-")[0] for name in list_materialized_tables() - tables_before
    } == dict(PIPELINE_STAGES).keys()
    assert {row.doc_id for row in output_rows} < set(range(100))
    assert 0.15 < sum(row.lang == "de" for row in output_rows) / len(output_rows) < 0.35
    assert len({(row.shard, row.slot) for row in output_rows}) == len(output_rows)
