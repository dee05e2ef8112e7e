"""Tests for the CLI, run in-process using the shared test SparkSession."""

from __future__ import annotations

import json
import os
from datetime import UTC, datetime
from pathlib import Path

import pytest

from moodatlas.cli import main
from moodatlas.plans.catalog import all_jobs
from moodatlas.sources.document_store import DocumentStore
from tests.builders import (
    DAY,
    LEXICON,
    NEXT_DAY,
    make_document,
    make_df,
    make_post,
    write_files,
    write_tables,
)
from tests.comparison import assert_rows

POSTS = [make_post("hope for rain", post_id=1), make_post("fear of rain", NEXT_DAY)]
RESULTS = [
    ("overall", "Chile", DAY, 2 / 3, 1),
    ("overall", "Chile", NEXT_DAY, 1 / 3, 1),
]


@pytest.fixture
def run(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        country_posts=POSTS,
        lexicon=LEXICON,
        model_annotations=[
            {"post_id": 1, "annotations": [{"metadata": [("positive", "0.25")]}]}
        ],
        store_documents=[],
    )
    return lambda *args: main([*map(str, args), "--input", data_dir])


def test_jobs_command_lists_names_and_descriptions(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_jobs())
    assert all(line.endswith(".") for line in lines)


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in all_jobs() if f"| `{name}` |" not in readme] == []


def test_daily_accepts_study_and_scorer_options(spark, run, tmp_path):
    study_path = tmp_path / "study.json"
    store_dir = tmp_path / "store"
    study_path.write_text(json.dumps({"topics": {"weather": ["rain"]}}))
    run(
        "daily",
        "--run-date",
        NEXT_DAY,
        "--store",
        store_dir,
        "--study",
        study_path,
        "--scorer=annotations",
    )
    expected = [(view, "Chile", DAY, 0.25, 1) for view in ("overall", "weather")]
    assert_rows(DocumentStore(spark, str(store_dir)).read(), expected)


def test_daily_late_flag_reprocesses_dates_with_late_arriving_posts(
    spark, run, tmp_path
):
    late_post = make_post("war and rain", arrived_at=datetime(2022, 3, 19))
    write_tables(tmp_path / "in", country_posts=[*POSTS, late_post])
    run("daily", "--run-date=2022-03-20", "--store", tmp_path / "store", "--late")
    published_df = DocumentStore(spark, str(tmp_path / "store")).read()
    assert_rows(published_df, [("overall", "Chile", DAY, 0.5, 2)])


def test_ingests_publishes_and_serves_end_to_end(spark, tmp_path):
    filename = f"russia_Chile_{DAY}_tweets.csv"
    store_dir = tmp_path / "store"
    sites_dir = write_files(
        tmp_path / "sites", {filename: "tweet,language,near\nhope for all,en,Chile\n"}
    )
    arrived_at = datetime(2022, 3, 12, 1, 2, 3)
    os.utime(f"{sites_dir}/{filename}", (0, arrived_at.replace(tzinfo=UTC).timestamp()))
    data_dir = write_tables(tmp_path / "tables", lexicon=LEXICON)

    for command in (
        [
            "run",
            "land_raw_files",
            f"--set=files={sites_dir}",
            f"--set=output={data_dir}",
        ],
        ["daily", f"--run-date={NEXT_DAY}", f"--store={store_dir}"],
        [
            "run",
            "dashboard_series",
            f"--set=store={store_dir}",
            f"--save={tmp_path}/series",
        ],
    ):
        main([*command, "--input", data_dir])

    assert (
        spark.read.parquet(f"{data_dir}/country_posts.parquet").first().arrived_at
        == arrived_at
    )
    series_df = spark.read.parquet(f"{tmp_path}/series")
    assert_rows(series_df, [("overall", "Chile", 1, DAY, "10 Mar", 2 / 3)])


def test_backfill(spark, run, tmp_path):
    run("backfill", "--output", tmp_path)
    assert_rows(
        spark.read.parquet(str(tmp_path / "results")).drop("batch_date"), RESULTS
    )


def test_stream(spark, run, tmp_path):
    make_df(spark, POSTS, "country_posts").write.parquet(str(tmp_path / "inbox"))
    run("stream", "sentiment", "--output", tmp_path)
    assert_rows(DocumentStore(spark, str(tmp_path / "store")).read(), RESULTS)


def test_run_parses_arguments_by_declared_type(spark, run, tmp_path):
    documents = [make_document(1, str(DAY)), make_document(2, "2030-01-01")]
    write_tables(tmp_path / "in", store_documents=documents)
    run("run", "shown_dates", "--set", f"cutoff={DAY}", "--save", tmp_path / "dates")
    assert_rows(spark.read.parquet(str(tmp_path / "dates")), [("overall", DAY)])
    run(
        "run",
        "query_results",
        "--set=view=overall",
        "--set=condition=",
        f"--save={tmp_path}/all",
    )
    assert spark.read.parquet(str(tmp_path / "all")).count() == 2


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["run", "shown_dates", "--set", "colour=red"], "no argument 'colour'"),
        (
            ["run", "shown_dates", "--set", "cutoff=soon"],
            "'soon' is no value for cutoff",
        ),
        (["run", "shown_dates", "--scorer", "lexicon"], "does not take a scorer"),
        (["run", "daily_sentiment", "--scorer", "dice"], "unknown scorer"),
        (["run", "pretrained_sentiment_scores"], "model"),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, arguments, message):
    with pytest.raises(SystemExit, match=message):
        run(*arguments)
