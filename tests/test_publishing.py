"""Tests for the main job on hand-computed examples, including scheduled and resumable runs."""

from __future__ import annotations

import uuid
from datetime import date, timedelta

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from moodatlas import Study
from moodatlas.plans import publishing
from moodatlas.scoring.lexicon import LexiconScorer
from moodatlas.session import temporary_settings
from moodatlas.sources.databases import embedded_database_url
from moodatlas.study import TOPIC_KEYWORDS_AS_WRITTEN
from tests.builders import (
    DAY,
    LEXICON,
    NEXT_DAY,
    list_data_files,
    make_document,
    make_df,
    make_post,
    write_tables,
)
from tests.comparison import assert_rows

POSTS = [
    make_post("Peace for Ukraine now", country="Argentina"),
    make_post("Putin war attack", country="Argentina"),
    make_post("Russia and Ukraine talk", country="Argentina"),
    make_post("hope and support Kyiv", NEXT_DAY),
    make_post("paz para todos", country="Argentina", lang="es"),
    make_post("peace for all", near="False"),
    make_post("too short", NEXT_DAY),
    make_post("a faulty day", date(2022, 3, 3)),
]
RESULTS = [
    ("overall", "Argentina", DAY, 17 / 36, 3),
    ("overall", "Chile", NEXT_DAY, 3 / 4, 1),
    ("russia", "Argentina", DAY, 1 / 4, 1),
    ("ukraine", "Argentina", DAY, 2 / 3, 1),
    ("ukraine", "Chile", NEXT_DAY, 3 / 4, 1),
]


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(tmp_path / "in", country_posts=POSTS, lexicon=LEXICON)


def test_publishes_one_collection_per_view(spark, data_dir, tmp_path):
    assert_rows(
        publishing.daily_sentiment(spark, data_dir, store=str(tmp_path / "out")),
        RESULTS,
    )
    collections = {path.name for path in (tmp_path / "out").glob("view=*")}
    assert collections == {"view=overall", "view=ukraine", "view=russia"}


def test_original_topic_keywords_do_not_match_kyiv(spark, data_dir):
    study = Study(topics=TOPIC_KEYWORDS_AS_WRITTEN)
    assert_rows(publishing.daily_sentiment(spark, data_dir, study=study), RESULTS[:-1])


def test_language_topics_dates_and_scorer_are_configurable(spark, data_dir):
    def score_by_length(posts):
        return posts.withColumn("sentiment", F.length("text") / 100)

    study = Study(language="es", topics={"peace": ["paz"]}, excluded_dates=())
    expected = [(view, "Argentina", DAY, 0.14, 1) for view in ("overall", "peace")]
    published = publishing.daily_sentiment(
        spark, data_dir, study=study, scorer=score_by_length
    )
    assert_rows(published, expected)


def test_task_retries_do_not_drop_or_duplicate_posts(spark, data_dir):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    def flaky_scorer(posts):
        scored = LexiconScorer(make_df(spark, LEXICON, "lexicon"))(posts)
        return scored.mapInArrow(fail_once, scored.schema)

    assert_rows(
        publishing.daily_sentiment(spark, data_dir, scorer=flaky_scorer), RESULTS
    )


def test_posts_without_valid_scores_are_counted_but_excluded_from_mean(spark, tmp_path):
    scores = [{"metadata": [("positive", value)]} for value in ("0.5", "n/a")]
    data_dir = write_tables(
        tmp_path,
        country_posts=[
            make_post(post_id=1),
            make_post(post_id=2),
            make_post(country="Peru", lang="es"),
        ],
        model_annotations=[{"post_id": 1, "annotations": scores}] * 2,
    )
    daily_results = publishing.daily_sentiment_from_annotations(spark, data_dir)
    assert_rows(daily_results, [("overall", "Chile", DAY, 0.5, 2)])
    batch_results = publishing.sentiment_per_batch(spark, data_dir)
    assert_rows(batch_results, [("Chile", DAY, 0.5, 1), ("Peru", DAY, None, 0)])


def test_daily_run_overwrites_only_target_date_in_every_view(spark, data_dir, tmp_path):
    documents = [
        make_document(1, str(DAY), 0.9),
        make_document(2, f"{DAY}T00:00:00.000Z", None),
        make_document(3, str(NEXT_DAY), location="Peru"),
        make_document(4, str(NEXT_DAY), view_name="russia"),
    ]
    write_tables(tmp_path / "in", store_documents=documents)
    store = tmp_path / "store"
    expected = [("overall", "Chile", DAY, None, 10), *RESULTS[1::3]]

    def run():
        run_date = NEXT_DAY + timedelta(days=1)
        return publishing.scheduled_daily_run(
            spark, data_dir, run_date=run_date, store=str(store)
        )

    assert_rows(run(), expected)
    other_partition_files = list_data_files(store / "view=overall" / f"date={DAY}")
    assert_rows(run(), expected)
    assert other_partition_files <= list_data_files(store)


def test_undated_results_are_quarantined_and_not_merged(spark, tmp_path):
    posts = [make_post(), make_post(post_date="False")]
    data_dir = write_tables(tmp_path / "in", country_posts=posts, lexicon=LEXICON)
    merged = publishing.upsert_results(spark, data_dir, output=str(tmp_path))
    assert_rows(merged, [("overall", "Chile", DAY, 2 / 3, 1, "inserted")])
    undated = spark.read.parquet(str(tmp_path / "undated"))
    assert_rows(
        undated.select("view", "location", "date"), [("overall", "Chile", None)]
    )


def test_appending_to_named_history_table_continues_run_numbers(spark, data_dir):
    table = f"history_{uuid.uuid4().hex}"
    publishing.append_sentiment_table(
        spark, data_dir, table=table, run_starts=[NEXT_DAY]
    )
    publishing.append_sentiment_table(spark, data_dir, table=table, run_starts=[])
    expected = [(1, DAY), (2, NEXT_DAY), (3, DAY), (3, NEXT_DAY)]
    assert_rows(spark.table(table).select("run_no", "date"), expected)


def test_reads_jdbc_url_from_session_config(spark, data_dir):
    url = embedded_database_url(spark)
    publishing.publish_sql_tables(spark, data_dir, url=url)
    with temporary_settings(spark, {"spark.moodatlas.jdbc.url": url}):
        assert_rows(
            publishing.publish_sql_tables(spark, data_dir, mode="append"), RESULTS * 2
        )
