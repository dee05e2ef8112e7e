"""Tests for rerunning jobs on changed input or after a failure. All data is synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from moodatlas.plans import collection, dashboard, landing, models, publishing
from moodatlas.schemas import RESULTS
from moodatlas.sources.document_store import DocumentStore, RunStore
from tests.builders import (
    DAY,
    LEXICON,
    NEXT_DAY,
    make_document,
    make_df,
    make_hit,
    make_post,
    write_files,
    write_tables,
)
from tests.comparison import assert_rows

THIRD_DAY = NEXT_DAY + timedelta(days=1)
MAIN_JOBS = [
    publishing.daily_sentiment,
    publishing.daily_sentiment_from_annotations,
    publishing.daily_sentiment_from_files,
    models.daily_sentiment_model,
]


def file_name(country: str, day: date, feed: str = "ukraine") -> str:
    return f"site/raw_tweets/{day}/{feed}/{feed}_{country}_{day}_tweets.csv"


def file_text(*posts: dict, line_end: str = "\n") -> str:
    records = (
        f"{row['post_date']},{row['tweet']},en,{row['near']}{line_end}" for row in posts
    )
    return "date,tweet,language,near\n" + "".join(records)


def write_input_tables(data_dir, posts: list[dict]) -> str:
    """Write one batch of posts to the input tables for every variant of the main job."""
    labeled_examples = [("hope and peace", "positive"), ("war and fear", "negative")]
    return write_tables(
        data_dir,
        country_posts=[row | {"post_id": 1} for row in posts],
        raw_files=[
            {
                "file_path": file_name("X", posts[0]["batch_date"]),
                "file_text": file_text(*posts),
            }
        ],
        lexicon=LEXICON,
        model_annotations=[
            {"post_id": 1, "annotations": [{"metadata": [("positive", "1")]}]}
        ],
        labeled_posts=[
            {"tweet": text, "label": label, "holdout": False}
            for text, label in labeled_examples
        ],
    )


def counts(results) -> list:
    return (
        results.filter("view = 'overall'").select("location", "date", "count").collect()
    )


@pytest.mark.parametrize("job", MAIN_JOBS)
def test_out_of_batch_post_date_does_not_overwrite_earlier_day(spark, tmp_path, job):
    first_batch = [make_post(), make_post(), make_post(country="Peru")]
    second_batch = [
        make_post(day=NEXT_DAY),
        make_post(day=NEXT_DAY, post_date=str(DAY)),
    ]
    job(
        spark,
        write_input_tables(tmp_path / "first", first_batch),
        store=str(tmp_path / "store"),
    )
    published = job(
        spark,
        write_input_tables(tmp_path / "second", second_batch),
        store=str(tmp_path / "store"),
    )
    assert_rows(
        counts(published), [("Chile", DAY, 2), ("Peru", DAY, 1), ("Chile", NEXT_DAY, 1)]
    )


def test_rerun_replaces_only_its_own_out_of_batch_results(spark, tmp_path):
    def publish(*posts, **options):
        data_dir = write_input_tables(tmp_path / "in", list(posts))
        return counts(
            publishing.daily_sentiment(
                spark, data_dir, store=f"{tmp_path}/s", **options
            )
        )

    publish(
        make_post(), make_post(post_date="False"), make_post(post_date=str(THIRD_DAY))
    )
    undated_counts = [("Chile", None, 2)]
    assert_rows(
        publish(make_post(post_date="False"), make_post(post_date="")), undated_counts
    )
    assert_rows(publish(make_post(day=NEXT_DAY, post_date="False")), undated_counts)
    explicit_date_counts = publish(
        make_post(day=NEXT_DAY),
        make_post(day=NEXT_DAY, post_date=str(DAY)),
        dates=[DAY],
    )
    assert_rows(explicit_date_counts, [*undated_counts, ("Chile", DAY, 1)])


@pytest.mark.parametrize(
    "job", [collection.prepare_feeds, publishing.city_hits_to_dashboard]
)
def test_rerun_deletes_batch_when_its_only_link_is_flagged_as_ad(spark, tmp_path, job):
    hits = [
        make_hit(1, "a"),
        make_hit(2, "b", feed="russia"),
        make_hit(3, "c", day=NEXT_DAY),
    ]
    job(
        spark,
        write_tables(tmp_path, city_posts=hits, lexicon=LEXICON),
        output=f"{tmp_path}/out",
    )
    hits += [
        make_hit(4, "a", post_time="promoted"),
        make_hit(5, "c", day=NEXT_DAY, post_time="promoted"),
    ]
    data_dir = write_tables(tmp_path, city_posts=hits)
    expected = job(spark, data_dir).collect()
    assert len(expected) == 1
    assert_rows(job(spark, data_dir, output=f"{tmp_path}/out"), expected)


def test_rerun_deletes_collected_batch_when_no_posts_match(spark, tmp_path):
    def run_collection(tweet: str):
        archived_post = make_post(
            tweet, post_id=1, city_id=1, created_at=datetime(2022, 3, 10)
        )
        city = {"city_id": 1, "city_rank": 1, "city_ascii": "Arica", "country": "Chile"}
        data_dir = write_tables(tmp_path, post_archive=[archived_post], cities=[city])
        return collection.collect_feeds(
            spark, data_dir, output=f"{tmp_path}/out"
        ).count()

    assert [run_collection("news of Kyiv"), run_collection("news of rain")] == [1, 0]


@pytest.mark.parametrize("text", ["", file_text(), file_text() + "too,short\n"])
def test_rerun_deletes_landed_posts_when_file_has_no_valid_records(
    spark, tmp_path, text
):
    def land_files(files: dict[str, str]):
        root = write_files(tmp_path / "files", files)
        return landing.land_raw_files(spark, "", files=root, output=f"{tmp_path}/out")

    land_files(
        {
            file_name(country, DAY): file_text(make_post())
            for country in ("Chile", "Peru")
        }
    )
    assert [
        row.country for row in land_files({file_name("Chile", DAY): text}).collect()
    ] == ["Peru"]


def test_partially_seeded_store_is_completed_and_not_reseeded(spark, tmp_path):
    documents = [make_document(1, str(DAY)), make_document(2, str(NEXT_DAY))]
    seed_rows = [("overall", "Chile", day, 0.5, 10) for day in (DAY, NEXT_DAY)]
    store = f"{tmp_path}/store"
    DocumentStore(spark, store).overwrite(make_df(spark, seed_rows[:1], RESULTS))
    for seed_documents in (documents, [*documents, make_document(3, str(THIRD_DAY))]):
        data_dir = write_tables(
            tmp_path, store_documents=seed_documents, country_posts=[], lexicon=[]
        )
        assert_rows(
            publishing.scheduled_daily_run(spark, data_dir, store=store), seed_rows
        )


@pytest.mark.parametrize("earlier_runs", [[], [12]])
def test_late_arriving_posts_are_published_after_skipped_run(
    spark, tmp_path, earlier_runs
):
    def run(day_of_march: int, *posts):
        data_dir = write_tables(tmp_path, country_posts=posts, lexicon=LEXICON)
        run_date = date(2022, 3, day_of_march)
        store = f"{tmp_path}/store"
        return publishing.republish_late_days(
            spark, data_dir, run_date=run_date, store=store
        )

    for day in earlier_runs:
        run(day, make_post())
    assert counts(
        run(15, make_post(), make_post(arrived_at=datetime(2022, 3, 13)))
    ) == [("Chile", DAY, 2)]


def test_run_date_limits_file_input_to_target_date(spark, tmp_path):
    files = {
        file_name("Chile", day): file_text(make_post(day=day))
        for day in (DAY, NEXT_DAY)
    }
    root = write_files(tmp_path / "files", files)
    data_dir = write_tables(tmp_path, lexicon=LEXICON)
    results = publishing.daily_sentiment_from_files(
        spark, data_dir, files=root, run_date=NEXT_DAY
    )
    assert counts(results) == [("Chile", DAY, 1)]


def test_sentiment_per_batch_supports_custom_scorer_and_incremental_runs(
    spark, tmp_path
):
    def score_by_exclamation(posts):
        return posts.withColumn("sentiment", posts.text.contains("!").cast("double"))

    posts = [
        make_post("hope for all!"),
        make_post(day=NEXT_DAY, lang="es"),
        make_post(day=THIRD_DAY),
    ]
    data_dir = write_tables(tmp_path, country_posts=posts)
    for run_date in (NEXT_DAY, THIRD_DAY):
        batch_means = publishing.sentiment_per_batch(
            spark,
            data_dir,
            store=f"{tmp_path}/store",
            run_date=run_date,
            scorer=score_by_exclamation,
        )
    assert_rows(batch_means, [("Chile", DAY, 0.0, 1), ("Chile", NEXT_DAY, None, 0)])


def test_nightly_rerun_matches_fresh_run_and_preserves_other_dates(spark, tmp_path):
    data_dir = write_tables(tmp_path, lexicon=LEXICON)
    output = f"{tmp_path}/out"

    def run(folder: str, day: date, files: dict[str, str]):
        root = write_files(tmp_path / folder, files)
        run_date = day + timedelta(days=1)
        return publishing.publish_day_folder(
            spark, data_dir, run_date=run_date, files=root, output=output
        ).collect()

    first_day_post = make_post("hope for Kyiv")
    first_day_results = run(
        "earlier",
        DAY,
        {file_name("Chile", DAY): file_text(first_day_post, first_day_post)},
    )
    run(
        "first",
        NEXT_DAY,
        {file_name("Peru", NEXT_DAY): file_text(make_post("war for Putin"))},
    )
    files = {
        file_name("Chile", NEXT_DAY): file_text(first_day_post, line_end="\r\n"),
        file_name("Niger", NEXT_DAY, "russia"): "",
        file_name("Mali", NEXT_DAY).replace("/ukraine/", "/russia/"): file_text(
            first_day_post
        ),
    }
    expected = [
        ("overall", "Chile", NEXT_DAY, 2 / 3, 1),
        ("overall", "Niger", NEXT_DAY, None, 0),
        ("ukraine", "Chile", DAY, 2 / 3, 1),
    ]
    assert_rows(run("changed", NEXT_DAY, files), expected)
    assert_rows(
        RunStore(spark, f"{output}/collections").read(), first_day_results + expected
    )
    landed = spark.read.parquet(f"{output}/country_posts.parquet").select(
        "country", "batch_date"
    )
    assert_rows(landed, [("Chile", DAY), ("Chile", DAY), ("Chile", NEXT_DAY)])
    assert (
        dashboard.dashboard_series(spark, "", store=f"{output}/collections").count()
        == 5
    )
