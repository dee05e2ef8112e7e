"""Tests for streaming jobs with late data, restarts and retried micro-batches."""

from __future__ import annotations

import os
from datetime import datetime
from functools import partial

import pytest

from moodatlas.operators import word_lists
from moodatlas.operators.lookups import lookup_side
from moodatlas.operators.word_lists import StopWords
from moodatlas.scoring.lexicon import LexiconScorer
from moodatlas.streaming import jobs
from tests.builders import (
    DAY,
    LEXICON,
    NEXT_DAY,
    list_data_files,
    make_df,
    make_hit,
    make_post,
)
from tests.comparison import assert_rows


@pytest.fixture
def scorer(spark):
    return LexiconScorer(make_df(spark, LEXICON, "lexicon"))


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "stream")


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


def write_to_inbox(stream, inbox, rows):
    make_df(stream.spark, rows, stream.input_schema).coalesce(1).write.parquet(
        str(inbox), "append"
    )


def process_batch(stream, inbox, rows):
    write_to_inbox(stream, inbox, rows)
    stream.catch_up(str(inbox))
    return stream.read()


def test_landing_ingests_each_file_once_regardless_of_age(spark, root, inbox):
    process_batch(
        jobs.LandingStream(spark, root), inbox, [make_post("a"), make_post("a")]
    )
    processed_files = list_data_files(inbox)
    restarted_stream = jobs.LandingStream(spark, root)
    write_to_inbox(restarted_stream, inbox, [make_post("b")])
    for late_file in list_data_files(inbox) - processed_files:
        os.utime(late_file, (1e9, 1e9))
    for _ in range(2):
        restarted_stream.catch_up(str(inbox))
        assert sorted(row.tweet for row in restarted_stream.read().collect()) == [
            "a",
            "a",
            "b",
        ]


def test_landing_table_ignores_orphan_files(spark, root, inbox, tmp_path):
    stream = jobs.LandingStream(spark, root)
    process_batch(stream, inbox, [make_post()])
    (committed_file,) = list_data_files(tmp_path / "stream/raw")
    committed_file.with_name("part-orphan.parquet").write_bytes(
        committed_file.read_bytes()
    )
    assert stream.read().count() == 1


def test_late_post_updates_only_its_date_partition(
    spark, root, inbox, scorer, tmp_path
):
    process_batch(
        jobs.SentimentStream(spark, root, scorer),
        inbox,
        [make_post(), make_post(day=NEXT_DAY)],
    )
    unaffected_files = list_data_files(
        tmp_path / "stream/store/view=overall" / f"date={NEXT_DAY}"
    )
    results_df = process_batch(
        jobs.SentimentStream(spark, root, scorer), inbox, [make_post("war for all")]
    )
    expected = [
        ("overall", "Chile", DAY, 1 / 2, 2),
        ("overall", "Chile", NEXT_DAY, 2 / 3, 1),
    ]
    assert_rows(results_df, expected)
    assert unaffected_files <= list_data_files(tmp_path)


def test_micro_batch_that_fails_after_publishing_is_counted_once(
    spark, root, inbox, scorer
):
    class FailingStream(jobs.SentimentStream):
        def absorb(self, batch_df, batch_id):
            super().absorb(batch_df, batch_id)
            raise InterruptedError("made-up failure")

    with pytest.raises(Exception, match="made-up failure"):
        process_batch(FailingStream(spark, root, scorer), inbox, [make_post()])
    results_df = process_batch(
        jobs.SentimentStream(spark, root, scorer), inbox, [make_post()]
    )
    assert_rows(results_df, [("overall", "Chile", DAY, 2 / 3, 2)])


def test_rollups_supersede_old_summaries(spark, root, scorer, tmp_path):
    class FrequentRollupStream(jobs.SentimentStream):
        summaries_per_rollup = 2

    stream = FrequentRollupStream(spark, root, scorer)
    batch_df = make_df(spark, [make_post(), make_post(post_date=None)], "country_posts")
    for batch_id in (0, 1, 1):
        stream.absorb(batch_df, batch_id)
    # Corrupt the rolled-up summaries so the job fails if it still reads them.
    for summary_file in list_data_files(tmp_path / "stream/summaries"):
        summary_file.write_text("made-up garbage")
    for batch_id in (2, 3, 3, 4):
        stream.absorb(batch_df, batch_id)
    assert_rows(
        stream.read(), [("overall", "Chile", day, 2 / 3, 5) for day in (DAY, None)]
    )


def test_stream_rejects_reprocessing_after_checkpoint_loss(spark, root, scorer):
    stream = jobs.SentimentStream(spark, root, scorer)
    batch_df = make_df(spark, [make_post()], "country_posts")
    stream.absorb(batch_df, 0)
    stream.absorb(batch_df, 1)
    with pytest.raises(RuntimeError, match="progress"):
        stream.absorb(batch_df.union(batch_df), 0)
    stream.absorb(batch_df, 2)
    assert stream.read().first()["count"] == 3


def test_running_stream_supports_lexicon_too_large_to_broadcast(
    spark, root, inbox, monkeypatch
):
    monkeypatch.setattr(word_lists, "lookup_side", partial(lookup_side, max_bytes=0))
    join_scorer = LexiconScorer(make_df(spark, LEXICON, "lexicon"), max_inline_words=0)
    stream = jobs.SentimentStream(spark, root, join_scorer)
    query = stream.start(str(inbox), interval="100 milliseconds")
    try:
        for _ in range(2):
            write_to_inbox(stream, inbox, [make_post()])
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(stream.read(), [("overall", "Chile", DAY, 2 / 3, 2)])


def test_link_is_excluded_while_its_latest_hit_is_an_ad(spark, root, inbox):
    def process_hit(hit):
        batches_df = process_batch(jobs.CityBatchStream(spark, root), inbox, [hit])
        return [row.ingest_seq for row in batches_df.collect()]

    assert process_hit(make_hit(1, None)) == [1]
    assert process_hit(make_hit(3, None, post_time="promoted")) == []
    assert process_hit(make_hit(2, None)) == []
    assert process_hit(make_hit(4, None)) == [4]


def test_late_hit_does_not_rewrite_existing_files(spark, root, inbox, tmp_path):
    stream = jobs.CityBatchStream(spark, root)
    process_batch(stream, inbox, [make_hit(seq, str(seq)) for seq in range(100)])
    existing_files = list_data_files(tmp_path / "stream")
    batches_df = process_batch(stream, inbox, [make_hit(100, "0")])
    (new_file,) = list_data_files(tmp_path / "stream") ^ existing_files
    assert spark.read.parquet(str(new_file)).count() == 1
    assert sorted(row.ingest_seq for row in batches_df.collect()) == list(range(1, 101))


def test_rolled_up_hits_still_supersede_older_hits(spark, root):
    class FrequentRollupStream(jobs.CityBatchStream):
        summaries_per_rollup = 2

    stream = FrequentRollupStream(spark, root)
    hits = [
        make_hit(5, "a", post_time="promoted"),
        make_hit(1, "b"),
        make_hit(2, "a"),
        make_hit(3, "b"),
        make_hit(4, "c"),
    ]
    for batch_id, hit in enumerate(hits):
        stream.absorb(make_df(spark, [hit], "city_posts"), batch_id)
    assert sorted(row.ingest_seq for row in stream.read().collect()) == [3, 4]


def test_post_is_assigned_to_six_sliding_windows(spark, root, inbox, scorer):
    rows = [make_post("hope for Kyiv", post_id=1, created_at=datetime(2022, 3, 10, 2))]
    windows_df = process_batch(jobs.TopicWindowStream(spark, root, scorer), inbox, rows)
    window_starts = [datetime(2022, 3, 9, hour) for hour in (21, 22, 23)]
    window_starts += [datetime(2022, 3, 10, hour) for hour in (0, 1, 2)]
    assert_rows(windows_df, [(start, 1, 1, 2 / 3) for start in window_starts])


def test_term_entering_word_cloud_includes_counts_from_earlier_batches(
    spark, root, inbox
):
    stream = jobs.WordCloudStream(
        spark, root, StopWords(make_df(spark, [], "stop_words")), size=1
    )
    for tweet in ("a a z", "b b z", "c c z"):
        write_to_inbox(stream, inbox, [make_post(tweet)])
    stream.catch_up(str(inbox), max_files=1)
    assert_rows(stream.read(), [(DAY, 1, "z", 3)])


def test_replay_rejects_previously_used_directory(spark, root):
    history_df = make_df(spark, [make_post()], "country_posts")
    stream = jobs.LandingStream(spark, root)
    stream.replay(history_df, "arrived_at", 1)
    with pytest.raises(Exception, match="already exists"):
        stream.replay(history_df, "arrived_at", 1)
    assert stream.read().count() == 1


def test_rejects_inbox_path_with_glob_characters(spark, root, tmp_path):
    with pytest.raises(ValueError, match="brackets"):
        jobs.LandingStream(spark, root).catch_up(str(tmp_path / "inbox[1]"))
