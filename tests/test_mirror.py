"""Tests for mirroring the document store to the configured databases. All URLs are test-only."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from moodatlas import DEFAULT_STUDY
from moodatlas.cli import main
from moodatlas.plans.publishing import sync_day_to_database
from moodatlas.schemas import RESULTS
from moodatlas.session import temporary_settings
from moodatlas.sources import databases
from tests.builders import DAY, LEXICON, NEXT_DAY, make_df, make_post, write_tables
from tests.comparison import assert_rows

MONGO_URL_SETTING = "spark.moodatlas.mongodb.url"


@pytest.fixture
def daily(tmp_path):
    posts = [make_post("hope for Kyiv"), make_post("fear of war", NEXT_DAY)]
    data_dir = write_tables(tmp_path, country_posts=posts, lexicon=LEXICON)
    return [
        "daily",
        "--input",
        data_dir,
        "--store",
        str(tmp_path / "store"),
        "--mirror",
    ]


def test_mirrors_each_published_day_without_duplicates(spark, daily):
    url = databases.embedded_database_url(spark)
    with temporary_settings(spark, {"spark.moodatlas.jdbc.url": url}):
        for run_date in ("2022-03-11", "2022-03-12"):
            main([*daily, "--run-date", run_date])
    expected = [(view, "Chile", DAY, 2 / 3, 1) for view in ("overall", "ukraine")]
    expected += [("overall", "Chile", NEXT_DAY, 1 / 4, 1)]
    assert_rows(
        databases.open_sql_tables(spark, url).read(DEFAULT_STUDY.views), expected
    )


def test_mirrors_only_processed_day(spark, daily):
    url = databases.embedded_database_url(spark)
    tables = databases.open_sql_tables(spark, url)
    edited_rows = [("overall", "Peru", DAY, 0.5, 7)]
    with temporary_settings(spark, {"spark.moodatlas.jdbc.url": url}):
        main([*daily, "--run-date=2022-03-11"])
        tables.write(make_df(spark, edited_rows, RESULTS), DEFAULT_STUDY.views)
        main([*daily, "--run-date=2022-03-12"])
    expected = [*edited_rows, ("overall", "Chile", NEXT_DAY, 1 / 4, 1)]
    assert_rows(tables.read(DEFAULT_STUDY.views), expected)


def test_sync_backfills_history_once_and_is_idempotent(spark, tmp_path):
    url = databases.embedded_database_url(spark)

    def sync(*posts):
        data_dir = write_tables(tmp_path, country_posts=posts, lexicon=LEXICON)
        return sync_day_to_database(spark, data_dir, days=[NEXT_DAY], url=url)

    sync(make_post(), make_post("hope for Kyiv", NEXT_DAY))
    expected = [
        ("overall", "Chile", DAY, 2 / 3, 1, 0),
        ("overall", "Chile", NEXT_DAY, 1 / 4, 1, 1),
    ]
    for _ in range(2):
        assert_rows(
            sync(make_post(), make_post(), make_post("fear of war", NEXT_DAY)), expected
        )


def test_jdbc_read_is_partitioned(spark):
    tables = databases.open_sql_tables(spark, databases.embedded_database_url(spark))
    days = [None, *(DAY + timedelta(days=n) for n in range(24))]
    rows = [("overall", "Chile", day, None, 0) for day in days]
    tables.write(make_df(spark, rows, RESULTS), ["overall"])
    assert_rows(tables.read(["overall"]), rows)
    assert (
        tables.read(["overall"]).select(F.spark_partition_id()).distinct().count() == 8
    )


def test_missing_database_config_fails_fast(spark, tmp_path, daily):
    with pytest.raises(ValueError, match="to name a database"):
        main(daily)
    assert not (tmp_path / "store").exists()


def test_mongodb_url_requires_database_name(spark):
    with temporary_settings(
        spark, {MONGO_URL_SETTING: "mongodb://a.example:1,b.example:2/moods?tls=true"}
    ):
        (collections,) = databases.open_configured_databases(spark)
    assert (collections.format, collections.options["database"]) == ("mongodb", "moods")
    with temporary_settings(spark, {MONGO_URL_SETTING: "mongodb://a.example"}):
        with pytest.raises(ValueError, match="<database>"):
            databases.open_configured_databases(spark)
