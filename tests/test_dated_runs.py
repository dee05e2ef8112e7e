"""Tests that collector jobs given a run date process one date partition and preserve the others."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from moodatlas.plans import collection, collection_sql, landing, landing_sql
from tests.builders import list_data_files
from tests.comparison import assert_matches_sql, run_sql


@pytest.mark.parametrize(
    ("job", "sql", "day_column"),
    [
        (collection.collect_feeds, collection_sql.COLLECT_FEEDS, "batch_date"),
        (collection.prepare_feeds, collection_sql.PREPARE_FEEDS, "post_date"),
        (collection.combine_by_feed, collection_sql.COMBINE_BY_FEED, "batch_date"),
        (landing.combine_city_files, landing_sql.COMBINE_CITY_FILES, "date"),
        (
            landing.land_manifest_countries,
            landing_sql.LAND_MANIFEST_COUNTRIES,
            "batch_date",
        ),
    ],
    ids=["collect", "prepare", "export", "combine", "land"],
)
def test_run_date_limits_job_to_one_date_partition(
    spark, sample_dir, tmp_path, job, sql, day_column
):
    days_sql = (
        f"SELECT DISTINCT {day_column}::DATE AS day FROM ({sql}) ORDER BY day LIMIT 2"
    )
    (first_day,), (second_day,) = run_sql(sample_dir, days_sql)

    def run_for_day(day: date):
        return job(
            spark, sample_dir, output=str(tmp_path), run_date=day + timedelta(days=1)
        )

    def list_partition_files():
        return {
            path for path in list_data_files(tmp_path) if "batch_date=" in str(path)
        }

    run_for_day(first_day)
    first_day_files = list_partition_files()
    assert first_day_files and all(
        f"batch_date={first_day}" in path.parts for path in first_day_files
    )
    second_day_sql = f"SELECT * FROM ({sql}) WHERE {day_column} = '{second_day}'"
    assert_matches_sql(run_for_day(second_day), sample_dir, second_day_sql)
    assert first_day_files < list_partition_files()
