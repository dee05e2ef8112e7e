"""Tests for study configuration, schema validation, session settings and the shared workspace."""

from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pytest

from moodatlas import Study
from moodatlas.filesystem import exists
from moodatlas.plans.publishing import daily_sentiment
from moodatlas.schemas import SchemaMismatchError
from moodatlas.session import temporary_settings
from moodatlas.sources.databases import embedded_database_url
from moodatlas.workspace import materialize, scratch_scope, get_shared_folder
from tests.builders import LEXICON, make_df, make_post, write_tables


def make_stub_session(**settings: str) -> SimpleNamespace:
    """Create a stub session with only the given settings, replacing ``_`` with ``.`` in keys."""
    conf = {name.replace("_", "."): value for name, value in settings.items()}
    return SimpleNamespace(
        conf=conf, sparkContext=SimpleNamespace(getCheckpointDir=lambda: None)
    )


def test_study_from_json_uses_defaults_for_missing_fields():
    study = Study.from_json(
        '{"topics": {"rain": ["rain"]}, "excluded_dates": ["2023-01-02"]}'
    )
    assert study.views == ("overall", "rain")
    assert study.excluded_dates == (date(2023, 1, 2),)
    assert study.language == "en"


@pytest.mark.parametrize(
    "topics",
    [
        {},
        {"overall": ["a"]},
        {"a/b": ["a"]},
        {"a": []},
        {"a": "fog"},
        {"a": ["Fog"]},
        {"a": [""]},
    ],
)
def test_study_rejects_invalid_topics(topics):
    with pytest.raises(ValueError):
        Study(topics=topics)


def test_schema_mismatch_raises_before_publishing(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", lexicon=LEXICON)
    posts = make_df(spark, [make_post()], "country_posts")
    invalid_posts = posts.drop("near").withColumn(
        "batch_date", posts.batch_date.cast("string")
    )
    invalid_posts.write.parquet(f"{data_dir}/country_posts.parquet")
    with pytest.raises(
        SchemaMismatchError, match="near .* missing; batch_date should be date"
    ):
        daily_sentiment(spark, data_dir, store=str(tmp_path / "store"))
    assert not (tmp_path / "store").exists()


def test_temporary_settings_are_reverted_after_exception(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "spark.moodatlas.example": "on"}
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    with pytest.raises(KeyError), temporary_settings(spark, settings):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise KeyError
    assert {key: spark.conf.get(key, None) for key in settings} == original_settings


def test_materialize_writes_to_shared_folder(spark):
    materialized = materialize(spark.range(3), "numbers")
    folder = get_shared_folder(spark).removeprefix("file:").lstrip("/")
    assert all(folder in path for path in materialized.inputFiles())
    assert sorted(row.id for row in materialized.collect()) == [0, 1, 2]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def write_scratch_file() -> str:
        return materialize(spark.range(1), "numbers").inputFiles()[0]

    unscoped_path = write_scratch_file()
    with scratch_scope(spark):
        outer_path = write_scratch_file()
        with scratch_scope(spark):
            inner_path = write_scratch_file()
        assert exists(spark, outer_path) and not exists(spark, inner_path)
    assert exists(spark, unscoped_path) and not exists(spark, outer_path)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    configured_session = make_stub_session(
        spark_master="yarn", spark_checkpoint_dir="hdfs:///shared/"
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    assert get_shared_folder(make_stub_session(spark_master="local[2]")).startswith(
        "file:"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(make_stub_session(spark_master=master))


def test_cluster_requires_explicit_jdbc_url():
    with pytest.raises(ValueError, match="JDBC url"):
        embedded_database_url(make_stub_session(spark_master="yarn"))
