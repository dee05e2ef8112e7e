"""Tests for the physical plan properties that determine job performance at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from moodatlas import DEFAULT_STUDY
from moodatlas.functions.file_names import COUNTRY_FILE
from moodatlas.operators import cleaning
from moodatlas.operators.aggregates import daily_views
from moodatlas.operators.execution import repartition_if_small
from moodatlas.plans import collection, vocabulary
from moodatlas.plans.inputs import load_lexicon_scorer
from moodatlas.scoring.annotations import AnnotationScorer
from moodatlas.scoring.lexicon import LexiconScorer
from moodatlas.session import temporary_settings
from moodatlas.sources import post_files
from moodatlas.sources.tables import load_table
from tests.builders import write_files
from tests.comparison import physical_plan

N_CLEANING_PATTERNS = 5


@pytest.fixture
def posts(spark, sample_dir):
    return load_table(spark, sample_dir, "country_posts")


def count_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}", plan, re.MULTILINE))


def test_main_job_uses_one_pruned_scan_and_one_shuffle(spark, sample_dir, posts):
    plan = physical_plan(daily_views(posts, load_lexicon_scorer(spark, sample_dir)))
    assert (count_operators(plan, "Scan"), count_operators(plan, "Exchange")) == (1, 1)
    assert "Python" not in plan and "Join" not in plan
    assert plan.count("regexp_replace(") == N_CLEANING_PATTERNS
    assert (
        "struct<post_date:string,tweet:string,lang:string,near:string,batch_date:date>"
        in plan
    )
    assert "EqualTo(lang,en)" in plan and "Not(EqualTo(batch_date,2022-03-03))" in plan


@pytest.mark.parametrize(
    ("n_terms", "term"), [(1, "repeat('a', 201)"), (30_000, "concat('w', id % 500)")]
)
def test_long_or_duplicate_lexicon_terms_add_no_scans_or_shuffles(
    spark, posts, n_terms, term
):
    lexicon = spark.range(n_terms).selectExpr(f"{term} AS term", "1 AS polarity")
    plan = physical_plan(daily_views(posts, LexiconScorer(lexicon)))
    assert (count_operators(plan, "Scan"), count_operators(plan, "Exchange")) == (1, 1)


def test_lexicon_join_prunes_unused_columns(spark, sample_dir, posts):
    scorer = LexiconScorer(load_table(spark, sample_dir, "lexicon"), max_inline_words=0)
    plan = physical_plan(daily_views(posts, scorer))
    assert "country_posts.parquet" in plan and "author_name" not in plan


def test_topic_filter_does_not_repeat_text_cleaning(posts):
    topic_posts = cleaning.filter_topic(cleaning.clean_posts(posts), "russia")
    assert physical_plan(topic_posts).count("regexp_replace(") == N_CLEANING_PATTERNS


def test_only_small_scans_are_repartitioned(spark, posts):
    large_df = spark.range(10**10)
    assert repartition_if_small(large_df) is large_df
    assert count_operators(physical_plan(repartition_if_small(posts)), "Exchange") == 1


def test_search_uses_broadcast_join_without_shuffle(spark, sample_dir):
    plan = physical_plan(collection.search_day(spark, sample_dir))
    assert (
        count_operators(plan, "BroadcastHashJoin") == 1
        and count_operators(plan, "Exchange") == 0
    )
    assert "GreaterThanOrEqual(created_at,2022-03-25T00:00)" in plan


def test_top_terms_applies_partial_limit_before_final_shuffle(spark, sample_dir):
    assert "150, Partial" in physical_plan(
        vocabulary.top_terms_by_country(spark, sample_dir)
    )


def test_collector_files_are_parsed_once_without_shuffle(spark, tmp_path):
    root = write_files(tmp_path, {"russia_Chile_2022-03-10_tweets.csv": "id\n1\n"})
    tree = post_files.select_batch_files(spark, root, DEFAULT_STUDY, kind=COUNTRY_FILE)
    plan = physical_plan(post_files.get_valid_records(post_files.checked_records(tree)))
    assert count_operators(plan, "Exchange") == 0 and "Python" not in plan
    assert plan.count("regexp_extract_all(") == len(["records", "header", "fields"])


def test_annotation_join_splits_skewed_partition(spark):
    skewed_key = F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id"))
    posts = spark.range(90_000).select(
        skewed_key.alias("post_id"), F.sha1(F.hex("id")).alias("text")
    )
    annotation_expr = (
        "array(named_struct('metadata', map('positive', string(id / 1e5))))"
    )
    annotations = spark.range(90_000).selectExpr(
        "id AS post_id", f"{annotation_expr} AS annotations"
    )
    # Scale down Spark's size thresholds so this small input triggers an AQE skew join.
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with temporary_settings(spark, skew_join_settings):
        totals = AnnotationScorer(annotations)(posts).agg(
            F.count("sentiment"), F.max("text")
        )
        assert totals.collect()[0][0] == 90_000
    assert "skew=true" in physical_plan(totals)
