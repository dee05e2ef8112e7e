"""Tests comparing sketch and sampling estimates with exact results."""

from __future__ import annotations

from collections import Counter
from itertools import product
from statistics import mean, variance

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from moodatlas.operators import sketches
from moodatlas.operators.sampling import sample_per_group
from moodatlas.plans import estimates
from moodatlas.plans.inputs import load_lexicon_scorer
from moodatlas.plans.inputs_sql import ANNOTATION_ITEMS, SCORED_POSTS, kept
from moodatlas.plans.vocabulary_sql import TERM_COUNTS
from moodatlas.session import temporary_settings
from tests.builders import LEXICON, make_df, make_post, write_tables
from tests.comparison import assert_rows, run_sql

EXACT_REACH_SQL = """
SELECT country, batch_date, count(*), count(DISTINCT lower(username)), count(DISTINCT link)
FROM country_posts GROUP BY GROUPING SETS ((country, batch_date), (country))
"""
ALL_SCORES_SQL = f"""
WITH {kept("country_posts")}, {ANNOTATION_ITEMS}
SELECT location, list(score) FROM kept JOIN items USING (post_id)
WHERE score IS NOT NULL GROUP BY location
"""
EXACT_MEANS_SQL = f"""
WITH {SCORED_POSTS} SELECT location, count(*), avg(sentiment) FROM scored GROUP BY location
"""


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_frequent_terms_match(
    estimated: dict[str, int], exact: dict[str, int]
) -> None:
    total = sum(exact.values())
    assert {term for term, n in exact.items() if n >= 0.002 * total} <= estimated.keys()
    assert all(exact[term] >= 0.001 * total for term in estimated)
    assert all(abs(n - exact[term]) <= 0.0005 * total for term, n in estimated.items())


def test_approx_reach_is_within_tolerance(spark, data_dir):
    estimated = {
        row[:2]: row[2:] for row in estimates.approx_reach(spark, data_dir).collect()
    }
    exact = {row[:2]: row[2:] for row in run_sql(data_dir, EXACT_REACH_SQL)}
    assert estimated.keys() == exact.keys()
    for key, (n_rows, *distinct_counts) in exact.items():
        assert estimated[key][0] == n_rows
        assert estimated[key][1:] == pytest.approx(distinct_counts, rel=0.05)


def test_reach_is_within_tolerance_at_high_cardinality(spark):
    posts_df = spark.range(600_000).selectExpr(
        "'Chile' AS country",
        "date_add(DATE '2022-03-01', int(id % 3)) AS batch_date",
        "concat('user', id % 50000) AS username",
        "string(id) AS link",
    )
    for row in sketches.reach(posts_df).collect():
        assert (row.n_authors, row.n_links) == pytest.approx(
            (50_000, row.n_rows), rel=0.05
        )


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    exact = dict(run_sql(data_dir, ALL_SCORES_SQL))
    rows = estimates.approx_score_quantiles(spark, data_dir).collect()
    assert {row.location: row.n for row in rows} == {
        key: len(values) for key, values in exact.items()
    }
    for row in rows:
        scores = exact[row.location]
        for quantile, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert value in scores
            assert (
                sum(score < value for score in scores) <= (quantile + 0.01) * row.n + 1
            )
            assert (
                sum(score <= value for score in scores) >= (quantile - 0.01) * row.n - 1
            )


def test_frequent_terms(spark, data_dir):
    exact = {term: n for term, n, _ in run_sql(data_dir, TERM_COUNTS)}
    assert_frequent_terms_match(
        dict(estimates.approx_frequent_terms(spark, data_dir).collect()), exact
    )


def test_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    term_expr = "if(id % 2 = 0, concat('common', int(log(id + 1) * 20)), concat('rare', id)) AS term"
    occurrences_df = spark.range(400_000, numPartitions=7).selectExpr(term_expr)
    exact = Counter(occurrences_df.toArrow()["term"].to_pylist())
    assert_frequent_terms_match(
        dict(sketches.estimate_frequent_terms(occurrences_df).collect()), exact
    )


def test_frequent_terms_when_most_partitions_are_empty(spark):
    occurrences_df = make_df(spark, [("war",)], "term string")
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_rows(sketches.estimate_frequent_terms(occurrences_df), [("war", 1)])


def test_sampled_means(spark, data_dir):
    exact = {location: stats for location, *stats in run_sql(data_dir, EXACT_MEANS_SQL)}
    observation = Observation()

    def counting_scorer(posts_df):
        return load_lexicon_scorer(spark, data_dir)(
            posts_df.observe(observation, F.count("*").alias("rows"))
        )

    rows = estimates.sampled_sentiment(
        spark, data_dir, scorer=counting_scorer
    ).collect()
    assert len(rows) == len(exact)
    assert observation.get["rows"] == sum(row.n_sampled for row in rows)
    for location, count, n_sampled, sentiment in rows:
        assert (count, n_sampled) == (exact[location][0], min(count, 300))
        assert sentiment == pytest.approx(
            exact[location][1], abs=0.07 if count > 300 else 1e-9
        )


def test_duplicate_rows_are_sampled_uniformly(spark):
    values = ["copy"] * 30 + [None] * 10 + [str(index) for index in range(60)]
    df = make_df(spark, list(product(range(1000), values)), "k int, v string")
    sample = sample_per_group(df, ["k"], 20).collect()
    assert_rows(sample_per_group(df.repartition(5), ["k"], 20), sample)
    assert set(Counter(row.k for row in sample).values()) == {20}
    sample_counts = Counter(sample)
    assert all(n <= values.count(value) for (_, value), n in sample_counts.items())
    # Check the hypergeometric mean and variance for sampling 20 of 100 rows with 30 duplicates.
    duplicate_counts = [sample_counts[key, "copy"] for key in range(1000)]
    assert mean(duplicate_counts) == pytest.approx(6, abs=0.25)
    assert variance(duplicate_counts) == pytest.approx(
        20 * 0.3 * 0.7 * 80 / 99, rel=0.2
    )


def test_sampling_large_input_is_independent_of_partitioning(spark, tmp_path):
    posts = [
        make_post(f"{'hope ' * (n % 7)}war for all", post_id=n // 2)
        for n in range(70_000)
    ]
    original_dir = write_tables(
        tmp_path / "first", country_posts=posts, lexicon=LEXICON
    )
    repartitioned_dir = write_tables(tmp_path / "second", lexicon=LEXICON)
    posts_df = spark.read.parquet(f"{original_dir}/country_posts.parquet")
    posts_df.repartition(5).write.parquet(f"{repartitioned_dir}/country_posts.parquet")
    assert_rows(
        *(
            estimates.sampled_sentiment(spark, path)
            for path in (original_dir, repartitioned_dir)
        )
    )


def test_heavily_duplicated_posts_yield_full_size_unbiased_sample(spark, tmp_path):
    posts = [make_post("hope hope hope")] * 100_000 + [
        make_post("war war war")
    ] * 50_000
    data_dir = write_tables(tmp_path, country_posts=posts, lexicon=LEXICON)
    rows = estimates.sampled_sentiment(spark, data_dir).collect()
    assert rows == [("Chile", 150_000, 300, pytest.approx(0.6, abs=0.07))]
    assert_rows(estimates.sampled_sentiment(spark, data_dir), rows)
