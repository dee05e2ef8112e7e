"""Tests for location clustering and theme discovery in posts."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from moodatlas.operators.clustering import refine_centres, with_cluster
from moodatlas.plans.dashboard import cluster_locations
from moodatlas.plans.inputs_sql import DOCUMENTS, SCORED_POSTS
from moodatlas.plans.vocabulary import discover_themes
from tests.builders import LEXICON, make_df, make_post, write_tables
from tests.comparison import assert_rows, run_sql

PROFILES_SQL = f"""
WITH {DOCUMENTS}
SELECT location, avg(sentiment) FILTER (view = 'overall') AS o,
    avg(sentiment) FILTER (view = 'ukraine') AS u, avg(sentiment) FILTER (view = 'russia') AS r
FROM stored GROUP BY location HAVING o + u + r IS NOT NULL
"""
TOPIC_DAYS_SQL = f"""
WITH {SCORED_POSTS} SELECT topic, batch_date, count(*), sum(sentiment) FROM scored GROUP BY ALL
"""


def assert_converged(points: list, labels: list[int], k: int) -> None:
    n_clusters = min(k, len(set(points)))
    assert set(labels) == set(range(n_clusters))
    assert len(set(zip(points, labels))) == len(set(points))
    points, labels = np.array(points), np.array(labels)
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(n_clusters)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (
        distances[np.arange(len(points)), labels] <= distances.min(axis=1) + 0.001
    ).all()


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_location_clusters_converge(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = cluster_locations(spark, data_dir).collect()
    assert_rows([row[:4] for row in rows], run_sql(data_dir, PROFILES_SQL))
    assert_converged([row[1:4] for row in rows], [row.cluster for row in rows], 4)


@pytest.mark.parametrize(
    "values",
    [[0.1], [0.1] * 7 + [0.7] * 3, [0.1] * 2000 + [0.1 + 1e-9, 0.1 + 2e-9, 0.9]],
    ids=["one point", "two distinct", "four distinct, one of them hot"],
)
def test_up_to_k_distinct_points_get_separate_clusters(spark, values):
    points_df = make_df(spark, [(value, 0.3) for value in values], "x double, y double")
    rows = with_cluster(points_df, ["x", "y"], 4).collect()
    assert_converged([row[:2] for row in rows], [row.cluster for row in rows], 4)


def test_empty_cluster_is_reinitialised(spark):
    points_df = make_df(
        spark, [([x],) for x in (0.0, 0.1, 0.9, 1.0)], "_point array<double>"
    )
    centroids = refine_centres(
        points_df, [[0.5], [99.0]], k=2, max_move=1e-6, max_passes=10
    )
    assert np.allclose(centroids, [[0.05], [0.95]])


def test_recovers_known_themes_despite_duplicate_posts(spark, tmp_path):
    # Synthetic posts: five theme words, two filler words and an optional sentiment word.
    rng = Random(0)
    sentiment_words = {"farm": "hope", "bank": "fear", "film": ""}
    theme_words = {
        theme: [f"{theme}{letter}" for letter in "abcdefghij"]
        for theme in sentiment_words
    }
    filler = [f"filler{index}" for index in range(30)]
    posts = [
        make_post(
            " ".join(
                [
                    keyword,
                    sentiment_words[theme],
                    *rng.sample(words, 5),
                    *rng.sample(filler, 2),
                ]
            )
        )
        for keyword in ("Kyiv", "Putin")
        for theme, words in theme_words.items()
        for _ in range(100)
    ]
    posts += [make_post("Kyiv pasted message everywhere")] * 300
    data_dir = write_tables(
        tmp_path, country_posts=posts, lexicon=LEXICON, stop_words=[]
    )

    actual = [
        (
            row.topic,
            sorted((row.leading_words or "").split()),
            row["count"],
            row.sentiment,
        )
        for row in discover_themes(spark, data_dir, n_themes=3).collect()
    ]
    scores = {"farm": 2 / 3, "bank": 1 / 3, "film": 1 / 2}
    expected = [
        (topic, theme_words[theme], 100, scores[theme])
        for topic in (1, 2)
        for theme in theme_words
    ]
    assert_rows(actual, [*expected, (1, [], 300, 0.5)])


def test_discovers_theme_with_no_words_in_top_1000_terms(spark, tmp_path):
    # Synthetic posts: 1,200 words that each appear in 40 posts, and ten that appear in about 20.
    rng = Random(0)
    common_words = [f"common{n}" for n in range(1200)]
    rare_words = [f"rare{n}" for n in range(10)]
    texts = [rng.sample(rare_words, 6) for _ in range(35)]
    for _ in range(40):
        shuffled = rng.sample(common_words, len(common_words))
        texts += [
            shuffled[start : start + 30] for start in range(0, len(common_words), 30)
        ]
    posts = [make_post(" ".join(words)) for words in texts]
    data_dir = write_tables(
        tmp_path, country_posts=posts, lexicon=LEXICON, stop_words=[]
    )
    rare_theme = (
        discover_themes(spark, data_dir, n_themes=2).filter("theme = 2").first()
    )
    assert (sorted(rare_theme.leading_words.split()), rare_theme["count"]) == (
        rare_words,
        35,
    )


def test_theme_totals_reconcile_with_scored_posts(spark, awkward_dir):
    themes_df = discover_themes(spark, awkward_dir)
    totals_df = themes_df.withColumn(
        "total", themes_df["count"] * themes_df["sentiment"]
    )
    topic_totals_df = totals_df.groupBy("topic", "batch_date").sum("count", "total")
    assert_rows(topic_totals_df, run_sql(awkward_dir, TOPIC_DAYS_SQL))
