"""Tests for the large-input code paths of hashtag graph traversal and polarity propagation."""

from __future__ import annotations

from random import Random

import pytest

from moodatlas import DEFAULT_STUDY
from moodatlas.operators.propagation import propagate_polarity
from moodatlas.operators.tag_graph import find_reachable_tags
from moodatlas.operators.word_lists import StopWords
from moodatlas.plans import vocabulary_sql
from moodatlas.plans.inputs import load_filtered_texts, stop_words
from moodatlas.sources.tables import load_table
from tests.builders import LEXICON, make_df, make_post, write_tables
from tests.comparison import assert_matches_sql, assert_rows


def tagged(post_id: int | None, *tags: str) -> dict:
    return make_post(post_id=post_id, hashtags=str(list(tags)))


def test_edge_requires_two_distinct_posts(spark):
    posts = [tagged(post_id, "Kyiv", "a") for post_id in (1, 2)]
    posts += [tagged(3, "a", "b", "once"), tagged(4, "B", "a")]
    posts += [tagged(post_id, "b", "copied") for post_id in (5, 5, None)]
    posts += [tagged(None, "putin")]
    expected = [(1, "kyiv", 0), (1, "a", 1), (1, "b", 2), (2, "putin", 0)]
    assert_rows(find_reachable_tags(make_df(spark, posts, "country_posts")), expected)


def test_cooccurrences_are_combined_across_wide_and_narrow_tag_sets(spark, tmp_path):
    rng = Random(0)
    tags = ["kyiv", "putin", *(f"t{index}" for index in range(40))]
    posts = [
        tagged(rng.randrange(80), *rng.sample(tags, rng.randint(1, 6)))
        for _ in range(110)
    ]
    data_dir = write_tables(tmp_path, country_posts=posts)
    reachable_df = find_reachable_tags(
        load_table(spark, data_dir, "country_posts"), max_narrow_tags=3
    )
    assert_matches_sql(reachable_df, data_dir, vocabulary_sql.EXPAND_TOPIC_HASHTAGS)


def test_wide_tag_sets_are_not_self_joined(spark):
    spam_tags = [f"t{index}" for index in range(20_000)]
    posts = [tagged(1, "kyiv", *spam_tags), tagged(2, "kyiv", "extra", *spam_tags)]
    reachable_df = find_reachable_tags(make_df(spark, posts, "country_posts"))
    assert dict(reachable_df.groupBy("hops").count().collect()) == {
        0: 1,
        1: len(spam_tags),
    }


def test_large_seed_sets_are_not_cross_joined_with_cooccurring_tags(spark):
    # Cross joining each post's seed tags with its other tags would produce billions of rows.
    seed_tags, other_tags = (
        [f"{prefix}{index}" for index in range(20_000)] for prefix in ("kyiv", "t")
    )
    posts = [tagged(post_id, *seed_tags[post_id:], *other_tags) for post_id in range(6)]
    reachable_df = find_reachable_tags(make_df(spark, posts, "country_posts"))
    assert dict(reachable_df.groupBy("hops").count().collect()) == {
        0: len(seed_tags),
        1: len(other_tags),
    }


def test_wide_tag_sets_cooccurring_once_are_not_cross_joined(spark):
    # No edge connects the two sets, and checking every pair would produce 900 million rows.
    seed_tags, other_tags = (
        [f"{prefix}{index}" for index in range(30_000)] for prefix in ("kyiv", "t")
    )
    posts = [
        tagged(1, *seed_tags, *other_tags),
        tagged(2, *seed_tags),
        tagged(3, *other_tags),
    ]
    reachable_df = find_reachable_tags(make_df(spark, posts, "country_posts"))
    assert dict(reachable_df.groupBy("hops").count().collect()) == {0: len(seed_tags)}


def test_finds_edge_when_posts_have_different_most_frequent_tags(spark):
    posts = [tagged(1, "kyiv", "kiev", "a", "b"), tagged(2, "ukraine", "kiev", "a")]
    posts += [tagged(3, "ukraine", "b")]
    posts += [
        tagged(4, tag, f"{tag[0]}{n}") for tag in ("kyiv", "ukraine") for n in range(3)
    ]
    reachable_df = find_reachable_tags(
        make_df(spark, posts, "country_posts"), max_narrow_tags=1
    )
    assert_rows(reachable_df.filter("hops > 0"), [(1, "a", 1)])


@pytest.mark.parametrize(("iterations", "calm"), [(1, 0.625), (2, 0.6875)])
def test_polarity_propagates_one_hop_per_iteration(spark, iterations, calm):
    texts_df = make_df(
        spark, [("hope calm calm the",), ("calm sea",), ("calm sea",)], "text string"
    )
    stop_list = StopWords(make_df(spark, [("the",)], "stop_words"))
    scores_df = propagate_polarity(
        texts_df, make_df(spark, LEXICON, "lexicon"), stop_list, iterations
    )
    assert_rows(scores_df, [("calm", 2, calm), ("sea", 1, calm - 0.125)])


def test_rare_term_scores_match_sql_without_broadcast(spark, awkward_dir):
    scores_df = propagate_polarity(
        load_filtered_texts(spark, awkward_dir, DEFAULT_STUDY),
        load_table(spark, awkward_dir, "lexicon"),
        stop_words(spark, awkward_dir),
        max_common_terms=20,
    )
    assert_matches_sql(
        scores_df.filter("n_texts >= 5"), awkward_dir, vocabulary_sql.PROPAGATE_LEXICON
    )
