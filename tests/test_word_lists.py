"""Tests for the lexicon and stop words, both inlined in the query plan and joined as tables."""

from __future__ import annotations

import pytest

from moodatlas.operators import terms
from moodatlas.operators.lookups import lookup_side
from moodatlas.operators.word_lists import StopWords
from moodatlas.scoring.lexicon import LexiconScorer
from moodatlas.session import temporary_settings
from moodatlas.sources.tables import load_table
from tests.builders import make_df
from tests.comparison import assert_rows, physical_plan

INLINE_OR_JOINED = pytest.mark.parametrize(
    "max_inline_words", [100, 0], ids=["inline", "joined"]
)


def texts(spark, *values):
    return make_df(spark, [(value,) for value in values], "text string")


@INLINE_OR_JOINED
def test_lexicon_scores(spark, awkward_dir, max_inline_words):
    scorer = LexiconScorer(load_table(spark, awkward_dir, "lexicon"), max_inline_words)
    expected = [
        (" peace  peace war ", 2, 1, 3 / 5),
        (" peace  peace war ", 2, 1, 3 / 5),
        ("both", 1, 1, 1 / 2),
        ("київ", 1, 0, 2 / 3),
        ("oil gas putin the russian army peaceful", 0, 0, 1 / 2),
        ("", 0, 0, 1 / 2),
        (None, None, None, None),
    ]
    assert_rows(scorer(texts(spark, *(row[0] for row in expected))), expected)


@INLINE_OR_JOINED
def test_term_statistics(spark, awkward_dir, max_inline_words):
    stop_words = StopWords(
        load_table(spark, awkward_dir, "stop_words"), max_inline_words
    )
    posts_df = texts(spark, " the war and war ", "war oil", "", None)
    expected = [("war", 3, 2), ("and", 1, 1), ("oil", 1, 1)]
    assert_rows(terms.compute_term_statistics(posts_df, stop_words), expected)


def test_stop_words_are_not_interpreted_as_sql(spark):
    words = ["it's", "\\", "') OR ('a' = 'a", "${spark.master}", "a b", "é"]
    stop_words = StopWords(texts(spark, *words).toDF("word"))
    assert_rows(stop_words.drop_listed(texts(spark, *words, "its"), "text"), [("its",)])


@pytest.mark.parametrize(
    ("listed", "is_joined"), [("ab", False), ("abc", True), (["a", "b" * 5000], True)]
)
def test_word_list_falls_back_to_join_when_inline_limits_are_exceeded(
    spark, listed, is_joined
):
    stop_words = StopWords(texts(spark, *listed).toDF("word"), max_inline_words=2)
    filtered_df = stop_words.drop_listed(texts(spark, *listed, "z"), "text")
    assert_rows(filtered_df, [("z",)])
    assert ("Join" in physical_plan(filtered_df)) == is_joined


@pytest.mark.parametrize(("max_bytes", "is_broadcast"), [(10_000, True), (100, False)])
def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, max_bytes, is_broadcast
):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = spark.range(1000).join(
            lookup_side(spark.range(50), max_bytes), "id"
        )
        assert len(joined_df.collect()) == 50
    assert ("BroadcastHashJoin" in physical_plan(joined_df)) == is_broadcast


def test_corpus_parts_are_bounded_and_concatenate_to_full_corpus(spark):
    values = ["copy"] * 25 + ["", "", "b", "a c", "é", "Z"]
    posts_df = make_df(
        spark, [("Chile", value) for value in values], "location string, text string"
    )
    parts_df = terms.build_corpus_parts(
        posts_df, "location", texts_per_part=2, copies_per_text=3
    )
    sorted_parts = parts_df.orderBy("part").collect()
    assert max(part.n_posts for part in sorted_parts) == 6
    assert " ".join(part.corpus for part in sorted_parts) == " ".join(sorted(values))
    assert_rows(
        terms.corpus(posts_df, "location"), [("Chile", 31, " ".join(sorted(values)))]
    )
