"""Tests for counting words, plurals and phrases for word clouds. All texts are synthetic."""

from __future__ import annotations

import pytest

from moodatlas.operators.phrases import count_words_and_phrases
from moodatlas.operators.word_lists import StopWords
from tests.builders import make_df

FILLER = ["filler"] * 500


def count(spark, texts, max_inline_words=100):
    stop_words = StopWords(
        make_df(spark, [("the",), (None,)], "stop_words"), max_inline_words
    )
    posts = make_df(spark, [(text,) for text in texts], "text string")
    return dict(
        count_words_and_phrases(posts, stop_words).filter("term <> 'filler'").collect()
    )


def test_plural_is_normalized_only_if_singular_occurs(spark):
    texts = [" tank  tanks the tanks ", "news bos boss s", "2022 t72", "", None]
    assert count(spark, texts) == {
        "tank": 3,
        "news": 1,
        "bos": 1,
        "boss": 1,
        "s": 1,
        "t72": 1,
    }


@pytest.mark.parametrize("max_inline_words", [100, 0], ids=["inline", "joined"])
def test_phrase_counts_are_subtracted_from_word_counts(spark, max_inline_words):
    texts = ["peace talks"] * 6 + ["the peace talk"] * 4 + ["peace the"] * 3 + FILLER
    assert count(spark, texts, max_inline_words) == {"peace talk": 10, "peace": 3}


def test_phrases_do_not_span_stop_words_numbers_or_posts(spark):
    texts = ["stop the war", "day 12 begins", "oil", "price", "no no"] * 10 + FILLER
    assert not [term for term in count(spark, texts) if " " in term]


def test_frequent_chance_bigrams_are_not_phrases(spark):
    texts = ["a b"] * 3000 + ["a", "b"] * 1000
    assert count(spark, texts) == {"a": 4000, "b": 4000}
