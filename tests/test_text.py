"""Tests for text cleaning, hashtags and topics. All inputs are synthetic or randomly generated."""

from __future__ import annotations

import unicodedata
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from moodatlas.functions.text import clean_text, hashtag_set
from moodatlas.functions.topics import classify_topic
from moodatlas.operators.cleaning import with_clean_text
from moodatlas.study import TOPIC_KEYWORDS, TOPIC_KEYWORDS_AS_WRITTEN
from tests.builders import evaluate, make_df

CLEANING_CASES = {
    "@bob Stand with #Ukraine! https://t.example/x": " stand with ukraine ",
    "@ann Hope &amp; #Peace2!": " hope peace2 ",
    "war😀peace now": "warpeace now",
    "Café 2022 snake_case m²": "café 2022 snake_case m²",
    "Київ 中文 ok": "київ ok",
    "A &amp; B &amp C&amp;D": "a b amp c",
    "a@b.example wrote": "a wrote",
    "HTTP://X.EXAMPLE hi": "http x example hi",
    "don't stop": "don t stop",
    "http://a.example\N{NO-BREAK SPACE}kept": " kept",
    "http:// @ &amp": "http amp",
    "&amp@ann x": " amp x",
    "ht😀tp://x @😀 y": "http x y",
    "ΟΔΟΣ İ": "οδος i\N{COMBINING DOT ABOVE}",
    "": "",
    None: None,
}


def remove_prefixed_tokens(text: str, *prefixes: str) -> str:
    tokens = ("".join(chars) for _, chars in groupby(text, str.isspace))
    cleaned_tokens = []
    for token in tokens:
        offsets = [token.index(prefix) for prefix in prefixes if prefix in token[:-1]]
        cleaned_tokens.append(token[: min(offsets, default=None)])
    return "".join(cleaned_tokens)


def reference_clean_text(text: str) -> str:
    """Apply the cleaning rules character by character, without regular expressions."""
    text = remove_prefixed_tokens(text, "http://", "https://")
    text = "".join(
        c for c in text if ord(c) < 0x24C2 and c not in "\u200d\u231a\u23cf\u23e9"
    )
    text = remove_prefixed_tokens(remove_prefixed_tokens(text, "@"), "&amp")
    runs = groupby(text, lambda c: c == "_" or unicodedata.category(c)[0] in "LN")
    return "".join("".join(run) if is_word else " " for is_word, run in runs).lower()


def assert_cleans(spark, expected: dict) -> None:
    posts_df = with_clean_text(
        make_df(spark, [(tweet,) for tweet in expected], "tweet string")
    )
    rows = posts_df.select(
        "tweet", "text", clean_text(F.col("tweet")).alias("nested")
    ).collect()
    assert {row.tweet: row.text for row in rows} == expected
    assert {row.tweet: row.nested for row in rows} == expected


def test_cleaning_examples(spark):
    assert_cleans(spark, CLEANING_CASES)


def test_cleaning_matches_reference_on_random_text(spark):
    fragments = [
        "http://",
        "https://",
        "@",
        "&amp",
        "ht",
        "tp://",
        "&a",
        "mp",
        *"AéЖ7_",
    ]
    fragments += [
        *" \t\n\r\x1c\x85\xa0\u2028\u3000\u200b\u200d\u231a\u2026\u24c1\u24c2\u0301$\\😀"
    ]
    rng = Random(0)
    texts = {
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    }
    assert_cleans(spark, {text: reference_clean_text(text) for text in texts})


def test_cleaning_matches_reference_on_unicode_3_2_characters(spark):
    characters = (chr(code_point) for code_point in range(0x3100))
    assigned_chars = [
        c for c in characters if unicodedata.ucd_3_2_0.category(c) != "Cn"
    ]
    assert_cleans(
        spark,
        {
            text: reference_clean_text(text)
            for text in (f"a{c}b @x{c}y" for c in assigned_chars)
        },
    )


def test_cleaning_does_not_truncate_long_text(spark):
    text = "Word, 😀 @ann " * 50_000 + "@" + "x" * 500_000 + " End"
    assert_cleans(spark, {text: "word " * 50_000 + "end"})


def test_hashtag_set_extracts_distinct_quoted_strings(spark):
    expected = {
        "['Peace', 'peace', '', 'a b']": ["peace", "a b"],
        "'a''b' 'open": ["a", "b"],
        "False": [],
        None: None,
    }
    assert evaluate(spark, hashtag_set, expected) == expected


@pytest.mark.parametrize(
    ("topics", "ukrainian_people", "putin_on_kyiv"),
    [(TOPIC_KEYWORDS, 1, 0), (TOPIC_KEYWORDS_AS_WRITTEN, 0, 2)],
)
def test_topic_is_assigned_when_exactly_one_keyword_list_matches(
    spark, topics, ukrainian_people, putin_on_kyiv
):
    expected = {
        "standwithukraine": 1,
        "prussian history": 2,
        "russia and ukraine": 0,
        "nice weather": 0,
        "ukrainian people": ukrainian_people,
        "putin on kyiv": putin_on_kyiv,
        None: 0,
    }
    assert (
        evaluate(spark, lambda text: classify_topic(text, topics), expected) == expected
    )


@pytest.mark.parametrize(
    ("topics", "expected"),
    [
        ({"x": ["a"]}, {"a": 1, "b": 0}),
        (
            {"x": ["a"], "y": ["b"], "z": ["c"]},
            {"a": 1, "b": 2, "c": 3, "ac": 0, "abc": 0, "": 0},
        ),
    ],
)
def test_classify_topic_supports_any_number_of_topics(spark, topics, expected):
    assert (
        evaluate(spark, lambda text: classify_topic(text, topics), expected) == expected
    )
