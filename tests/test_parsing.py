"""Tests for row predicates and for date, number and file name parsing."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from moodatlas.functions import dates, numbers, predicates
from moodatlas.functions.file_names import batch_name, file_keys
from moodatlas.session import temporary_settings
from moodatlas.study import FEED_KEYWORDS
from tests.builders import evaluate

DAY = date(2022, 3, 5)


@pytest.mark.parametrize(
    ("test", "passing", "failing"),
    [
        (
            predicates.is_place,
            ["Argentina", "United States", "FALSE", "Z"],
            ["False", "Falsetto", "argentina", "Åland", " Chile", "[]", "@", ""],
        ),
        (
            lambda tweet: predicates.has_min_tokens(tweet, 3),
            ["a b c", "a b ", "a  b", "  "],
            ["a b", "a\tb\tc", " ", ""],
        ),
        (lambda tweet: predicates.has_min_tokens(tweet, 1), ["a", ""], []),
        (
            predicates.is_time_of_day,
            ["23:59:59", "1:2:3", "00:00:00"],
            [
                "24:00:00",
                "12:00",
                "12:00:60",
                "12:00:00\n",
                " 1:2:3",
                "001:2:3",
                "promoted",
            ],
        ),
    ],
    ids=["place", "three pieces", "one piece", "time of day"],
)
def test_predicates(spark, test, passing, failing):
    results = evaluate(spark, test, [*passing, *failing, None])
    assert {text for text, passed in results.items() if passed} == set(passing)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("parse", "accepted", "refused"),
    [
        (
            dates.parse_date,
            {"2022-03-05": DAY, "2024-02-29": date(2024, 2, 29)},
            [
                "2022-02-30",
                "2022-3-5",
                "2022-03-05 ",
                "2022-03-05\n",
                "2022-03-05T1",
                "0000-01-01",
            ],
        ),
        (
            dates.leading_date,
            {"2022-03-05": DAY, "2022-03-05T23:59:59.000-11:00": DAY},
            ["2022-03", "Chile"],
        ),
        (
            numbers.parse_id,
            {"007": 7, str(2**63 - 1): 2**63 - 1},
            [str(2**63), "4.0e+12", "-1", "+1", " 1", "1.0", "١"],
        ),
        (
            numbers.parse_count,
            {"3": 3, "3.0": 3},
            ["3.00", "3.5", ".0", "1.2K", "-3", str(2**63)],
        ),
        (
            numbers.parse_finite,
            {"0.25": 0.25, " 3.0E-4 ": 0.0003, "-.5": -0.5, "+2.": 2.0},
            ["NaN", "Infinity", "1e999", "1d", "0x1p0", "n/a", ".", "1\n"],
        ),
    ],
    ids=["date", "leading date", "id", "count", "finite number"],
)
def test_parsers_return_null_for_invalid_input(spark, ansi, parse, accepted, refused):
    expected = accepted | dict.fromkeys([*refused, "", None])
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, parse, expected) == expected


@pytest.mark.parametrize("zone", ["Pacific/Kiritimati", "America/Los_Angeles"])
def test_date_formats_ignore_session_time_zone(spark, zone):
    def format_date(text):
        day = dates.parse_date(text)
        return F.struct(
            dates.date_label(day), dates.iso_midnight(day), dates.week_start(day)
        )

    with temporary_settings(spark, {"spark.sql.session.timeZone": zone}):
        actual = evaluate(spark, format_date, ["2022-03-05"])
    assert actual == {
        "2022-03-05": ("05 Mar", "2022-03-05T00:00:00.000Z", date(2022, 2, 28))
    }


def test_file_keys(spark):
    batch_keys_by_path = {
        "a/russia_Sri Lanka_2022-03-05_tweets.csv": (
            "country",
            "russia",
            "Sri Lanka",
            None,
        ),
        "ukraine_A+B_San_José %_2022-03-05_tweets.csv": (
            "city",
            "ukraine",
            "A+B",
            "San_José %",
        ),
    }
    unmatched_paths = [
        "russia_Chile_2022-02-30_tweets.csv",
        "Russia_Chile_2022-03-05_tweets.csv",
        "russia__2022-03-05_tweets.csv",
        "russia_Chile__2022-03-05_tweets.csv",
        "russia_Chile_2022-03-05_tweets.csv/notes.txt",
        "Chile_2022-03-05_tweets.csv",
    ]
    expected = {path: (*keys, DAY) for path, keys in batch_keys_by_path.items()}
    expected |= dict.fromkeys(unmatched_paths, ("other", None, None, None, None))

    def extract_keys(path):
        return F.struct(*file_keys(path, FEED_KEYWORDS).values())

    assert evaluate(spark, extract_keys, expected) == expected


def test_batch_name_is_the_inverse_of_file_keys(spark):
    def rebuild_name(name):
        keys = file_keys(name, FEED_KEYWORDS)
        return batch_name(
            keys["feed"], keys["country"], keys["city"], keys["batch_date"]
        )

    names = [
        "russia_Niger_2022-03-05_tweets.csv",
        "ukraine_Chile_San_José_2022-03-05_tweets.csv",
    ]
    assert evaluate(spark, rebuild_name, names) == dict(zip(names, names))
