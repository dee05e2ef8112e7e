"""Keyword-based topic classification and the mapping from topics to published views."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodatlas.study import GENERAL_TOPIC, OVERALL, Study


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Check whether ``text`` contains any keyword as a substring. Null text returns false."""
    found = reduce(
        operator.or_, (text.contains(keyword) for keyword in keywords), F.lit(False)
    )
    return F.coalesce(found, F.lit(False))


def exclusive_topic(topic_flags: Sequence[Column]) -> Column:
    """Return the 1-based index of the only true flag, or the general topic for zero or several."""
    n_matches = reduce(operator.add, (flag.cast("int") for flag in topic_flags))
    code = F.when(n_matches != 1, GENERAL_TOPIC)
    for index, flag in enumerate(topic_flags[:-1], start=1):
        code = code.when(flag, index)
    return code.otherwise(len(topic_flags))


def classify_topic(text: Column, topics: Mapping[str, Sequence[str]]) -> Column:
    """Classify cleaned text by topic. Multi-topic text is ambiguous and gets the general topic."""
    return exclusive_topic(
        [contains_any(text, keywords) for keywords in topics.values()]
    )


def views_for_topic(topic: Column, study: Study) -> Column:
    """Return the array of views a post belongs to: the overall view and its topic view, if any."""
    views = F.when(topic == GENERAL_TOPIC, F.array(F.lit(OVERALL)))
    for name, code in study.topic_codes.items():
        views = views.when(topic == code, F.array(F.lit(OVERALL), F.lit(name)))
    return views


def view_name(view: Column) -> Column:
    """Return the dashboard display name for a view."""
    return F.initcap(view)


def view_title(view: Column) -> Column:
    """Return the chart title for a view."""
    return F.when(view == OVERALL, "Overall sentiment per country over time").otherwise(
        F.format_string("Sentiment against %s per country over time", view_name(view))
    )
