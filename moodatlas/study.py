"""Study configuration: language, search feeds, topics and excluded dates."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta

OVERALL = "overall"
GENERAL_TOPIC = 0

# The collector's search phrases for each feed. "ukranian" is a common misspelling.
FEED_KEYWORDS = {
    "ukraine": (
        "ukraine",
        "kiev",
        "ukranians",
        "kyiv",
        "zelensky",
        "ukranian forces",
        "ukranian army",
        "ukranian government",
    ),
    "russia": (
        "russia",
        "russian",
        "russian forces",
        "russian army",
        "putin",
        "russian government",
        "russian federation",
    ),
}

# Substrings matched against the cleaned text to assign a topic.
TOPIC_KEYWORDS = {
    "ukraine": ("ukraine", "kiev", "ukranian", "ukrainian", "kyiv", "zelensky"),
    "russia": ("russia", "putin"),
}

# The original lists, in which two keywords are concatenated. Kept to reproduce earlier results.
TOPIC_KEYWORDS_AS_WRITTEN = {
    "ukraine": ("ukraine", "kiev", "ukranian", "ukrainiankyiv", "zelensky"),
    "russia": ("russia", "putin"),
}

# Default run date and last date included in charts.
DEFAULT_RUN_DATE = date(2022, 3, 26)
DEFAULT_CUTOFF = date(2022, 3, 20)

_NAME_PATTERN = re.compile(r"[a-z][a-z0-9]*")


@dataclass(frozen=True)
class Study:
    """Configuration shared by all jobs.

    Attributes:
        language: the exact language code of the posts to search for and score.
        feeds: the search phrases for each feed. A feed identifies why a post was fetched.
        topics: the keywords for each topic. A topic identifies what a post is about. Topics are
            numbered from 1 in this order, and each has a view with the same name.
        excluded_dates: batch dates with known bad data, which are neither ingested nor scored.
        min_pieces: the minimum number of space-separated tokens a raw text needs to be scored.
    """

    language: str = "en"
    feeds: Mapping[str, Sequence[str]] = field(default_factory=FEED_KEYWORDS.copy)
    topics: Mapping[str, Sequence[str]] = field(default_factory=TOPIC_KEYWORDS.copy)
    excluded_dates: Sequence[date] = (date(2022, 3, 3),)
    min_pieces: int = 3

    def __post_init__(self) -> None:
        if not self.feeds or not self.topics:
            raise ValueError("a study needs at least one feed and one topic")
        for name, keywords in (*self.feeds.items(), *self.topics.items()):
            if name == OVERALL or not _NAME_PATTERN.fullmatch(name):
                raise ValueError(
                    f"{name!r} cannot name a feed or topic: names become parts of file and table "
                    f"names, so they must be lower-case letters and digits, and not {OVERALL!r}"
                )
            if isinstance(keywords, str) or not keywords:
                raise ValueError(f"{name!r} needs a list of keywords")
            if not all(keyword and keyword == keyword.lower() for keyword in keywords):
                raise ValueError(
                    f"the keywords of {name!r} must be lower case and not empty"
                )

    @property
    def views(self) -> tuple[str, ...]:
        """The published view names: the overall view, followed by one per topic."""
        return (OVERALL, *self.topics)

    @property
    def topic_codes(self) -> dict[str, int]:
        """A mapping from topic name to numeric code."""
        return {name: code for code, name in enumerate(self.topics, start=1)}

    @classmethod
    def from_json(cls, text: str) -> Study:
        """Parse a study from a JSON object, using defaults for omitted attributes."""
        settings = json.loads(text)
        if "excluded_dates" in settings:
            settings["excluded_dates"] = tuple(
                map(date.fromisoformat, settings["excluded_dates"])
            )
        return cls(**settings)


DEFAULT_STUDY = Study()


def day_before(run_date: date) -> date:
    """Return the date a run processes: the last complete UTC day before it started."""
    return run_date - timedelta(days=1)
