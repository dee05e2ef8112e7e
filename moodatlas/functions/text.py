"""Text cleaning, tokenization and hashtag extraction for posts."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns removed or collapsed during cleaning. URLs, mentions and entities extend to the next
# Unicode whitespace. The emoji class covers four individual code points and everything from U+24C2
# up, which includes CJK scripts.
_NON_WHITESPACE = r"[^\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+"
URL = f"https?://{_NON_WHITESPACE}"
EMOJI = r"[\x{200D}\x{231A}\x{23CF}\x{23E9}\x{24C2}-\x{10FFFF}]"
MENTION = f"@{_NON_WHITESPACE}"
AMPERSAND_ENTITY = f"&amp{_NON_WHITESPACE}"
NON_WORD = r"[\W&&[^\p{L}\p{N}]]+"


def strip_urls(text: Column) -> Column:
    """Remove URLs with a lowercase ``http`` or ``https`` scheme."""
    return F.regexp_replace(text, URL, "")


def strip_emoji(text: Column) -> Column:
    """Remove emoji without inserting a separator."""
    # Matching runs of non-emoji text is three times as fast as testing each character.
    return F.regexp_replace(text, r"([\x00-\x{200C}]*)" + EMOJI + "*", "$1")


def strip_mentions(text: Column) -> Column:
    """Remove ``@`` mentions, including those that start mid-word."""
    return F.regexp_replace(text, MENTION, "")


def strip_amp(text: Column) -> Column:
    """Remove HTML ampersand entities and any text up to the next whitespace."""
    return F.regexp_replace(text, AMPERSAND_ENTITY, "")


def collapse_nonword(text: Column) -> Column:
    """Replace each run of characters other than letters, numbers and ``_`` with one space."""
    return F.regexp_replace(text, NON_WORD, " ")


def _has_non_ascii(text: Column) -> Column:
    return F.length(text) != F.octet_length(text)


class CleaningStep(NamedTuple):
    """A text transformation with an optional cheap pre-check that is false only for no-ops."""

    name: str
    rewrite: Callable[[Column], Column]
    may_apply: Callable[[Column], Column] | None = None

    def apply(self, text: Column) -> Column:
        """Apply the step to a plain column reference, skipping values that fail the pre-check."""
        if self.may_apply is None:
            return self.rewrite(text)
        return F.when(self.may_apply(text), self.rewrite(text)).otherwise(text)


CLEANING_STEPS = (
    CleaningStep("strip_urls", strip_urls, lambda text: text.contains("://")),
    CleaningStep("strip_emoji", strip_emoji, _has_non_ascii),
    CleaningStep("strip_mentions", strip_mentions, lambda text: text.contains("@")),
    CleaningStep("strip_amp", strip_amp, lambda text: text.contains("&amp")),
    CleaningStep("collapse_nonword", collapse_nonword),
    CleaningStep("lowercase", F.lower),
)


def clean_text(text: Column) -> Column:
    """Apply all cleaning steps in order as one expression, without trimming. Nulls are preserved.

    For whole tables, ``operators.cleaning.with_clean_text`` gives the same result faster.
    """
    for step in CLEANING_STEPS:
        text = step.rewrite(text)
    return text


def words(text: Column) -> Column:
    """Split cleaned text on spaces into non-empty tokens, keeping duplicates."""
    return F.array_remove(F.split(text, " "), "")


def hashtag_set(hashtags: Column) -> Column:
    """Extract distinct lowercase tags from a stringified list such as ``['Peace', 'news']``."""
    tags = F.regexp_extract_all(hashtags, F.lit("'([^']*)'"), 1)
    return F.array_distinct(
        F.transform(F.array_remove(tags, ""), lambda tag: F.lower(tag))
    )
