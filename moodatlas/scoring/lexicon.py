"""The default scorer, based on counts of positive and negative lexicon words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodatlas.operators.word_lists import MAX_INLINE_WORDS, WordLists


def build_polarity_lists(
    lexicon: DataFrame, max_inline_words: int = MAX_INLINE_WORDS
) -> WordLists:
    """Split a lexicon into ``positive_words`` and ``negative_words``. A term may appear in both."""
    polarity = F.col("polarity")
    predicates = {"positive_words": polarity > 0, "negative_words": polarity < 0}
    return WordLists(
        lexicon.withColumnRenamed("term", "word"), predicates, max_inline_words
    )


class LexiconScorer:
    """Scores ``text`` as ``(n_positive + 1) / (n_positive + n_negative + 2)``.

    This is the Laplace-smoothed share of positive words, so a text with no sentiment words is
    neutral. Terms are matched exactly. Null text produces null counts and a null score.
    """

    def __init__(
        self, lexicon: DataFrame, max_inline_words: int = MAX_INLINE_WORDS
    ) -> None:
        self._lists = build_polarity_lists(lexicon, max_inline_words)

    def __call__(self, posts: DataFrame) -> DataFrame:
        tokenized = posts.withColumn("_words", F.split("text", " "))
        n_positive = F.array_size("positive_words")
        n_negative = F.array_size("negative_words")
        return self._lists.with_matches(tokenized, "_words").select(
            *posts.columns,
            n_positive.alias("n_positive"),
            n_negative.alias("n_negative"),
            ((n_positive + 1) / (n_positive + n_negative + 2)).alias("sentiment"),
        )
