"""Count word cloud terms: unigrams, merged with their plurals, and two-word phrases.

Phrases are detected with the log-likelihood ratio of Dunning, "Accurate Methods for the Statistics
of Surprise and Coincidence" (1993).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodatlas.functions.text import words
from moodatlas.operators.execution import with_column_once
from moodatlas.operators.word_lists import WordLists
from moodatlas.workspace import materialize

MIN_PHRASE_COUNT = 3
MIN_LIKELIHOOD_RATIO = 30.0
# With billions of words even a very weak association is significant, so a phrase must also be
# this many times as frequent as expected by chance.
MIN_LIFT = 2.0


def count_words_and_phrases(
    posts: DataFrame, stop_words: WordLists, min_ratio: float = MIN_LIKELIHOOD_RATIO
) -> DataFrame:
    """Return the count ``n`` of each ``term``, which is a word or a two-word phrase.

    Stop words and numbers are excluded, and phrases never span them or cross post boundaries. A
    plural is merged into its singular if that also occurs. A phrase's count is subtracted from
    both of its words, and words with no remaining occurrences are dropped.

    The posts are scanned once to count bigrams. Everything else is derived from those counts.
    """
    bigrams = materialize(_count_bigrams(posts, stop_words), "neighbours")
    by_stem = bigrams.groupBy(_stem("term").alias("stem"))
    unigrams = materialize(
        by_stem.agg(F.min("term").alias("term"), F.sum("n").alias("n")), "words"
    )
    phrases = _select_phrases(
        _candidate_bigrams(bigrams, stop_words), unigrams, min_ratio
    )
    n = F.col("n")
    phrase = F.concat_ws(" ", "head_term", "tail_term")
    count_deltas = F.create_map(phrase, n, "head_term", -n, "tail_term", -n)
    return (
        unigrams.drop("stem")
        .unionByName(phrases.select(F.explode(count_deltas).alias("term", "n")))
        .groupBy("term")
        .agg(F.sum("n").alias("n"))
        .filter(n > 0)
    )


def _stem(column: str) -> Column:
    return F.regexp_replace(column, r"(?<=[^s])s\z", "")


def _is_word(column: str) -> Column:
    return F.col(column).rlike("[^0-9]")


def _count_bigrams(posts: DataFrame, stop_words: WordLists) -> DataFrame:
    """Count each (``term``, ``next_term``) pair. ``next_term`` is null at the end of a post."""
    tokens = with_column_once(posts, "_words", words(F.col("text"))).select(
        "_words", F.posexplode("_words").alias("_index", "term")
    )
    return (
        stop_words.drop_listed(tokens, "term")
        .filter(_is_word("term"))
        .groupBy("term", F.get("_words", F.col("_index") + 1).alias("next_term"))
        .agg(F.count("*").alias("n"))
    )


def _candidate_bigrams(bigrams: DataFrame, stop_words: WordLists) -> DataFrame:
    """Return bigrams of two different stems, ``head`` and ``tail``, that meet the minimum count."""
    return (
        stop_words.drop_listed(bigrams.filter(_is_word("next_term")), "next_term")
        .groupBy(_stem("term").alias("head"), _stem("next_term").alias("tail"))
        .agg(F.sum("n").alias("n"))
        .filter((F.col("n") >= MIN_PHRASE_COUNT) & (F.col("head") != F.col("tail")))
    )


def _select_phrases(
    bigrams: DataFrame, unigrams: DataFrame, min_ratio: float
) -> DataFrame:
    total = F.lit(float(unigrams.agg(F.sum("n")).first()[0] or 0))
    n_bigram, n_head, n_tail = (
        F.col(name).cast("double") for name in ("n", "n_head", "n_tail")
    )
    return (
        bigrams.join(unigrams.toDF("head", "head_term", "n_head"), "head")
        .join(unigrams.toDF("tail", "tail_term", "n_tail"), "tail")
        .filter(n_bigram * total >= MIN_LIFT * n_head * n_tail)
        .filter(_likelihood_ratio(n_bigram, n_head, n_tail, total) >= min_ratio)
    )


def _likelihood_ratio(
    n_bigram: Column, n_head: Column, n_tail: Column, total: Column
) -> Column:
    """Compute the G statistic for independence from a bigram's 2x2 contingency table."""
    cells = (
        (n_bigram, n_head * n_tail),
        (n_head - n_bigram, n_head * (total - n_tail)),
        (n_tail - n_bigram, (total - n_head) * n_tail),
        (total - n_head - n_tail + n_bigram, (total - n_head) * (total - n_tail)),
    )
    return 2 * sum(
        F.when(
            observed > 0, observed * F.log(observed * total / marginal_product)
        ).otherwise(0.0)
        for observed, marginal_product in cells
    )
