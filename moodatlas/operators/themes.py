"""Theme discovery within each keyword topic by clustering posts on their subject words."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodatlas.functions.text import words
from moodatlas.functions.topics import contains_any
from moodatlas.operators.mixture import Mixture, fit_mixture, word_indices
from moodatlas.operators.ranking import top_k_per_group
from moodatlas.operators.word_lists import StopWords
from moodatlas.study import DEFAULT_STUDY, Study
from moodatlas.workspace import materialize

# Number of feature-hashing buckets, which bounds the model size regardless of vocabulary size.
WORD_BUCKETS = 1 << 16
_TOP_WORDS_PER_THEME = 10


def with_subject_words(
    posts: DataFrame, stop_words: StopWords, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Add ``subject_words``: a text's distinct words, excluding stop words and topic keywords."""
    keywords = list(chain.from_iterable(study.topics.values()))
    tokenized = stop_words.with_matches(
        posts.withColumn("_words", words(F.col("text"))), "_words"
    )
    content_words = F.array_except("_words", "stop_words")
    subject_words = F.filter(content_words, lambda word: ~contains_any(word, keywords))
    return tokenized.select(*posts.columns, subject_words.alias("subject_words"))


def _hash_word_buckets(n_buckets: int) -> Column:
    return F.transform(
        "subject_words", lambda word: F.pmod(F.hash(word), F.lit(n_buckets))
    )


@dataclass(frozen=True)
class ThemeModel:
    """Per-topic themes, as distributions over the ``shared`` subset of the hash buckets."""

    n_buckets: int
    shared: list[int]
    mixture: Mixture

    def with_theme(self, posts: DataFrame) -> DataFrame:
        """Add each post's 1-based ``theme`` within its ``topic``, or 0 if none clearly matches."""
        indices = word_indices(_hash_word_buckets(self.n_buckets), self.shared)
        return posts.withColumn(
            "theme", self.mixture.cluster(F.col("topic"), indices) + 1
        )

    def leading_words(self, texts: DataFrame) -> DataFrame:
        """Return each theme's ``leading_words``: words frequent in the theme and rare elsewhere."""
        keys, n = ["topic", "theme"], F.col("count")
        terms = self.with_theme(texts).select(
            *keys, F.explode("subject_words").alias("term")
        )
        salience = F.pow(n, 2) / F.sum(n).over(Window.partitionBy("topic", "term"))
        scored = terms.groupBy(*keys, "term").count().withColumn("salience", salience)
        order = [F.desc("salience"), F.asc("term")]
        top_words = top_k_per_group(
            scored.filter("theme > 0"), keys, order, _TOP_WORDS_PER_THEME
        )
        sorted_words = F.sort_array(F.collect_list(F.struct("position", "term")))
        label = F.array_join(sorted_words["term"], " ")
        return top_words.groupBy(*keys).agg(label.alias("leading_words"))


def distinct_texts(posts: DataFrame) -> DataFrame:
    """Return ``topic`` and ``subject_words`` per distinct text, so duplicates form no theme."""
    deduplicated = posts.select("topic", "text", "subject_words").distinct()
    return materialize(deduplicated.drop("text"), "texts")


def train_theme_model(
    texts: DataFrame,
    n_themes: int,
    study: Study = DEFAULT_STUDY,
    n_buckets: int = WORD_BUCKETS,
    seed: int = 0,
) -> ThemeModel:
    """Fit ``n_themes`` themes per topic on the full vocabulary of ``distinct_texts``.

    Buckets that occur in only one text cannot relate it to other texts, so they get no weights.
    """
    buckets = texts.select(
        F.explode(F.array_distinct(_hash_word_buckets(n_buckets))).alias("bucket")
    )
    shared_counts = buckets.groupBy("bucket").count().filter(F.col("count") > 1)
    shared = sorted(shared_counts.toArrow()["bucket"].to_pylist())
    indices = word_indices(_hash_word_buckets(n_buckets), shared)
    indexed = texts.select(F.col("topic").alias("group"), indices.alias("words"))
    n_topics = len(study.topics) + 1
    mixture = fit_mixture(
        materialize(indexed, "words"), n_topics, len(shared), n_themes, seed
    )
    return ThemeModel(n_buckets, shared, mixture)
