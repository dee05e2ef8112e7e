"""Vocabulary jobs: word clouds, corpora, themes, and keyword and lexicon suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodatlas.operators import terms, themes
from moodatlas.operators.aggregates import explode_views, mean_sentiment
from moodatlas.operators.campaigns import find_copy_paste_campaigns
from moodatlas.operators.phrases import count_words_and_phrases
from moodatlas.operators.propagation import propagate_polarity
from moodatlas.operators.tag_graph import find_reachable_tags
from moodatlas.operators.terms import WORD_CLOUD_SIZE
from moodatlas.operators.word_lists import StopWords
from moodatlas.plans.inputs import load_filtered_texts, scored_posts, stop_words
from moodatlas.scoring import Scorer
from moodatlas.sources.tables import load_table
from moodatlas.study import DEFAULT_STUDY, Study


def term_counts(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute term and document frequencies for the cleaned posts, excluding stop words."""
    return terms.compute_term_statistics(
        load_filtered_texts(spark, data_dir, study), stop_words(spark, data_dir)
    )


def word_cloud_terms(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = WORD_CLOUD_SIZE,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Return the most frequent terms for a word cloud, weighted relative to the top term."""
    counts = terms.count_terms(
        load_filtered_texts(spark, data_dir, study), stop_words(spark, data_dir)
    )
    return terms.top_terms(counts, size)


def word_cloud_phrases(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = WORD_CLOUD_SIZE,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Return word cloud terms and collocations, merging plurals and excluding numbers."""
    posts = load_filtered_texts(spark, data_dir, study)
    return terms.top_terms(
        count_words_and_phrases(posts, stop_words(spark, data_dir)), size
    )


def top_terms_by_country(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = WORD_CLOUD_SIZE,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Return the top terms per view and country, with the mean sentiment of each term's posts."""
    group_keys = ("view", "location")
    posts = explode_views(scored_posts(spark, data_dir, study), study)
    counts = terms.compute_term_statistics(
        posts, stop_words(spark, data_dir), *group_keys
    )
    ranked_terms = terms.top_terms_per_group(counts, group_keys, size)
    return ranked_terms.select(*group_keys, "position", "term", "n", "sentiment")


def trending_terms(
    spark: SparkSession,
    data_dir: str,
    *,
    n_days: int = 7,
    min_posts: int = 5,
    min_lift: int = 3,
    study: Study = DEFAULT_STUDY,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Find each day's trending terms relative to the previous ``n_days``, with their sentiment."""
    posts = explode_views(scored_posts(spark, data_dir, study, scorer), study)
    return terms.find_trending_terms(
        posts, stop_words(spark, data_dir), n_days, min_posts, min_lift
    )


def find_pasted_campaigns(
    spark: SparkSession,
    data_dir: str,
    *,
    min_accounts: int = 5,
    min_words: int = 3,
    study: Study = DEFAULT_STUDY,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Find messages copied across many accounts and their effect on each country's sentiment."""
    return find_copy_paste_campaigns(
        scored_posts(spark, data_dir, study, scorer), min_accounts, min_words
    )


def country_day_corpus(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Concatenate the cleaned posts into one string per country and day, for word cloud tools.

    Use ``country_day_corpus_parts`` if a day may be too large for a single string.
    """
    return terms.corpus(load_filtered_texts(spark, data_dir, study), "location", "date")


def country_day_corpus_parts(
    spark: SparkSession,
    data_dir: str,
    *,
    texts_per_part: int = 100,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Return the corpus for each country and day, split into numbered parts of bounded size."""
    posts = load_filtered_texts(spark, data_dir, study)
    return terms.build_corpus_parts(
        posts, "location", "date", texts_per_part=texts_per_part
    )


def expand_topic_hashtags(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Suggest search keywords by traversing the co-occurrence graph from each topic's hashtags."""
    return find_reachable_tags(load_table(spark, data_dir, "country_posts"), study)


def propagate_lexicon(
    spark: SparkSession,
    data_dir: str,
    *,
    iterations: int = 10,
    min_texts: int = 5,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Suggest lexicon entries by propagating known polarities through posts that share terms.

    Terms in fewer than ``min_texts`` texts are used in propagation but excluded from the output.
    """
    scores = propagate_polarity(
        load_filtered_texts(spark, data_dir, study),
        load_table(spark, data_dir, "lexicon"),
        stop_words(spark, data_dir),
        iterations,
    )
    return scores.filter(F.col("n_texts") >= min_texts)


def discover_themes(
    spark: SparkSession,
    data_dir: str,
    *,
    n_themes: int = 8,
    n_buckets: int = themes.WORD_BUCKETS,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Learn the themes within each topic and return their top words, daily volume and sentiment.

    Lexicon terms are treated as stop words so that themes reflect subject rather than sentiment.
    All other words are hashed into ``n_buckets``. Posts that match no theme are assigned theme 0.
    """
    sentiment_terms = (
        load_table(spark, data_dir, "lexicon")
        .filter(F.col("polarity") != 0)
        .select("term")
    )
    excluded_words = StopWords(
        load_table(spark, data_dir, "stop_words").union(sentiment_terms)
    )
    posts = themes.with_subject_words(
        scored_posts(spark, data_dir, study), excluded_words, study
    )
    texts = themes.distinct_texts(posts)
    model = themes.train_theme_model(texts, n_themes, study, n_buckets)
    daily_sentiment = mean_sentiment(
        model.with_theme(posts), "topic", "theme", "batch_date"
    )
    return daily_sentiment.join(
        model.leading_words(texts), ["topic", "theme"], "left"
    ).select("topic", "theme", "leading_words", "batch_date", "count", "sentiment")
