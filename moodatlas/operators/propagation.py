"""Label propagation on the text-term graph, to find sentiment words missing from a lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodatlas.functions.text import words
from moodatlas.operators.lookups import lookup_side
from moodatlas.operators.word_lists import StopWords
from moodatlas.scoring import NEUTRAL_SCORE
from moodatlas.scoring.lexicon import build_polarity_lists
from moodatlas.workspace import materialize

MAX_COMMON_TERMS = 1_000_000
_ITERATIONS_PER_CHECKPOINT = 5


def propagate_polarity(
    posts: DataFrame,
    lexicon: DataFrame,
    stop_words: StopWords,
    iterations: int = 10,
    max_common_terms: int = MAX_COMMON_TERMS,
) -> DataFrame:
    """Return each unlabeled ``term`` with its distinct text count ``n_texts`` and a ``score``.

    Terms with a single polarity in the lexicon are seeds, clamped to 1 or 0. All others are
    unlabeled and start neutral. Each iteration sets a text's score to the mean of its terms, then
    an unlabeled term's score to the mean of its texts.

    A term is common if it accounts for at least ``1 / max_common_terms`` of all text-term edges.
    At most ``max_common_terms`` terms can qualify, so their scores are broadcast and their edges,
    the vast majority, need no shuffle. Only the edges of rare terms are shuffled, and no rare term
    is a hot key.
    """
    texts = materialize(_extract_text_terms(posts, lexicon, stop_words), "texts")
    text_terms = texts.withColumn("term", F.explode("free_terms")).drop("free_terms")
    counts = text_terms.groupBy("term").agg(F.count("*").alias("n_texts"))
    terms = materialize(
        counts.withColumn("term_id", F.monotonically_increasing_id()), "terms"
    )
    n_terms, n_edges = terms.agg(F.count("*"), F.sum("n_texts")).first()
    has_rare = n_terms > max_common_terms
    min_common_texts = n_edges / max_common_terms if has_rare else 0
    terms = terms.withColumn("is_common", F.col("n_texts") >= min_common_texts)

    edges = text_terms.join(lookup_side(terms.filter("is_common")), "term")
    if has_rare:
        edges = edges.unionByName(
            text_terms.join(terms.filter("NOT is_common"), "term")
        )
    edges = (
        edges.drop("term", "n_texts")
        .repartition("text_id")
        .sortWithinPartitions("text_id")
    )

    scores = terms.select("term_id", "is_common", F.lit(NEUTRAL_SCORE).alias("score"))
    edges.persist()
    try:
        for remaining in reversed(range(iterations)):
            scores = _update_scores(edges, scores, has_rare)
            if has_rare or remaining % _ITERATIONS_PER_CHECKPOINT == 0:
                scores = materialize(scores, "term-scores")
    finally:
        edges.unpersist()
    return terms.join(scores, "term_id").select("term", "n_texts", "score")


def _extract_text_terms(
    posts: DataFrame, lexicon: DataFrame, stop_words: StopWords
) -> DataFrame:
    """Return each distinct text's unlabeled terms, total term count and sum of seed scores."""
    texts = posts.select("text").distinct().select(words(F.col("text")).alias("words"))
    terms = stop_words.with_matches(texts, "words").select(
        F.array_except("words", "stop_words").alias("terms")
    )
    positive_seeds = F.array_except("positive_words", "negative_words")
    negative_seeds = F.array_except("negative_words", "positive_words")
    with_polarity = build_polarity_lists(lexicon).with_matches(terms, "terms")
    return with_polarity.select(
        F.monotonically_increasing_id().alias("text_id"),
        F.array_except("terms", F.concat(positive_seeds, negative_seeds)).alias(
            "free_terms"
        ),
        F.size("terms").alias("n_terms"),
        F.size(positive_seeds).alias("held_sum"),
    )


def _update_scores(edges: DataFrame, scores: DataFrame, has_rare: bool) -> DataFrame:
    """Run one iteration. ``edges`` is partitioned and sorted by text, so sums by text are local."""
    common_scores = F.broadcast(scores.filter("is_common").drop("is_common"))
    scored_edges = edges.join(common_scores, "term_id", "left")
    score_sum = F.sum(F.zeroifnull("score")).over(Window.partitionBy("text_id"))
    if has_rare:
        rare_sums = (
            edges.filter("NOT is_common")
            .join(scores, "term_id")
            .groupBy("text_id")
            .agg(F.sum("score").alias("rare_sum"))
        )
        scored_edges = scored_edges.join(rare_sums, "text_id", "left")
        score_sum += F.zeroifnull("rare_sum")
    return (
        scored_edges.withColumn(
            "text_value", (F.col("held_sum") + score_sum) / F.col("n_terms")
        )
        .groupBy("term_id", "is_common")
        .agg(F.avg("text_value").alias("score"))
    )
