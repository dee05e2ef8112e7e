"""Term frequencies of cleaned posts, used to build word clouds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodatlas.functions.text import words
from moodatlas.operators.execution import with_column_once
from moodatlas.operators.lookups import lookup_side
from moodatlas.operators.ranking import top_k_per_group, with_position
from moodatlas.operators.word_lists import WordLists
from moodatlas.workspace import materialize

WORD_CLOUD_SIZE = 150


def explode_terms(posts: DataFrame, stop_words: WordLists) -> DataFrame:
    """Return one row per ``term`` occurrence in each post's ``text``, excluding stop words."""
    return stop_words.drop_listed(
        posts.withColumn("term", F.explode(words(F.col("text")))), "term"
    )


def count_terms(posts: DataFrame, stop_words: WordLists, *keys: str) -> DataFrame:
    """Count each term's occurrences as ``n``, grouped by ``keys``."""
    return (
        explode_terms(posts, stop_words)
        .groupBy(*keys, "term")
        .agg(F.count("*").alias("n"))
    )


def compute_term_statistics(
    posts: DataFrame, stop_words: WordLists, *keys: str
) -> DataFrame:
    """Compute term frequency ``n`` and document frequency ``n_posts`` per ``keys`` and term.

    For scored posts, also returns the mean ``sentiment`` of the posts containing the term. Each
    post's words are sorted and each term's first occurrence is flagged, so a single aggregation
    yields both counts without needing a post key.
    """
    exploded = with_column_once(
        posts, "_words", F.sort_array(words(F.col("text")))
    ).select("*", F.posexplode("_words").alias("_index", "term"))
    is_first = ~F.get("_words", F.col("_index") - 1).eqNullSafe(F.col("term"))
    agg_exprs = [F.count("*").alias("n"), F.count_if(is_first).alias("n_posts")]
    if "sentiment" in posts.columns:
        agg_exprs.append(F.avg(F.when(is_first, F.col("sentiment"))).alias("sentiment"))
    return (
        stop_words.drop_listed(exploded, "term").groupBy(*keys, "term").agg(*agg_exprs)
    )


def find_trending_terms(
    posts: DataFrame,
    stop_words: WordLists,
    n_days: int = 7,
    min_posts: int = 5,
    min_lift: int = 3,
) -> DataFrame:
    """Find terms that spike relative to the previous ``n_days``, per ``view`` and ``batch_date``.

    ``n`` and ``n_before`` count the posts containing a term on that day and in the lookback window.
    ``lift`` is the ratio of their shares of all posts, with add-one smoothing on both lookback
    counts so that it is defined for new terms. Days with an empty lookback window are omitted.
    ``sentiment`` is the mean score of the ``n`` posts.
    """
    # Words are never empty, so an empty sentinel term counts total posts in the same pass.
    term = F.explode(F.array_union(words(F.col("text")), F.array(F.lit(""))))
    counts = (
        stop_words.drop_listed(posts.withColumn("term", term), "term")
        .groupBy("view", "batch_date", "term")
        .agg(F.count("*").alias("n"), F.avg("sentiment").alias("sentiment"))
    )
    term_window = Window.partitionBy("view", "term").orderBy(F.unix_date("batch_date"))
    n_before = F.coalesce(
        F.sum("n").over(term_window.rangeBetween(-n_days, -1)), F.lit(0)
    )
    with_baseline = materialize(counts, "daily-terms").withColumn("n_before", n_before)
    post_totals = with_baseline.filter(
        (F.col("term") == "") & (F.col("n_before") > 0)
    ).select(
        "view",
        "batch_date",
        F.col("n").alias("posts"),
        F.col("n_before").alias("posts_before"),
    )
    # Cast to decimal because the product of two counts can overflow a bigint.
    numerator = F.col("n").cast("decimal(18, 0)") * (F.col("posts_before") + 1)
    denominator = (F.col("n_before") + 1).cast("decimal(18, 0)") * F.col("posts")
    lift = (numerator.cast("double") / denominator.cast("double")).alias("lift")
    return (
        with_baseline.filter((F.col("term") != "") & (F.col("n") >= min_posts))
        .join(lookup_side(post_totals), ["view", "batch_date"])
        .filter(numerator >= min_lift * denominator)
        .select("view", "batch_date", "term", "n", "n_before", lift, "sentiment")
    )


def _frequency_order() -> list[Column]:
    return [F.desc("n"), F.asc("term")]


def top_terms(counts: DataFrame, k: int = WORD_CLOUD_SIZE) -> DataFrame:
    """Return the ``k`` most frequent terms, with ``position`` and max-normalized ``weight``."""
    # Each task keeps a local top k for the limit, so this unpartitioned window sees at most k rows.
    rank_window = Window.orderBy(*_frequency_order())
    return (
        counts.orderBy(*_frequency_order())
        .limit(k)
        .select(
            F.row_number().over(rank_window).alias("position"),
            "term",
            "n",
            (F.col("n") / F.first("n").over(rank_window)).alias("weight"),
        )
    )


def top_terms_per_group(
    counts: DataFrame, keys: Sequence[str], k: int = WORD_CLOUD_SIZE
) -> DataFrame:
    """Return the ``k`` most frequent terms in each group, with their ``position``."""
    return top_k_per_group(counts, keys, _frequency_order(), k)


def _concat_texts(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repeat each ``text`` ``copies`` times and concatenate with spaces, in code-point order."""
    repeated_texts = F.transform(
        F.sort_array(F.collect_list(F.struct("text", "copies"))),
        lambda entry: F.array_join(
            F.array_repeat(entry.text, entry.copies.cast("int")), " "
        ),
    )
    return texts.groupBy(*keys).agg(
        F.sum("copies").alias("n_posts"),
        F.array_join(repeated_texts, " ").alias("corpus"),
    )


def _count_text_copies(posts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return posts.groupBy(*keys, "text").agg(F.count("*").alias("copies"))


def _chunk_copies(texts: DataFrame, max_copies: int) -> DataFrame:
    """Split each row into chunks of up to ``max_copies`` copies, with offset ``first_copy``."""
    copies = F.col("copies")
    offset = F.col("_before")
    step = F.lit(max_copies)
    chunk = {
        "first_copy": F.col("first_copy") + offset,
        "copies": F.least(copies - offset, step),
    }
    offsets = F.sequence(F.lit(0), copies - 1, step)
    return (
        texts.withColumn("_before", F.explode(offsets))
        .withColumns(chunk)
        .drop("_before")
    )


def corpus(posts: DataFrame, *keys: str) -> DataFrame:
    """Concatenate each group's sorted texts into one space-separated string.

    Each string is built by a single task and is limited to 2 GB. For groups that may be larger,
    use ``build_corpus_parts``, or ``count_terms`` if only the frequencies are needed.
    """
    return _concat_texts(_count_text_copies(posts, keys), keys)


def build_corpus_parts(
    posts: DataFrame, *keys: str, texts_per_part: int = 1000, copies_per_text: int = 20
) -> DataFrame:
    """Build the ``corpus`` in parts of bounded size, for groups of any size.

    Each part has up to ``texts_per_part`` entries of up to ``copies_per_text`` identical texts.
    Concatenating a group's parts with spaces, ordered by ``part``, reproduces its full corpus.
    """
    text_counts = _count_text_copies(posts, keys).withColumn("first_copy", F.lit(0))
    # Chunk in two stages so that exploding a heavily duplicated text is spread across many tasks.
    blocks = _chunk_copies(text_counts, copies_per_text * texts_per_part).hint(
        "rebalance"
    )
    entries = _chunk_copies(materialize(blocks, "texts"), copies_per_text)
    numbered = with_position(entries, keys, [F.asc("text"), F.asc("first_copy")])
    part = F.ceil(F.col("position") / texts_per_part)
    return _concat_texts(numbered.withColumn("part", part), (*keys, "part"))
