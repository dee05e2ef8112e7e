"""Detect copy-paste campaigns and measure their effect on each location's sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodatlas.operators.aggregates import score_totals
from moodatlas.operators.lookups import lookup_side
from moodatlas.workspace import materialize


def find_copy_paste_campaigns(
    scored: DataFrame, min_accounts: int = 5, min_words: int = 3
) -> DataFrame:
    """Return each campaign's reach and post share by location, and sentiment with and without it.

    A campaign is a cleaned text of at least ``min_words`` words posted by at least ``min_accounts``
    distinct usernames (case-insensitive). Posts are scored once, then prefiltered by message hash,
    so only candidate texts are shuffled for exact comparison.
    """
    message = F.trim("text")
    posts = scored.select(
        F.when(F.size(F.split(message, " ")) >= min_words, message).alias("message"),
        F.lower("username").alias("account"),
        "location",
        "batch_date",
        "sentiment",
    )
    posts = materialize(
        posts.withColumn("message_hash", F.xxhash64("message")), "messages"
    )

    def find_campaign_keys(df: DataFrame, key: str) -> DataFrame:
        account_counts = df.groupBy(key).agg(
            F.count_distinct("account").alias("n_accounts")
        )
        campaign_keys = account_counts.filter(F.col("n_accounts") >= min_accounts)
        return lookup_side(materialize(campaign_keys, "campaigns"))

    eligible = posts.filter(F.col("message").isNotNull())
    candidates = eligible.join(
        find_campaign_keys(eligible, "message_hash"), "message_hash", "semi"
    )
    candidate_stats = candidates.groupBy("message", "location").agg(
        F.count("*").alias("n"),
        F.min("batch_date").alias("first_date"),
        F.max("batch_date").alias("last_date"),
        F.coalesce(F.sum("sentiment"), F.lit(0.0)).alias("own_sum"),
        F.count("sentiment").alias("own_scored"),
    )
    totals = lookup_side(
        materialize(score_totals(posts, "location"), "location-totals")
    )
    score_sum = F.col("score_sum")
    n_scored = F.col("n_scored")
    baseline_sentiment = F.try_divide(
        score_sum - F.col("own_sum"), n_scored - F.col("own_scored")
    )
    return (
        candidate_stats.join(find_campaign_keys(candidates, "message"), "message")
        .join(totals, "location")
        .select(
            "message",
            "location",
            "n_accounts",
            "n",
            "first_date",
            "last_date",
            (F.col("n") / F.col("n_rows")).alias("share"),
            F.try_divide(score_sum, n_scored).alias("sentiment"),
            baseline_sentiment.alias("sentiment_without"),
        )
    )
