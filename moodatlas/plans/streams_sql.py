"""DuckDB reference queries for the streaming jobs' final state after all input is processed."""

from moodatlas.plans.inputs_sql import (
    TAGGED_POSTS,
    IS_ENGLISH,
    IS_LONG_ENOUGH,
    LEXICON_SCORED,
    DEDUPLICATED_HITS,
    tagged,
    terms,
)
from moodatlas.plans.publishing_sql import DAILY_SENTIMENT

STREAM_INGEST = """
SELECT country, batch_date, feed, post_id, link, tweet, arrived_at FROM country_posts
"""

STREAM_PREPARE_FEEDS = f"""
WITH {DEDUPLICATED_HITS}
SELECT ingest_seq, feed, country, city, batch_date, link, post_id, likes_count FROM survivors
"""

STREAM_DAILY_SENTIMENT = DAILY_SENTIMENT

STREAM_TOPIC_WINDOWS = f"""
WITH kept AS (SELECT * FROM post_archive WHERE {IS_ENGLISH} AND {IS_LONG_ENOUGH}),
{tagged("kept")}, {LEXICON_SCORED}
SELECT date_trunc('hour', created_at) - to_hours(hours_before) AS window_start, topic,
    count(*) AS count, avg(sentiment) AS sentiment
FROM (SELECT *, unnest(range(6)) AS hours_before FROM scored) GROUP BY window_start, topic
"""

STREAM_WORD_CLOUD = f"""
WITH {TAGGED_POSTS}, {terms("tagged")}
SELECT batch_date,
    (row_number() OVER (PARTITION BY batch_date ORDER BY n DESC, term))::INT AS position, term, n
FROM (SELECT batch_date, term, count(*) AS n FROM terms GROUP BY ALL) QUALIFY position <= 150
"""
