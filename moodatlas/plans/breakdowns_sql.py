"""DuckDB reference queries for the breakdown jobs with their default arguments."""

from moodatlas.plans.inputs_sql import (
    IS_ENGLISH,
    IS_INCLUDED_DATE,
    IS_LONG_ENOUGH,
    LEXICON_SCORED,
    SCORED_POSTS,
    DEDUPLICATED_HITS,
    TAG_LIST,
    tagged,
)

SENTIMENT_ROLLUP = f"""
WITH {SCORED_POSTS},
dated AS (SELECT *, date_trunc('week', date)::DATE AS week FROM viewed WHERE date IS NOT NULL),
levels AS (
    SELECT view, 'location_week' AS level, location, week, sentiment FROM dated
    UNION ALL SELECT view, 'location', location, NULL, sentiment FROM dated
    UNION ALL SELECT view, 'week', NULL, week, sentiment FROM dated
    UNION ALL SELECT view, 'total', NULL, NULL, sentiment FROM dated
)
SELECT view, level, location, week, avg(sentiment) AS sentiment, count(*) AS count
FROM levels GROUP BY view, level, location, week
"""

DEDUPLICATED_SENTIMENT = f"""
WITH {SCORED_POSTS},
by_row AS (
    SELECT location, date, count(*) AS count_raw, avg(sentiment) AS sentiment_raw
    FROM scored GROUP BY location, date
),
by_link AS (
    SELECT location, date, count(*) AS count, avg(link_mean) AS sentiment
    FROM (SELECT location, date, avg(sentiment) AS link_mean FROM scored
          GROUP BY location, date, link)
    GROUP BY location, date
)
SELECT by_row.*, count, sentiment FROM by_row JOIN by_link
    ON by_row.location = by_link.location AND by_row.date IS NOT DISTINCT FROM by_link.date
"""

ENGAGEMENT_WEIGHTED_SENTIMENT = f"""
WITH {SCORED_POSTS},
weighted AS (
    SELECT *, 1 + if(replies_count > 0, replies_count, 0)
        + if(retweets_count > 0, retweets_count, 0) + if(likes_count > 0, likes_count, 0) AS weight
    FROM viewed
)
SELECT view, location, date, count(*) AS count, sum(weight)::BIGINT AS total_weight,
    sum(weight * sentiment) / sum(weight) AS sentiment, max(weight) / sum(weight) AS top_share
FROM weighted GROUP BY view, location, date
"""

FEED_TOPIC_MATRIX = f"""
WITH {SCORED_POSTS}
SELECT batch_date, feed, topic, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY batch_date, feed) AS share,
    avg(sentiment) AS sentiment
FROM scored GROUP BY batch_date, feed, topic
"""

HASHTAG_SENTIMENT = f"""
WITH {SCORED_POSTS},
uses AS (SELECT near, batch_date, sentiment, unnest({TAG_LIST}) AS tag FROM scored)
SELECT tag, count(*) AS n, count(DISTINCT near) AS n_locations, avg(sentiment) AS sentiment,
    first(batch_date ORDER BY n_that_day DESC, batch_date) AS peak_date
FROM (SELECT *, count(*) OVER (PARTITION BY tag, batch_date) AS n_that_day FROM uses)
GROUP BY tag
"""

CITY_SENTIMENT = f"""
WITH {DEDUPLICATED_HITS},
kept AS (SELECT * FROM survivors WHERE {IS_ENGLISH} AND {IS_LONG_ENOUGH} AND {IS_INCLUDED_DATE}),
{tagged("kept")}, {LEXICON_SCORED},
populations AS (
    SELECT DISTINCT ON (country, city_ascii) country, city_ascii AS city, population
    FROM cities ORDER BY city_rank, city_id
)
SELECT country, city, count(*) AS count, avg(sentiment) AS sentiment, population,
    if(population > 0, 100000 * count(*) / population, NULL) AS posts_per_100k
FROM scored LEFT JOIN populations USING (country, city) GROUP BY country, city, population
"""
