"""DuckDB reference queries for the collection jobs with their default arguments."""

from moodatlas.plans.inputs_sql import DEDUPLICATED_HITS

_SEARCH_CTES = """
keywords AS (
    SELECT 'ukraine' AS feed, unnest(['ukraine', 'kiev', 'ukranians', 'kyiv', 'zelensky',
        'ukranian forces', 'ukranian army', 'ukranian government']) AS keyword
    UNION ALL
    SELECT 'russia', unnest(['russia', 'russian', 'russian forces', 'russian army', 'putin',
        'russian government', 'russian federation'])
),
named AS (
    SELECT city_id, country, city_ascii AS city FROM cities WHERE city_ascii <> '' AND country <> ''
),
large AS (SELECT city_id FROM cities ORDER BY city_rank, city_id LIMIT 5035),
hits AS (
    SELECT *, created_at::DATE AS batch_date
    FROM post_archive JOIN named USING (city_id) JOIN keywords ON contains(lower(tweet), keyword)
    WHERE lang = 'en'
)"""

BUILD_COUNTRY_MANIFEST = "SELECT DISTINCT country FROM cities WHERE country <> ''"

SEARCH_GRID = f"""
WITH {_SEARCH_CTES}
SELECT city_id, feed, keyword, country, city,
    DATE '2022-03-25' AS since, DATE '2022-03-26' AS until,
    feed || '_' || country || '_' || city || '_2022-03-25_tweets.csv' AS file_name
FROM (SELECT *, unnest((SELECT list(keywords) FROM keywords), recursive := true)
      FROM named JOIN large USING (city_id))
"""

SEARCH_POSTS = f"""
WITH {_SEARCH_CTES}
SELECT post_id, feed, keyword, country, city, batch_date FROM hits
"""

SEARCH_DAY = f"""
WITH {_SEARCH_CTES}
SELECT post_id, feed, keyword, country, city, batch_date
FROM hits JOIN large USING (city_id) WHERE batch_date = DATE '2022-03-25'
"""

KEYWORD_YIELD = f"""
WITH {_SEARCH_CTES},
shared AS (SELECT *, count(*) OVER (PARTITION BY post_id, feed) AS n_keywords FROM hits)
SELECT feed, keyword, count(post_id) AS n_posts, count(*) FILTER (n_keywords = 1) AS n_only,
    count(DISTINCT country) AS n_countries
FROM keywords LEFT JOIN shared USING (feed, keyword) GROUP BY feed, keyword
"""

COLLECT_FEEDS = f"""
WITH {_SEARCH_CTES}
SELECT feed, post_id, batch_date, country AS near, tweet FROM hits
QUALIFY 1 = row_number()
    OVER (PARTITION BY feed, country, city, batch_date, link ORDER BY post_id DESC)
"""

PREPARE_FEEDS = f"""
WITH {DEDUPLICATED_HITS}
SELECT ingest_seq, feed, city, post_id, post_date, post_time, nullif(tweet, '') AS tweet,
    nullif(lang, '') AS lang, nullif(link, '') AS link, near
FROM stamped
"""

COMBINE_BY_FEED = """
SELECT feed, batch_date, feed || '_' || batch_date || '_tweets.csv' AS batch_name,
    count(*) AS n_rows, count(DISTINCT country) AS n_countries,
    sum(coalesce(length(tweet), 0))::BIGINT AS tweet_chars,
    sum(coalesce(likes_count, 0))::BIGINT AS likes
FROM country_posts GROUP BY feed, batch_date
"""

MERGE_HITS_BY_LINK = """
SELECT ingest_seq, link, post_id, feed, country, city, likes_count, retweets_count,
    count(*) OVER same_link AS n_hits, min(batch_date) OVER same_link AS first_batch_date
FROM city_posts WINDOW same_link AS (PARTITION BY link)
QUALIFY ingest_seq = max(ingest_seq) OVER same_link
"""

PREVIEW_NEWEST_FIRST = """
SELECT ingest_seq, feed, country, city, batch_date,
    row_number() OVER (PARTITION BY feed, country, city, batch_date
        ORDER BY post_date DESC NULLS LAST, post_time DESC NULLS LAST, ingest_seq DESC) AS position,
    post_id, post_date, post_time, username, author_name, tweet, lang, hashtags,
    replies_count, retweets_count, likes_count
FROM city_posts
"""

COUNT_DUPLICATES = """
SELECT feed, country, city, batch_date, count(*) AS n_rows,
    count(*) - count(DISTINCT link) - bool_or(link IS NULL)::INT AS n_duplicates
FROM city_posts GROUP BY ALL
"""
