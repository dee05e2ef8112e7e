"""DuckDB reference queries for the coverage reports with their default arguments."""

from moodatlas.plans.inputs_sql import (
    TAGGED_POSTS,
    IS_ENGLISH,
    PASSES_FILTERS,
    HAS_VALID_LOCATION,
    IS_LONG_ENOUGH,
    SCORED_POSTS,
)

LANGUAGE_COUNTS = """
SELECT country, lang, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM country_posts GROUP BY country, lang
"""

FILTER_FUNNEL = f"""
SELECT feed, batch_date, count(*) AS n_raw,
    count(*) FILTER ({IS_ENGLISH}) AS n_english,
    count(*) FILTER ({IS_ENGLISH} AND {HAS_VALID_LOCATION}) AS n_located,
    count(*) FILTER ({IS_ENGLISH} AND {HAS_VALID_LOCATION} AND {IS_LONG_ENOUGH}) AS n_long_enough,
    count(*) FILTER ({PASSES_FILTERS}) AS n_kept
FROM country_posts GROUP BY feed, batch_date
"""

PAIR_FEEDS = """
WITH ukraine AS (
    SELECT country, batch_date, count(*) AS n_ukraine FROM country_posts
    WHERE feed = 'ukraine' GROUP BY ALL
),
russia AS (
    SELECT country, batch_date, count(*) AS n_russia FROM country_posts
    WHERE feed = 'russia' GROUP BY ALL
)
SELECT * FROM ukraine FULL JOIN russia USING (country, batch_date)
"""

COVERAGE_GAPS = """
WITH series AS (
    SELECT country, unnest(['ukraine', 'russia']) AS feed
    FROM (SELECT DISTINCT country FROM country_manifest WHERE country IS NOT NULL)
),
expected AS (
    SELECT country, feed, unnest((
        SELECT generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY) FROM country_posts
    ))::DATE AS batch_date
    FROM series
),
missing AS (
    SELECT *, batch_date - (row_number() OVER by_day)::INT AS run
    FROM expected ANTI JOIN country_posts USING (country, feed, batch_date)
    WINDOW by_day AS (PARTITION BY country, feed ORDER BY batch_date)
)
SELECT country, feed, min(batch_date) AS first_day, max(batch_date) AS last_day,
    count(*)::INT AS n_days
FROM missing GROUP BY country, feed, run
"""

LATE_ARRIVAL_IMPACT = f"""
WITH {SCORED_POSTS}
SELECT country, batch_date, count(*) FILTER (delay < 2) AS n_on_time,
    count(*) FILTER (delay >= 2) AS n_late,
    avg(sentiment) FILTER (delay < 2) AS sentiment_on_time, avg(sentiment) AS sentiment_all,
    max(delay)::INT AS max_delay_days
FROM (SELECT *, arrived_at::DATE - batch_date AS delay FROM scored)
GROUP BY country, batch_date HAVING n_late > 0
"""

COMPARE_TOPIC_PRESETS = f"""
WITH {TAGGED_POSTS}
SELECT location, topic AS topic_corrected,
    CASE WHEN regexp_matches(text, 'ukraine|kiev|ukranian|ukrainiankyiv|zelensky') = has_russia
        THEN 0 WHEN has_russia THEN 2 ELSE 1 END AS topic_as_written,
    count(*) AS n
FROM tagged GROUP BY ALL
"""
