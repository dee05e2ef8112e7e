"""DuckDB reference queries for the publishing jobs with their default arguments."""

from moodatlas.plans.inputs_sql import (
    ANNOTATION_ITEMS,
    CRLF_FILE_RECORDS,
    DOCUMENTS,
    FILE_KEYS,
    FILE_RECORDS,
    IS_INCLUDED_DATE,
    LEXICON_SCORED,
    SCORED_POSTS,
    DEDUPLICATED_HITS,
    TAGGED_POSTS,
    VIEW_CTES,
    kept,
    tagged,
)

DAILY_SENTIMENT = f"WITH {SCORED_POSTS} SELECT * FROM daily"

DAILY_SENTIMENT_FROM_ANNOTATIONS = f"""
WITH {TAGGED_POSTS}, {ANNOTATION_ITEMS},
scored AS (SELECT tagged.*, score AS sentiment FROM tagged JOIN items USING (post_id)),
{VIEW_CTES}
SELECT * FROM daily
"""

DAILY_SENTIMENT_FROM_FILES = f"""
WITH {FILE_KEYS}, {FILE_RECORDS},
posts AS (
    SELECT date AS post_date, tweet, language AS lang, near, batch_date
    FROM good JOIN file_keys USING (file_path) WHERE kind = 'country'
),
{kept("posts")}, {tagged("kept")}, {LEXICON_SCORED}, {VIEW_CTES}
SELECT * FROM daily
"""

PUBLISH_DAY_FOLDER = f"""
WITH {FILE_KEYS}, {CRLF_FILE_RECORDS},
day_files AS (
    SELECT * FROM file_keys
    WHERE kind = 'country' AND batch_date = DATE '2022-03-25'
        AND string_split(file_path, '/')[2:-2] = ['raw_tweets', '2022-03-25', feed]
),
posts AS (
    SELECT date AS post_date, tweet, language AS lang, near, country, batch_date
    FROM good JOIN day_files USING (file_path)
),
{kept("posts")}, {tagged("kept")}, {LEXICON_SCORED}, {VIEW_CTES}
SELECT * FROM daily WHERE view <> 'overall'
UNION ALL
SELECT 'overall', country, DATE '2022-03-25', avg(sentiment), count(sentiment)
FROM (SELECT DISTINCT country FROM day_files) LEFT JOIN scored USING (country) GROUP BY country
"""

SENTIMENT_PER_BATCH = f"""
WITH {kept("country_posts")}, {ANNOTATION_ITEMS},
batches AS (SELECT DISTINCT country, batch_date FROM country_posts WHERE {IS_INCLUDED_DATE}),
scores AS (SELECT country, batch_date, score FROM kept JOIN items USING (post_id))
SELECT country AS location, batch_date AS date, avg(score) AS sentiment, count(score) AS count
FROM batches LEFT JOIN scores USING (country, batch_date) GROUP BY country, batch_date
"""

SCHEDULED_DAILY_RUN = f"""
WITH posts AS (
    SELECT * REPLACE ('2022-03-25' AS post_date) FROM country_posts
    WHERE batch_date = DATE '2022-03-25'
),
{kept("posts")}, {tagged("kept")}, {LEXICON_SCORED}, {VIEW_CTES}, {DOCUMENTS}
SELECT * FROM stored WHERE date <> DATE '2022-03-25' UNION ALL SELECT * FROM daily
"""

REPUBLISH_LATE_DAYS = f"""
WITH late AS (
    SELECT batch_date FROM country_posts
    WHERE arrived_at::DATE >= least(DATE '2022-03-25', batch_date + 2)
        AND batch_date < DATE '2022-03-25' AND {IS_INCLUDED_DATE}
),
posts AS (
    SELECT * REPLACE (batch_date::VARCHAR AS post_date)
    FROM country_posts SEMI JOIN late USING (batch_date)
),
{kept("posts")}, {tagged("kept")}, {LEXICON_SCORED}, {VIEW_CTES}, {DOCUMENTS}
SELECT * FROM stored ANTI JOIN late ON date = batch_date UNION ALL SELECT * FROM daily
"""

BACKFILL_WITH_RESTART = f"""
WITH {SCORED_POSTS}
SELECT batch_date, view, location, date, avg(sentiment) AS sentiment, count(*) AS count
FROM viewed GROUP BY batch_date, view, location, date
"""

UPSERT_RESULTS = f"""
WITH {SCORED_POSTS}, {DOCUMENTS}
SELECT *, 'updated' AS change FROM daily SEMI JOIN stored USING (view, location, date)
UNION ALL
SELECT *, 'inserted' FROM daily ANTI JOIN stored USING (view, location, date) WHERE date IS NOT NULL
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN daily USING (view, location, date)
"""

PUBLISH_SQL_TABLES = DAILY_SENTIMENT

SYNC_DAY_TO_DATABASE = f"""
WITH posts AS (
    SELECT * REPLACE (batch_date::VARCHAR AS post_date) FROM country_posts
    WHERE batch_date IN (DATE '2022-03-25', DATE '2022-03-26')
        OR (batch_date < DATE '2022-03-25' AND arrived_at < TIMESTAMP '2022-03-27')
),
{kept("posts")}, {tagged("kept")}, {LEXICON_SCORED}, {VIEW_CTES}
SELECT *, greatest(date - DATE '2022-03-24', 0)::INT AS run_no FROM daily
"""

APPEND_SENTIMENT_TABLE = f"""
WITH {SCORED_POSTS}
SELECT if(batch_date < DATE '2022-03-15', 1, 2) AS run_no, location, date,
    avg(sentiment) AS sentiment, count(*) AS count
FROM scored GROUP BY run_no, location, date
"""

CITY_HITS_TO_DASHBOARD = f"""
WITH {DEDUPLICATED_HITS}, {kept("stamped")}, {tagged("kept")}, {LEXICON_SCORED}, {VIEW_CTES}
SELECT view, location,
    (row_number() OVER (PARTITION BY view, location ORDER BY date))::INT AS position,
    date, strftime(date, '%d %b') AS label, sentiment, count
FROM daily WHERE date <= DATE '2022-03-20'
UNION ALL
SELECT view, location, 0, NULL, NULL, NULL, NULL
FROM daily GROUP BY view, location HAVING min(date) > DATE '2022-03-20'
"""
