"""DuckDB reference queries for the file ingestion jobs with their default arguments."""

from moodatlas.plans.inputs_sql import (
    FILE_KEYS,
    FILE_RECORDS,
    IS_INCLUDED_DATE,
    DEDUPLICATED_HITS,
)

PARSE_FILE_KEYS = f"""
WITH {FILE_KEYS}
SELECT file_path, coalesce(kind, 'other') AS kind, feed, country, city, batch_date
FROM raw_files LEFT JOIN file_keys USING (file_path)
"""

BATCH_AUDIT = f"""
WITH {FILE_KEYS}
SELECT feed, country, count(*) FILTER ({IS_INCLUDED_DATE}) AS n_kept,
    count(*) FILTER (NOT {IS_INCLUDED_DATE}) AS n_excluded,
    coalesce(string_agg(file_path, ';' ORDER BY file_path) FILTER (NOT {IS_INCLUDED_DATE}), '')
        AS excluded_files
FROM file_keys WHERE kind = 'country' GROUP BY feed, country
"""

READ_POST_FILES = f"WITH {FILE_RECORDS} SELECT * FROM good"

READ_DAY_FOLDER = f"""
WITH {FILE_RECORDS}
SELECT file_path, id, date, tweet, language, near FROM good
WHERE regexp_full_match(file_path, '[^/]+/raw_tweets/2022-03-25/russia/[^/]+')
"""

VALIDATE_POST_FILES = f"""
WITH {FILE_RECORDS}
SELECT file_path,
    13 - len(list_intersect(coalesce(any_value(headers.header), []), ['id', 'date', 'time',
        'username', 'name', 'tweet', 'language', 'hashtags', 'replies_count', 'retweets_count',
        'likes_count', 'link', 'near']))::INT AS n_missing_columns,
    count(*) FILTER (status = 'good') AS n_good,
    count(*) FILTER (status = 'wrong_width') AS n_wrong_width,
    count(*) FILTER (status = 'bad_id') AS n_bad_id
FROM raw_files LEFT JOIN headers USING (file_path) LEFT JOIN records USING (file_path)
WHERE ends_with(file_path, '.csv') GROUP BY file_path
"""

COMBINE_CITY_FILES = f"""
WITH {FILE_KEYS}, {FILE_RECORDS}
SELECT feed, country AS near, batch_date AS date, id, time, tweet, language
FROM good JOIN file_keys USING (file_path) WHERE kind = 'city'
"""

LAND_RAW_FILES = f"""
WITH {FILE_KEYS}, {FILE_RECORDS}
SELECT country, batch_date, count(*) FILTER (feed = 'ukraine') AS n_ukraine,
    count(*) FILTER (feed = 'russia') AS n_russia, count(DISTINCT id) AS n_ids,
    sum(coalesce(length(tweet), 0))::BIGINT AS tweet_chars
FROM good JOIN file_keys USING (file_path)
WHERE kind = 'country' AND {IS_INCLUDED_DATE} GROUP BY country, batch_date
"""

LAND_COUNTRY_BATCHES = f"""
WITH {DEDUPLICATED_HITS}
SELECT country, batch_date, count(*) FILTER (feed = 'ukraine') AS n_ukraine,
    count(*) FILTER (feed = 'russia') AS n_russia, count(DISTINCT post_id) AS n_ids,
    sum(coalesce(length(tweet), 0))::BIGINT AS tweet_chars
FROM survivors WHERE {IS_INCLUDED_DATE} GROUP BY country, batch_date
"""

LAND_MANIFEST_COUNTRIES = f"""
SELECT country, batch_date, feed, post_id, tweet, lang, near FROM country_posts
WHERE country IN (SELECT country FROM country_manifest) AND {IS_INCLUDED_DATE}
"""
