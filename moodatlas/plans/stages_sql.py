"""DuckDB reference queries for the individual stages with their default arguments."""

from moodatlas.plans.coverage_sql import FILTER_FUNNEL
from moodatlas.plans.inputs_sql import (
    TAGGED_POSTS,
    DOCUMENTS,
    FILE_KEYS,
    FILE_RECORDS,
    SCORED_POSTS,
    DEDUPLICATED_HITS,
    cleaning_step_exprs,
)

ATTACH_COUNTRY = """
SELECT post_id, country, city_ascii AS city, created_at::DATE AS batch_date
FROM post_archive JOIN cities USING (city_id) WHERE city_ascii <> '' AND country <> ''
"""

DEDUP_KEEP_LAST = f"WITH {DEDUPLICATED_HITS} SELECT * FROM latest"

SCAN_GLOB = f"WITH {FILE_KEYS}, {FILE_RECORDS} SELECT * FROM good JOIN file_keys USING (file_path)"

UNION_FEEDS = f"""
WITH {FILE_RECORDS}
SELECT file_path, id, date, tweet, language, near, split_part(file_path, '/', 4) AS feed FROM good
WHERE regexp_full_match(file_path, '[^/]+/raw_tweets/2022-03-25/(ukraine|russia)/[^/]+')
"""

ROW_COUNTS = f"SELECT coalesce(sum(COLUMNS('^n_')), 0)::BIGINT FROM ({FILTER_FUNNEL})"

CLEANING_STEPS = f"""
SELECT * FROM (SELECT post_id, tweet, {", ".join(cleaning_step_exprs("tweet"))} FROM country_posts)
    steps(post_id, tweet, strip_urls, strip_emoji, strip_mentions, strip_amp, collapse_nonword,
        lowercase)
"""

CLEAN_POSTS = (
    f"WITH {TAGGED_POSTS} SELECT post_id, location, date, text, topic FROM tagged"
)

_VIEW_BASE_QUERY = (
    f"WITH {SCORED_POSTS} SELECT location, date, sentiment, count FROM daily"
)

SENTIMENT_OVERALL = f"{_VIEW_BASE_QUERY} WHERE view = 'overall'"

SENTIMENT_UKRAINE = f"{_VIEW_BASE_QUERY} WHERE view = 'ukraine'"

SENTIMENT_RUSSIA = f"{_VIEW_BASE_QUERY} WHERE view = 'russia'"

SHOWN_DATES = f"""
WITH {DOCUMENTS}
SELECT DISTINCT view, date FROM usable WHERE date <= DATE '2022-03-20'
"""
