"""DuckDB reference queries for the API and dashboard jobs with their default arguments."""

from moodatlas.plans.inputs_sql import DOCUMENTS, strict_date_expr

_PICKER_CTES = f"""
{DOCUMENTS},
picker AS (
    SELECT view, date FROM (SELECT DISTINCT view, date FROM usable WHERE date <= DATE '2022-03-20')
    QUALIFY date > min(date) OVER (PARTITION BY view)
)"""

_POINT_CTES = f"""
envelopes AS MATERIALIZED (
    SELECT *, CASE WHEN json_type(body, '$.documentResponse') = 'ARRAY'
        THEN json_extract(body, '$.documentResponse[*]') END AS elements
    FROM (SELECT *, if(http_status = 200 AND json_valid(payload), payload, NULL) AS body
          FROM api_responses)
),
points AS (
    SELECT response_id, position::INT AS position, view_name AS view,
        if(json_type(point, '$.location') = 'VARCHAR', point ->> '$.location', NULL) AS location,
        {strict_date_expr("(point ->> '$.date')[:10]")} AS date,
        if(json_type(point, '$.sentiment') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
            try_cast(point ->> '$.sentiment' AS DOUBLE), NULL) AS sentiment,
        if(json_type(point, '$.count') IN ('BIGINT', 'UBIGINT'),
            try_cast(point ->> '$.count' AS BIGINT), NULL) AS count,
        coalesce(json_type(point, '$.sentiment'), 'NULL') <> 'NULL' AS has_sentiment
    FROM (SELECT response_id, view_name, unnest(elements) AS point,
              generate_subscripts(elements, 1) AS position
          FROM envelopes)
)"""

QUERY_RESULTS = f"""
WITH {DOCUMENTS}
SELECT doc_id, location, date, sentiment, count FROM typed
WHERE view = 'russia' AND date >= DATE '2022-02-24' AND date <= DATE '2022-03-20'
    AND count >= 5 AND sentiment < 0.5
"""

VALIDATE_DOCUMENTS = f"""
WITH {DOCUMENTS}
SELECT doc_id, view, date,
    CASE WHEN location IS NULL THEN 'missing_location' WHEN doc_date IS NULL THEN 'missing_date'
        WHEN date IS NULL THEN 'bad_date' WHEN count IS NULL THEN 'missing_count' END AS error
FROM typed
"""

DECODE_PAYLOADS = f"WITH {_POINT_CTES} SELECT * EXCLUDE (has_sentiment) FROM points"

VALIDATE_PAYLOADS = f"""
WITH {_POINT_CTES},
bad AS (
    SELECT response_id, count(*) AS n_bad FROM points
    WHERE location IS NULL OR date IS NULL OR count IS NULL OR has_sentiment AND sentiment IS NULL
    GROUP BY response_id
)
SELECT response_id,
    CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error' WHEN body IS NULL THEN 'bad_json'
        WHEN elements IS NULL THEN 'no_envelope' WHEN n_bad > 0 THEN 'bad_point'
        ELSE 'ok' END AS verdict,
    len(elements)::INT AS n_points,
    if(elements IS NULL, NULL, coalesce(n_bad, 0))::INT AS n_bad_points
FROM envelopes LEFT JOIN bad USING (response_id)
"""

DASHBOARD_SERIES = f"""
WITH {DOCUMENTS}
SELECT view, location,
    (row_number() OVER (PARTITION BY view, location ORDER BY date, doc_id))::INT AS position,
    date, strftime(date, '%d %b') AS label, coalesce(sentiment, 0) AS sentiment
FROM usable WHERE date <= DATE '2022-03-20'
UNION ALL
SELECT view, location, 0, NULL, NULL, NULL
FROM usable GROUP BY view, location HAVING min(date) > DATE '2022-03-20'
"""

SELECTABLE_DATES = f"""
WITH {_PICKER_CTES}
SELECT view, date, (row_number() OVER (PARTITION BY view ORDER BY date))::INT AS position,
    strftime(date, '%d %b') AS label
FROM picker
"""

CHART_TITLES = f"""
WITH {_PICKER_CTES}
SELECT view, upper(view[1]) || view[2:] AS name, min(date) AS first_date, max(date) AS last_date,
    if(view = 'overall', 'Overall sentiment', 'Sentiment against ' || name)
        || ' per country over time (' || strftime(first_date, '%d %b') || ' to '
        || strftime(last_date, '%d %b') || ')' AS title
FROM picker GROUP BY view
"""

TOPIC_SENTIMENT_GAP = f"""
WITH {DOCUMENTS}
SELECT location, date, u.sentiment AS ukraine_sentiment, r.sentiment AS russia_sentiment,
    coalesce(u.count, 0) AS ukraine_count, coalesce(r.count, 0) AS russia_count,
    u.sentiment - r.sentiment AS gap
FROM (SELECT * FROM stored WHERE view = 'ukraine') u
FULL JOIN (SELECT * FROM stored WHERE view = 'russia') r USING (location, date)
"""

ROLLING_SENTIMENT = f"""
WITH {DOCUMENTS},
used AS (SELECT * FROM stored WHERE sentiment IS NOT NULL AND count > 0),
calendar AS (
    SELECT view, location,
        unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM used GROUP BY view, location
)
SELECT c.view, c.location, c.date, sum(sentiment * count) / sum(count) AS sentiment,
    coalesce(sum(count), 0)::BIGINT AS count
FROM calendar c LEFT JOIN used
    ON used.view = c.view AND used.location = c.location AND c.date - used.date BETWEEN 0 AND 6
GROUP BY c.view, c.location, c.date
"""

SENTIMENT_SHIFT_ALERTS = f"""
WITH {DOCUMENTS},
used AS (SELECT * FROM stored WHERE sentiment IS NOT NULL)
SELECT view, location, now.date, now.sentiment, avg(past.sentiment) AS baseline,
    count(*)::INT AS n_history,
    (now.sentiment - avg(past.sentiment)) / nullif(stddev_samp(past.sentiment), 0) AS z
FROM used now JOIN used past USING (view, location)
WHERE now.date - past.date BETWEEN 1 AND 14
GROUP BY view, location, now.date, now.sentiment
HAVING n_history >= 7 AND count(DISTINCT past.sentiment) > 1 AND abs(z) >= 3
"""
