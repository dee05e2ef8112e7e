"""DuckDB SQL equivalents of the vocabulary jobs with their default arguments."""

from moodatlas.plans.inputs_sql import (
    RUSSIA_WORDS,
    SCORED_POSTS,
    TAG_LIST,
    TAGGED_POSTS,
    UKRAINE_WORDS,
    terms,
)

TERM_COUNTS = f"""
WITH {TAGGED_POSTS}, {terms("tagged")}
SELECT term, count(*) AS n, count(DISTINCT row_no) AS n_posts FROM terms GROUP BY term
"""

WORD_CLOUD_TERMS = f"""
WITH {TAGGED_POSTS}, {terms("tagged")}
SELECT (row_number() OVER (ORDER BY n DESC, term))::INT AS position, term, n,
    n / max(n) OVER () AS weight
FROM (SELECT term, count(*) AS n FROM terms GROUP BY term) QUALIFY position <= 150
"""

WORD_CLOUD_PHRASES = f"""
WITH {TAGGED_POSTS},
pieces AS (
    SELECT row_no, unnest(words) AS term, generate_subscripts(words, 1) AS place
    FROM (SELECT row_no, [w FOR w IN string_split(text, ' ') IF w <> ''] AS words FROM tagged)
),
uses AS MATERIALIZED (
    SELECT *, if(term LIKE '%_s' AND term NOT LIKE '%ss', left(term, -1), term) AS stem FROM pieces
    WHERE NOT regexp_full_match(term, '[0-9]+')
        AND NOT EXISTS (SELECT 1 FROM stop_words WHERE word = term)
),
singles AS (SELECT stem, min(term) AS term, count(*) AS n FROM uses GROUP BY stem),
pairs AS (
    SELECT head.term AS head, tail.term AS tail, head.n AS a, tail.n AS b, count(*) AS k
    FROM uses one JOIN uses other ON other.row_no = one.row_no AND other.place = one.place + 1
    JOIN singles head ON head.stem = one.stem JOIN singles tail ON tail.stem = other.stem
    WHERE one.stem <> other.stem GROUP BY ALL
),
phrases AS (
    SELECT head, tail, k FROM pairs, (SELECT count(*) AS t FROM uses)
    WHERE k >= 3 AND k * t >= 2 * a * b AND 30 <= 2 * (
        list_sum([x * ln(x) FOR x IN [k, a - k, b - k, t - a - b + k, t] IF x > 0])
        - list_sum([x * ln(x) FOR x IN [a, t - a, b, t - b] IF x > 0]))
),
counts AS (
    SELECT term, sum(n)::BIGINT AS n FROM (
        SELECT term, n FROM singles UNION ALL SELECT head || ' ' || tail, k FROM phrases
        UNION ALL SELECT unnest([head, tail]), -k FROM phrases)
    GROUP BY term
)
SELECT (row_number() OVER (ORDER BY n DESC, term))::INT AS position, term, n,
    n / max(n) OVER () AS weight
FROM counts WHERE n > 0 QUALIFY position <= 150
"""

TOP_TERMS_BY_COUNTRY = f"""
WITH {SCORED_POSTS}, {terms("viewed")},
per_post AS (SELECT view, location, term, row_no, sentiment, count(*) AS n FROM terms GROUP BY ALL),
counts AS (
    SELECT view, location, term, sum(n)::BIGINT AS n, avg(sentiment) AS sentiment
    FROM per_post GROUP BY view, location, term
)
SELECT view, location,
    (row_number() OVER (PARTITION BY view, location ORDER BY n DESC, term))::INT AS position,
    term, n, sentiment
FROM counts QUALIFY position <= 150
"""

TRENDING_TERMS = f"""
WITH {SCORED_POSTS}, {terms("viewed")},
counts AS (
    SELECT view, batch_date, term, count(*) AS n, avg(sentiment) AS sentiment
    FROM (SELECT DISTINCT view, batch_date, term, row_no, sentiment FROM terms) GROUP BY ALL
),
volumes AS (SELECT view, batch_date, count(*) AS posts FROM viewed GROUP BY ALL),
compared AS (
    SELECT *,
        (SELECT coalesce(sum(n), 0)::BIGINT FROM counts e
         WHERE e.view = c.view AND e.term = c.term
             AND c.batch_date - e.batch_date BETWEEN 1 AND 7) AS n_before,
        (SELECT sum(posts) FROM volumes e
         WHERE e.view = c.view AND c.batch_date - e.batch_date BETWEEN 1 AND 7) AS posts_before
    FROM counts c JOIN volumes USING (view, batch_date) WHERE n >= 5
)
SELECT view, batch_date, term, n, n_before,
    n * (posts_before + 1) / ((n_before + 1) * posts) AS lift, sentiment
FROM compared WHERE n * (posts_before + 1) >= 3 * (n_before + 1) * posts
"""

FIND_PASTED_CAMPAIGNS = f"""
WITH {SCORED_POSTS},
messages AS (SELECT *, trim(text, ' ') AS message FROM scored),
campaigns AS (
    SELECT message, count(DISTINCT lower(username)) AS n_accounts FROM messages
    WHERE len(string_split(message, ' ')) >= 3 GROUP BY message HAVING n_accounts >= 5
),
spread AS (
    SELECT message, location, n_accounts, count(*) AS n,
        min(batch_date) AS first_date, max(batch_date) AS last_date
    FROM messages JOIN campaigns USING (message) GROUP BY ALL
)
SELECT s.message, location, n_accounts, n, first_date, last_date, n / count(*) AS share,
    avg(sentiment) AS sentiment, avg(sentiment) FILTER (m.message <> s.message) AS sentiment_without
FROM spread s JOIN messages m USING (location)
GROUP BY s.message, location, n_accounts, n, first_date, last_date
"""

COUNTRY_DAY_CORPUS = f"""
WITH {TAGGED_POSTS}
SELECT location, date, count(*) AS n_posts, string_agg(text, ' ' ORDER BY text) AS corpus
FROM tagged GROUP BY location, date
"""

COUNTRY_DAY_CORPUS_PARTS = f"""
WITH {TAGGED_POSTS},
entries AS (
    SELECT *, (row_number() OVER (PARTITION BY location, date, text) - 1) // 20 AS entry FROM tagged
),
parts AS (
    SELECT *,
        (dense_rank() OVER (PARTITION BY location, date ORDER BY text, entry) + 99) // 100 AS part
    FROM entries
)
SELECT location, date, part, count(*) AS n_posts, string_agg(text, ' ' ORDER BY text) AS corpus
FROM parts GROUP BY location, date, part
"""

EXPAND_TOPIC_HASHTAGS = f"""
WITH RECURSIVE
uses AS MATERIALIZED (
    SELECT row_no, post_id, unnest({TAG_LIST}) AS tag
    FROM (SELECT *, row_number() OVER () AS row_no FROM country_posts)
),
links AS MATERIALIZED (
    SELECT one.tag, other.tag AS neighbour FROM uses one JOIN uses other USING (row_no)
    WHERE one.tag <> other.tag GROUP BY ALL HAVING count(DISTINCT one.post_id) >= 2
),
reached(topic, tag, hops) USING KEY (topic, tag) AS (
    SELECT * FROM (
        SELECT 1, tag, 0 FROM uses WHERE regexp_matches(tag, '{UKRAINE_WORDS}')
        UNION SELECT 2, tag, 0 FROM uses WHERE regexp_matches(tag, '{RUSSIA_WORDS}'))
    UNION ALL
    SELECT DISTINCT reached.topic, neighbour, reached.hops + 1
    FROM reached JOIN links USING (tag)
    ANTI JOIN recurring.reached AS seen ON seen.topic = reached.topic AND seen.tag = neighbour
)
SELECT * FROM reached
"""

_PROPAGATION_STEPS = ",".join(f"""
    text_values_{step} AS MATERIALIZED (
        SELECT text_no, avg(coalesce(held, score)) AS value
        FROM members LEFT JOIN scores_{step - 1} USING (term) GROUP BY text_no
    ),
    scores_{step} AS MATERIALIZED (
        SELECT term, count(*) AS n_texts, avg(value) AS score
        FROM members JOIN text_values_{step} USING (text_no) WHERE held IS NULL GROUP BY term
    )""" for step in range(1, 11))

PROPAGATE_LEXICON = f"""
WITH {TAGGED_POSTS},
numbered AS (SELECT *, dense_rank() OVER (ORDER BY text) AS text_no FROM tagged),
{terms("numbered")},
signs AS (
    SELECT term, bool_or(polarity > 0)::DOUBLE AS held FROM lexicon
    GROUP BY term HAVING bool_or(polarity > 0) <> bool_or(polarity < 0)
),
members AS MATERIALIZED (
    SELECT DISTINCT text_no, term, held FROM terms LEFT JOIN signs USING (term)
),
scores_0 AS (SELECT DISTINCT term, 0.5::DOUBLE AS score FROM members),
{_PROPAGATION_STEPS}
SELECT * FROM scores_10 WHERE n_texts >= 5
"""
