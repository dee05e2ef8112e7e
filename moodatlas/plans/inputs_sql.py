"""DuckDB reference SQL for the steps shared across jobs, using the default study.

The statements are written for clarity and reuse nothing from the Spark code, not even its patterns
and keyword lists, so that a bug there shows up as a mismatch. The CTE constants are lists of
common table expressions to put after ``WITH``.
"""

_NON_WHITESPACE = r"[^\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]+"
_EMOJI = r"[\x{200D}\x{231A}\x{23CF}\x{23E9}\x{24C2}-\x{10FFFF}]"
_NON_WORD = r"[^\p{L}\p{N}_]+"

IS_ENGLISH = "lang = 'en'"
HAS_VALID_LOCATION = "regexp_matches(near, '^[A-Z]') AND NOT starts_with(near, 'False')"
IS_LONG_ENOUGH = "len(string_split(tweet, ' ')) > 2"
IS_INCLUDED_DATE = "batch_date <> DATE '2022-03-03'"
PASSES_FILTERS = (
    f"{IS_ENGLISH} AND {HAS_VALID_LOCATION} AND {IS_LONG_ENOUGH} AND {IS_INCLUDED_DATE}"
)
UKRAINE_WORDS = "ukraine|kiev|ukranian|ukrainian|kyiv|zelensky"
RUSSIA_WORDS = "russia|putin"
TAG_LIST = """list_distinct([
    lower(tag) FOR tag IN regexp_extract_all(hashtags, '''([^'']*)''', 1) IF tag <> ''])"""


def strict_date_expr(text: str) -> str:
    """Build an expression that parses ``text`` strictly as YYYY-MM-DD, giving NULL if invalid."""
    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {text} >= '0001' THEN try_cast({text} AS DATE) END"""


def cleaning_step_exprs(text: str) -> list[str]:
    """Build the expressions for ``text`` after each cleaning step."""
    steps = []
    for pattern in (
        f"https?://{_NON_WHITESPACE}",
        _EMOJI,
        f"@{_NON_WHITESPACE}",
        f"&amp{_NON_WHITESPACE}",
    ):
        text = f"regexp_replace({text}, '{pattern}', '', 'g')"
        steps.append(text)
    text = f"regexp_replace({text}, '{_NON_WORD}', ' ', 'g')"
    return [*steps, text, f"lower({text})"]


def kept(source: str) -> str:
    """Build the ``kept`` CTE: ``source`` rows that pass the filters, with location and date."""
    return f"""
kept AS (
    SELECT *, near AS location, {strict_date_expr("post_date")} AS date FROM {source} WHERE {PASSES_FILTERS}
)"""


def tagged(source: str) -> str:
    """Build the ``tagged`` CTE: ``source`` rows with a row number, cleaned text and topic."""
    return f"""
tagged AS MATERIALIZED (
    SELECT *,
        coalesce(regexp_matches(text, '{UKRAINE_WORDS}'), false) AS has_ukraine,
        coalesce(regexp_matches(text, '{RUSSIA_WORDS}'), false) AS has_russia,
        CASE WHEN has_ukraine = has_russia THEN 0 WHEN has_ukraine THEN 1 ELSE 2 END AS topic
    FROM (SELECT *, row_number() OVER () AS row_no, {cleaning_step_exprs("tweet")[-1]} AS text
          FROM {source})
)"""


LEXICON_SCORED = """
word_counts AS (
    SELECT row_no,
        count(*) FILTER (word IN (SELECT term FROM lexicon WHERE polarity > 0 AND term <> '')) AS p,
        count(*) FILTER (word IN (SELECT term FROM lexicon WHERE polarity < 0 AND term <> '')) AS n
    FROM (SELECT row_no, unnest(string_split(text, ' ')) AS word FROM tagged)
    GROUP BY row_no
),
scored AS (
    SELECT tagged.*, p::INT AS n_positive, n::INT AS n_negative, (p + 1) / (p + n + 2) AS sentiment
    FROM tagged LEFT JOIN word_counts USING (row_no)
)"""

VIEW_CTES = """
viewed AS (
    SELECT 'overall' AS view, * FROM scored
    UNION ALL SELECT 'ukraine', * FROM scored WHERE topic = 1
    UNION ALL SELECT 'russia', * FROM scored WHERE topic = 2
),
daily AS (
    SELECT view, location, date, avg(sentiment) AS sentiment, count(*) AS count
    FROM viewed GROUP BY view, location, date
)"""

TAGGED_POSTS = f"{kept('country_posts')}, {tagged('kept')}"
SCORED_POSTS = f"{TAGGED_POSTS}, {LEXICON_SCORED}, {VIEW_CTES}"


def terms(source: str) -> str:
    """Build the ``terms`` CTE: ``source`` exploded to one row per token, excluding stop words."""
    return f"""
terms AS (
    SELECT * FROM (SELECT * EXCLUDE (tweet, text), unnest(string_split(text, ' ')) AS term
                   FROM {source})
    WHERE term <> '' AND NOT EXISTS (SELECT 1 FROM stop_words WHERE word = term)
)"""


def _finite_double_expr(text: str) -> str:
    return f"""CASE WHEN isfinite(try_cast({text} AS DOUBLE))
        AND regexp_full_match({text}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        THEN try_cast({text} AS DOUBLE) END"""


ANNOTATION_ITEMS = f"""
items AS (
    SELECT post_id, position::INT AS position,
        {_finite_double_expr("element.metadata['positive']")} AS score,
        {_finite_double_expr("map_values(element.metadata)[2]")} AS second_value
    FROM (SELECT post_id, unnest(annotations) AS element,
              generate_subscripts(annotations, 1) AS position
          FROM (SELECT DISTINCT ON (post_id) * FROM model_annotations))
)"""

DEDUPLICATED_HITS = """
latest AS (
    SELECT * FROM city_posts
    QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY feed, country, city, batch_date, link)
),
survivors AS (
    SELECT * FROM latest
    WHERE regexp_full_match(post_time, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
        AND try_cast(split_part(post_time, ':', 1) AS INT) < 24
        AND try_cast(split_part(post_time, ':', 2) AS INT) < 60
        AND try_cast(split_part(post_time, ':', 3) AS INT) < 60
),
stamped AS (
    SELECT * REPLACE (country AS near, batch_date::VARCHAR AS post_date) FROM survivors
)"""

DOCUMENTS = f"""
typed AS (
    SELECT doc_id, view_name AS view, location, doc_date, {strict_date_expr("doc_date[:10]")} AS date,
        sentiment, post_count AS count
    FROM store_documents
),
usable AS (
    SELECT * FROM typed WHERE location IS NOT NULL AND date IS NOT NULL AND count IS NOT NULL
),
stored AS (
    SELECT view, location, date, sentiment, count FROM usable
    QUALIFY doc_id = max(doc_id) OVER (PARTITION BY view, location, date)
)"""

FILE_KEYS = f"""
name_parts AS (
    SELECT file_path, string_split(string_split(file_path, '/')[-1], '_') AS part FROM raw_files
),
file_keys AS (
    SELECT * FROM (
        SELECT file_path, if(len(part) = 4, 'country', 'city') AS kind, part[1] AS feed,
            part[2] AS country, if(len(part) > 4, array_to_string(part[3:-3], '_'), NULL) AS city,
            {strict_date_expr("part[-2]")} AS batch_date
        FROM name_parts WHERE len(part) >= 4 AND part[-1] = 'tweets.csv')
    WHERE feed IN ('ukraine', 'russia') AND country <> '' AND city IS DISTINCT FROM ''
        AND batch_date IS NOT NULL
)"""


def _field_expr(name: str) -> str:
    return f"nullif(fields[list_position(header, '{name}')], '')"


def _count_field_expr(name: str) -> str:
    return f"try_cast(regexp_extract({_field_expr(name)}, '^([0-9]+)([.]0)?$', 1) AS BIGINT)"


def build_file_records_sql(line_end: str = "") -> str:
    """Build the ``records`` and ``good`` CTEs for all CSV files.

    ``line_end`` is a pattern to strip before the line feed that ends each record.
    """
    return f"""
csv_rows AS (
    SELECT file_path, row_no,
        [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
         FOR field IN regexp_extract_all(',' || record, ',((?:"[^"]*"|[^",])*)', 1)] AS fields
    FROM (SELECT file_path, unnest(found) AS record, generate_subscripts(found, 1) AS row_no
          FROM (SELECT file_path, [
                    regexp_replace(line, '{line_end}$', '')
                    FOR line IN regexp_extract_all(file_text, '(?:"[^"]*"|[^"\\n])+')
                    IF NOT regexp_full_match(line, '{line_end}')] AS found
                FROM raw_files WHERE ends_with(file_path, '.csv')))
),
headers AS (SELECT file_path, fields AS header FROM csv_rows WHERE row_no = 1),
records AS (
    SELECT *,
        CASE WHEN len(fields) <> len(header) THEN 'wrong_width'
            WHEN {_field_expr("id")} IS NULL THEN 'good'
            WHEN regexp_full_match({_field_expr("id")}, '[0-9]+')
                AND try_cast({_field_expr("id")} AS BIGINT) IS NOT NULL THEN 'good'
            ELSE 'bad_id' END AS status
    FROM csv_rows JOIN headers USING (file_path) WHERE row_no > 1
),
good AS (
    SELECT file_path, try_cast({_field_expr("id")} AS BIGINT) AS id, {_field_expr("date")} AS date,
        {_field_expr("time")} AS time, {_field_expr("username")} AS username, {_field_expr("name")} AS name,
        {_field_expr("tweet")} AS tweet, {_field_expr("language")} AS language,
        {_field_expr("hashtags")} AS hashtags, {_count_field_expr("replies_count")} AS replies_count,
        {_count_field_expr("retweets_count")} AS retweets_count,
        {_count_field_expr("likes_count")} AS likes_count, {_field_expr("link")} AS link,
        {_field_expr("near")} AS near
    FROM records WHERE status = 'good'
)"""


FILE_RECORDS = build_file_records_sql()
CRLF_FILE_RECORDS = build_file_records_sql(r"\r")
