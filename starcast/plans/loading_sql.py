"""DuckDB SQL equivalents of the ``loading`` jobs."""

from starcast.sources.feeds import (
    BUSINESS_PROFILES,
    REVIEWS,
    TIPS,
    USER_PROFILES,
    JsonFeed,
)

_FIELD = '("(?:[^"]|"")*"|[^,]*)'

CSV_ROWS = f"""
WITH fields AS (
    SELECT *, line_text = arg_min(line_text, seq) OVER (PARTITION BY feed, file_name) AS is_header,
           [if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw)
            FOR raw IN regexp_extract_all(',' || line_text, ',{_FIELD}', 1)] AS field
    FROM csv_lines
)
SELECT seq, feed, file_name, is_header, field[1] AS user_id, field[2] AS business_id,
       CASE WHEN regexp_full_match(field[3], ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *')
            THEN field[3]::DOUBLE END AS stars,
       coalesce(len(string_split(line_text, '"')) % 2 = 1 AND user_id != '' AND business_id != '',
                false) AS is_pair
FROM fields
"""

_CSV_PAIRS = f"""
SELECT seq, user_id, business_id, stars FROM ({CSV_ROWS}) WHERE is_pair AND NOT is_header
"""
LOADED_TRAINING_RATINGS = f"{_CSV_PAIRS} AND feed = 'train' AND stars IS NOT NULL"
LOADED_CANDIDATE_PAIRS = f"{_CSV_PAIRS} AND feed = 'pairs'"


def _build_json_load_sql(feed: JsonFeed) -> str:
    columns = [f"doc ->> '{feed.id}' AS {feed.id}"]
    columns += [
        f"""CASE WHEN json_type(doc, '{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 THEN (doc ->> '{name}')::DOUBLE END AS {name}"""
        for name in feed.numbers
    ]
    columns += [
        f"CASE WHEN json_type(doc, '{name}') = 'VARCHAR' THEN doc ->> '{name}' END AS {name}"
        for name in feed.texts
    ]
    columns += [f"""CASE WHEN json_type(doc, '{name}') = 'OBJECT'
                 THEN list_sort(json_keys(doc, '{name}')) END AS {name[:-1]}_keys,
            [json_extract_string(doc, '$.{name}."' || entry || '"') FOR entry IN {name[:-1]}_keys]
                AS {name[:-1]}_values""" for name in feed.maps]
    return f"""
        SELECT seq, {", ".join(columns)}
        FROM (SELECT *, CASE WHEN json_valid(line_text) THEN line_text END AS doc FROM json_lines)
        WHERE feed = '{feed.name}' AND json_type(doc, '{feed.id}') = 'VARCHAR'
    """


LOADED_USER_PROFILES = _build_json_load_sql(USER_PROFILES)
LOADED_BUSINESS_PROFILES = _build_json_load_sql(BUSINESS_PROFILES)
LOADED_REVIEWS = _build_json_load_sql(REVIEWS)
LOADED_TIPS = _build_json_load_sql(TIPS)

_ACCEPTED = " UNION ALL ".join(
    f"SELECT '{feed_name}' AS feed, seq, {' + '.join(numeric_columns)} IS NULL AS incomplete FROM ({load_sql})"
    for feed_name, numeric_columns, load_sql in (
        ("train", ["stars"], LOADED_TRAINING_RATINGS),
        ("pairs", ["stars"], LOADED_CANDIDATE_PAIRS),
        ("user", USER_PROFILES.numbers, LOADED_USER_PROFILES),
        ("business", BUSINESS_PROFILES.numbers, LOADED_BUSINESS_PROFILES),
        ("review", REVIEWS.numbers, LOADED_REVIEWS),
        ("tip", TIPS.numbers, LOADED_TIPS),
    )
)

_LINES = f"""
SELECT c.*, is_header, is_pair FROM csv_lines c JOIN ({CSV_ROWS}) USING (seq)
WHERE c.feed IN ('train', 'pairs')
UNION ALL
SELECT *, false, false FROM json_lines WHERE feed IN ('user', 'business', 'review', 'tip')
"""

REJECTED_LINES = f"""
WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY feed, file_name ORDER BY seq) AS line_no,
           CASE WHEN feed IN ('train', 'pairs') THEN len(string_split(line_text, '"')) % 2 = 1
                WHEN json_valid(line_text) THEN json_type(line_text) = 'OBJECT' END AS is_whole
    FROM ({_LINES})
)
SELECT feed, file_name, line_no, seq,
       CASE WHEN trim(line_text, ' ') = '' THEN 'blank' WHEN is_whole IS NOT TRUE THEN 'malformed'
            WHEN is_pair THEN 'bad_stars' ELSE 'missing_id' END AS reason,
       line_text
FROM lines ANTI JOIN ({_ACCEPTED}) USING (feed, seq)
WHERE NOT is_header
"""

INPUT_FILE_VALIDATION = f"""
WITH lines AS ({_LINES})
SELECT feed, file_name, count(*) AS total_lines, count(*) FILTER (is_header) AS header_lines,
       count(incomplete) AS accepted_lines,
       total_lines - header_lines - accepted_lines AS rejected_lines,
       count(*) FILTER (incomplete) AS incomplete_lines,
       accepted_lines - count(DISTINCT line_text) FILTER (incomplete IS NOT NULL) AS repeated_lines
FROM lines LEFT JOIN ({_ACCEPTED}) USING (feed, seq)
GROUP BY feed, file_name
"""
