"""Brute-force DuckDB reference queries for the corpus ``jobs`` that can be written in plain SQL."""

from string import ascii_lowercase, ascii_uppercase

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _extract_words_sql(pattern: str) -> str:
    return f"regexp_extract_all(coalesce({_ascii_lower('text')}, ''), '{pattern}')"


_TRIMMED_LINE = (
    f"regexp_replace(line, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"
)
_TERMS = _extract_words_sql(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_TOKENS = _extract_words_sql(r"[^\x20\x09-\x0D]+")

DEDUPLICATED_LINES = f"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, {_ascii_lower(_TRIMMED_LINE)} AS key FROM lines
), boilerplate AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT *, coalesce(doc_id != keeper, false) AS goes FROM keyed LEFT JOIN boilerplate USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (
    SELECT doc_id, {_TERMS} AS words FROM documents
), items AS (
    SELECT item_id, {_TERMS} AS words, least(len(words), 10) AS n FROM benchmark
), windows AS (
    SELECT item_id, n,
           unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)])
               AS phrase
    FROM items WHERE n > 0
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), ahead AS (
    SELECT doc_id, place, list(word) OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
           ) AS words
    FROM placed
), runs AS (
    SELECT doc_id, place, n, array_to_string(words[1:n], ' ') AS phrase
    FROM ahead, (SELECT DISTINCT n FROM windows)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + n)) AS hit
    FROM runs JOIN windows USING (n, phrase)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, {_TOKENS} AS words FROM documents)
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
           ) AS shingle
    FROM placed QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), overlap AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM overlap JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n + b.n - shared)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n
"""
