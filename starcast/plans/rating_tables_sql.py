"""DuckDB SQL equivalents of the ``rating_tables`` jobs."""

# Base CTEs shared by most rating queries.
RATING_BASE_CTES = """
usable AS (
    SELECT seq, user_id, business_id, stars FROM ratings
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
),
standing AS (SELECT user_id, business_id, arg_max(stars, seq) AS stars FROM usable GROUP BY ALL),
user_means AS (
    SELECT user_id, count(*) AS n, sum(stars) AS total, avg(stars) AS mean FROM usable GROUP BY ALL
),
business_means AS (
    SELECT business_id, count(*) AS n, sum(stars) AS total, avg(stars) AS mean
    FROM usable GROUP BY ALL
)
"""

RATING_MEANS = f"""
WITH {RATING_BASE_CTES}
SELECT 'user' AS kind, user_id AS entity_id, n AS rating_count, mean AS mean_stars FROM user_means
UNION ALL
SELECT 'business', business_id, n, mean FROM business_means
"""

RATING_TABLE_AUDIT = f"""
WITH {RATING_BASE_CTES},
pairs AS (
    SELECT user_id, business_id, count(*) AS n, count(DISTINCT stars) AS kinds,
           count(*) OVER (PARTITION BY user_id) AS of_user,
           count(*) OVER (PARTITION BY business_id) AS of_business
    FROM usable GROUP BY user_id, business_id
)
SELECT (SELECT count(*) FROM ratings) AS total_rows,
       (SELECT count(*) FROM ratings) - (SELECT count(*) FROM usable) AS skipped_rows,
       count(*) AS pair_count,
       count(DISTINCT user_id) AS user_count,
       count(DISTINCT business_id) AS business_count,
       count(*) FILTER (n > 1) AS repeated_pairs,
       count(*) FILTER (kinds > 1) AS conflicting_pairs,
       pair_count / nullif(user_count * business_count, 0) AS density,
       coalesce(max(of_user), 0) AS max_user_pairs,
       coalesce(max(of_business), 0) AS max_business_pairs
FROM pairs
"""

_RATING_INDEX = f"""
WITH {RATING_BASE_CTES},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY {{owner}}_id ORDER BY {{entry}}_id) AS place,
           count(*) OVER (PARTITION BY {{owner}}_id) AS {{entry}}_count
    FROM standing
)
SELECT {{owner}}_id, ((place - 1) // 1000 + 1)::INTEGER AS page_no, {{entry}}_count,
       list({{entry}}_id ORDER BY place) AS {{entry}}_ids, list(stars ORDER BY place) AS stars
FROM placed GROUP BY ALL
"""
USER_RATING_INDEX = _RATING_INDEX.format(owner="user", entry="business")
BUSINESS_RATING_INDEX = _RATING_INDEX.format(owner="business", entry="user")

PAIR_ROUTES = f"""
WITH {RATING_BASE_CTES}
SELECT seq, user_id, business_id, u.n IS NOT NULL AS user_known, b.n IS NOT NULL AS business_known,
       s.stars IS NOT NULL AS already_rated,
       coalesce(b.mean, u.mean, (SELECT avg(stars) FROM usable)) AS fallback_stars
FROM candidate_pairs
LEFT JOIN user_means u USING (user_id)
LEFT JOIN business_means b USING (business_id)
LEFT JOIN standing s USING (user_id, business_id)
"""

SORTED_PAIRS = """
SELECT seq, user_id, business_id,
       row_number() OVER (ORDER BY user_id NULLS FIRST, business_id NULLS FIRST, seq)
           AS sort_position
FROM candidate_pairs
"""
