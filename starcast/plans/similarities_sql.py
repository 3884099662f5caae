"""DuckDB SQL equivalents of the ``similarities`` jobs."""

from starcast.plans.filtering_sql import DEVIATIONS
from starcast.plans.rating_tables_sql import RATING_BASE_CTES

BUSINESS_SIMILARITIES = f"""
WITH {DEVIATIONS}
SELECT x.business_id AS business_a, y.business_id AS business_b, count(*) AS co_raters,
       sum(x.d * y.d) / (x.n * y.n) AS sxy,
       sum(x.d * x.d) / (x.n * x.n) AS sxx,
       sum(y.d * y.d) / (y.n * y.n) AS syy,
       CASE WHEN sxx = 0 OR syy = 0 THEN 1 ELSE sxy / sqrt(sxx * syy) END AS similarity
FROM deviations x JOIN deviations y USING (user_id)
WHERE x.business_id < y.business_id
GROUP BY x.business_id, y.business_id, x.n, y.n
"""

REFRESHED_SIMILARITIES = f"""
WITH updates AS (
    SELECT DISTINCT seq, user_id, business_id, stars FROM rating_updates
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
),
everything AS (
    SELECT row_number() OVER (ORDER BY part, seq) AS seq, user_id, business_id, stars
    FROM (SELECT 0 AS part, * FROM ratings UNION ALL SELECT 1, * FROM updates)
),
earlier AS ({BUSINESS_SIMILARITIES}),
later AS (WITH ratings AS (FROM everything) FROM ({BUSINESS_SIMILARITIES}))
SELECT business_a, business_b, later.co_raters, later.similarity,
       earlier.similarity AS previous_similarity
FROM later LEFT JOIN earlier USING (business_a, business_b)
WHERE business_a IN (SELECT business_id FROM updates)
   OR business_b IN (SELECT business_id FROM updates)
"""

TOP_SIMILAR_BUSINESSES = f"""
WITH pairs AS (FROM ({BUSINESS_SIMILARITIES}) WHERE co_raters >= 3 AND sxy > 0),
both_ways AS (
    SELECT business_a AS business_id, business_b AS neighbour_id, co_raters, similarity FROM pairs
    UNION ALL
    SELECT business_b, business_a, co_raters, similarity FROM pairs
)
SELECT business_id,
       row_number() OVER (
           PARTITION BY business_id ORDER BY round(similarity, 9) DESC, co_raters DESC, neighbour_id
       )::INTEGER AS neighbour_rank,
       neighbour_id, co_raters, similarity
FROM both_ways QUALIFY neighbour_rank <= 10
"""

OVERLAPPING_AUDIENCES = f"""
WITH {RATING_BASE_CTES},
raters AS (SELECT *, count(*) OVER (PARTITION BY business_id) AS n FROM standing QUALIFY n >= 3)
SELECT x.business_id AS business_a, y.business_id AS business_b, count(*) AS co_raters,
       co_raters / (x.n + y.n - co_raters) AS overlap
FROM raters x JOIN raters y USING (user_id)
WHERE x.business_id < y.business_id
GROUP BY x.business_id, y.business_id, x.n, y.n
HAVING overlap >= 0.5
"""
