"""DuckDB reference queries for the ``filtering`` jobs.

Deviations from the mean are multiplied by the rating count. This keeps them integers for
whole-star ratings, so comparisons with zero are exact.
"""

from starcast.plans.rating_tables_sql import RATING_BASE_CTES

DEVIATIONS = f"""
{RATING_BASE_CTES},
deviations AS (
    SELECT user_id, business_id, stars, n, (n * stars - total)::HUGEINT AS d
    FROM standing JOIN business_means USING (business_id)
)
"""

_WEIGHTS = f"""
{DEVIATIONS},
links AS (
    SELECT p.user_id, p.business_id, s.business_id AS neighbour_id, s.stars
    FROM (SELECT DISTINCT user_id, business_id FROM candidate_pairs) p
    JOIN standing s USING (user_id)
    WHERE p.business_id IN (SELECT business_id FROM business_means)
),
sums AS (
    SELECT x.business_id, y.business_id AS neighbour_id, count(*) AS co_raters,
           sum(x.d * y.d) AS sxy, sum(x.d * x.d) AS sxx, sum(y.d * y.d) AS syy
    FROM deviations x JOIN deviations y USING (user_id)
    WHERE {{counted}}
    GROUP BY ALL
),
weights AS (
    SELECT l.business_id, l.neighbour_id, coalesce(s.co_raters, 0) AS co_raters,
           CASE WHEN sxy IS NULL THEN 'mean_ratio' WHEN sxx = 0 OR syy = 0 THEN 'flat'
                ELSE 'pearson' END AS basis,
           CASE basis WHEN 'mean_ratio' THEN t.mean / n.mean WHEN 'flat' THEN 1
                ELSE sxy / sqrt(sxx::DOUBLE * syy) END AS similarity,
           CASE WHEN similarity > 1 THEN 1 / similarity WHEN similarity > 0 THEN similarity
                END AS weight
    FROM (SELECT DISTINCT business_id, neighbour_id FROM links) l
    LEFT JOIN sums s USING (business_id, neighbour_id)
    JOIN business_means t ON t.business_id = l.business_id
    JOIN business_means n ON n.business_id = l.neighbour_id
),
neighbours AS (
    SELECT user_id, business_id, neighbour_id, weight, stars
    FROM links JOIN weights USING (business_id, neighbour_id) WHERE weight IS NOT NULL
)
"""

_PREDICTIONS = f"""
WITH {_WEIGHTS},
scores AS (
    SELECT user_id, business_id, sum(weight * stars) / sum(weight) AS score
    FROM neighbours GROUP BY ALL
)
SELECT seq, user_id, business_id,
       CASE WHEN score IS NOT NULL THEN 'cf'
            WHEN u.n IS NOT NULL AND b.n IS NOT NULL THEN 'no_neighbour'
            WHEN b.n IS NOT NULL THEN 'cold_user'
            WHEN u.n IS NOT NULL THEN 'cold_item'
            ELSE 'cold_both' END AS route,
       coalesce(score, b.mean, u.mean, (SELECT avg(stars) FROM usable)) AS prediction
FROM candidate_pairs
LEFT JOIN user_means u USING (user_id)
LEFT JOIN business_means b USING (business_id)
LEFT JOIN scores USING (user_id, business_id)
"""

ITEM_CF_PREDICTIONS = _PREDICTIONS.format(counted="true")
ITEM_CF_ONE_STAR_PREDICTIONS = _PREDICTIONS.format(counted="y.stars = 1")
REQUESTED_PAIR_WEIGHTS = f"WITH {_WEIGHTS.format(counted='true')} SELECT * FROM weights"

CANDIDATE_NEIGHBOURS = f"WITH {_WEIGHTS.format(counted='true')} SELECT * FROM links"

REQUESTED_CO_RATINGS = f"""
WITH {_WEIGHTS.format(counted="true")}
SELECT x.business_id, y.business_id AS neighbour_id, user_id, x.stars, y.stars AS neighbour_stars
FROM standing x JOIN standing y USING (user_id)
WHERE EXISTS (FROM links l WHERE l.business_id = x.business_id AND l.neighbour_id = y.business_id)
"""

RANKED_NEIGHBOURS = f"""
WITH {_WEIGHTS.format(counted="true")}
SELECT user_id, business_id, neighbour_id,
       row_number() OVER (
           PARTITION BY user_id, business_id ORDER BY round(weight, 9) DESC, neighbour_id
       ) AS neighbour_rank,
       weight, stars
FROM neighbours
"""

USER_CF_PREDICTIONS = f"""
WITH {RATING_BASE_CTES},
deviations AS (
    SELECT user_id, business_id, stars - mean AS departure, (n * stars - total)::HUGEINT AS d
    FROM standing JOIN user_means USING (user_id)
),
own AS MATERIALIZED (
    SELECT user_id, p.business_id, x.business_id AS shared_id, x.d AS dx
    FROM (SELECT DISTINCT user_id, business_id FROM candidate_pairs) p
    JOIN deviations x USING (user_id) WHERE x.business_id != p.business_id
),
theirs AS MATERIALIZED (
    SELECT user_id AS other_id, t.business_id, t.departure, y.business_id AS shared_id, y.d AS dy
    FROM deviations t JOIN deviations y USING (user_id)
),
neighbours AS (
    SELECT user_id, business_id, departure,
           sum(dx * dy) / sqrt(sum(dx * dx)::DOUBLE * sum(dy * dy)) AS weight
    FROM own JOIN theirs USING (business_id, shared_id) WHERE other_id != user_id
    GROUP BY user_id, business_id, other_id, departure
    HAVING count(*) >= 2 AND sum(dx * dy) > 0
),
scores AS (
    SELECT user_id, business_id, count(*) AS kept, sum(weight * departure) / sum(weight) AS shift
    FROM neighbours GROUP BY ALL
)
SELECT seq, user_id, business_id, coalesce(kept, 0) AS neighbour_count,
       coalesce(u.mean + shift, b.mean, u.mean, (SELECT avg(stars) FROM usable)) AS prediction
FROM candidate_pairs
LEFT JOIN user_means u USING (user_id)
LEFT JOIN business_means b USING (business_id)
LEFT JOIN scores USING (user_id, business_id)
"""

_BIAS_ITERATIONS = ",".join(f"""
b{iteration} AS MATERIALIZED (
    SELECT business_id, sum(residual - o) / (count(*) + 5) AS o
    FROM centred JOIN u{iteration - 1} USING (user_id) GROUP BY business_id
),
u{iteration} AS MATERIALIZED (
    SELECT user_id, sum(residual - o) / (count(*) + 5) AS o
    FROM centred JOIN b{iteration} USING (business_id) GROUP BY user_id
)""" for iteration in range(1, 11))

BIAS_BASELINE_PREDICTIONS = f"""
WITH {RATING_BASE_CTES},
centred AS (SELECT *, stars - avg(stars) OVER () AS residual FROM usable),
u0 AS (SELECT user_id, 0::DOUBLE AS o FROM user_means),
{_BIAS_ITERATIONS}
SELECT seq, user_id, business_id, coalesce(u10.o, 0) AS user_offset,
       coalesce(b10.o, 0) AS business_offset,
       (SELECT avg(stars) FROM usable) + user_offset + business_offset AS prediction
FROM candidate_pairs LEFT JOIN u10 USING (user_id) LEFT JOIN b10 USING (business_id)
"""
