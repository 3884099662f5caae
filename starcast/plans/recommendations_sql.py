"""DuckDB SQL equivalents of the ``recommendations`` jobs that need no fitted model."""

from starcast.plans.feature_tables_sql import CURRENT_BUSINESSES
from starcast.plans.rating_tables_sql import RATING_BASE_CTES
from starcast.plans.similarities_sql import TOP_SIMILAR_BUSINESSES

NEIGHBOUR_RECOMMENDATIONS = f"""
WITH {RATING_BASE_CTES},
proposed AS (
    SELECT user_id, neighbour_id AS business_id, sum(similarity * stars) / sum(similarity) AS score,
           sum(similarity) AS support
    FROM standing JOIN ({TOP_SIMILAR_BUSINESSES}) USING (business_id)
    GROUP BY user_id, neighbour_id
)
SELECT user_id,
       row_number() OVER (
           PARTITION BY user_id ORDER BY round(score, 9) DESC, round(support, 9) DESC, business_id
       )::INTEGER AS list_rank,
       business_id, score, support
FROM proposed ANTI JOIN standing USING (user_id, business_id)
QUALIFY list_rank <= 10
"""

HIT_RATES = f"""
WITH {RATING_BASE_CTES},
liked AS (
    SELECT user_id, business_id FROM candidate_pairs ANTI JOIN usable USING (user_id, business_id)
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
    GROUP BY ALL HAVING arg_max(stars, seq) >= 4
),
placed AS (FROM liked LEFT JOIN ({NEIGHBOUR_RECOMMENDATIONS}) USING (user_id, business_id))
SELECT list_size, count(user_id) AS liked_pairs, count(*) FILTER (list_rank <= list_size) AS hits,
       hits / nullif(liked_pairs, 0) AS hit_rate
FROM (SELECT unnest([1, 3, 5, 10]) AS list_size) LEFT JOIN placed ON true
GROUP BY list_size
"""

CITY_FAVOURITES = f"""
WITH {RATING_BASE_CTES}
SELECT city,
       row_number() OVER (
           PARTITION BY city ORDER BY round(mean, 9) DESC, n DESC, business_id
       )::INTEGER AS list_rank,
       business_id, n AS rating_count, mean AS mean_stars
FROM {CURRENT_BUSINESSES} JOIN business_means USING (business_id)
WHERE city IS NOT NULL AND is_open = 1 AND n >= 5
QUALIFY list_rank <= 10
"""

NEARBY_ESTIMATES = f"""
WITH {RATING_BASE_CTES},
places AS (
    SELECT business_id, mean,
           CASE WHEN abs(latitude) <= 90 THEN radians(latitude) END AS north,
           CASE WHEN abs(longitude) <= 180 THEN radians(longitude) END AS east
    FROM {CURRENT_BUSINESSES} LEFT JOIN business_means USING (business_id)
)
SELECT c.business_id, count(r.mean) AS nearby_count, avg(r.mean) AS estimate
FROM (FROM places WHERE mean IS NULL) c
LEFT JOIN (FROM places WHERE mean IS NOT NULL) r
    ON pow(sin((r.north - c.north) / 2), 2)
       + cos(r.north) * cos(c.north) * pow(sin((r.east - c.east) / 2), 2)
       <= pow(sin(1 / 6371 / 2), 2)
GROUP BY ALL
"""
