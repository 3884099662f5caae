"""DuckDB reference queries for the ``accuracy`` jobs."""

from starcast.plans.filtering_sql import (
    ITEM_CF_ONE_STAR_PREDICTIONS,
    ITEM_CF_PREDICTIONS,
    RANKED_NEIGHBOURS,
    USER_CF_PREDICTIONS,
)
from starcast.plans.rating_tables_sql import RATING_BASE_CTES

ERROR_MEASURES = """
sqrt(avg(error * error)) AS rmse,
count(*) FILTER (floor(error) = 0) AS errors_0_to_1,
count(*) FILTER (floor(error) = 1) AS errors_1_to_2,
count(*) FILTER (floor(error) = 2) AS errors_2_to_3,
count(*) FILTER (floor(error) = 3) AS errors_3_to_4,
count(*) FILTER (error >= 4) AS errors_4_up
"""

ITEM_CF_ERRORS = f"""
SELECT seq, p.user_id, p.business_id, stars, route, prediction,
       round(abs(stars - prediction), 9) AS error
FROM ({ITEM_CF_PREDICTIONS}) p JOIN candidate_pairs USING (seq) WHERE stars IS NOT NULL
"""

PREDICTOR_COMPARISON = f"""
WITH {RATING_BASE_CTES},
overall AS (SELECT avg(stars) FROM usable),
predictions AS (
    SELECT 'overall_mean' AS method, seq, (FROM overall) AS prediction FROM candidate_pairs
    UNION ALL SELECT 'user_mean', seq, coalesce(mean, (FROM overall))
              FROM candidate_pairs LEFT JOIN user_means USING (user_id)
    UNION ALL SELECT 'business_mean', seq, coalesce(mean, (FROM overall))
              FROM candidate_pairs LEFT JOIN business_means USING (business_id)
    UNION ALL SELECT 'item_cf', seq, prediction FROM ({ITEM_CF_PREDICTIONS})
    UNION ALL SELECT 'item_cf_one_star', seq, prediction FROM ({ITEM_CF_ONE_STAR_PREDICTIONS})
    UNION ALL SELECT 'user_cf', seq, prediction FROM ({USER_CF_PREDICTIONS})
)
SELECT method, count(stars) AS evaluated_rows, sqrt(avg(pow(stars - prediction, 2))) AS rmse,
       avg(abs(stars - prediction)) AS mae
FROM predictions JOIN candidate_pairs USING (seq) GROUP BY method
"""

ERRORS_BY_SEGMENT = f"""
WITH {RATING_BASE_CTES}
SELECT route,
       CASE WHEN n >= 20 THEN '20+' WHEN n >= 5 THEN '5-19' WHEN n >= 1 THEN '1-4' ELSE '0' END
           AS history_band,
       count(*) AS evaluated_rows, {ERROR_MEASURES}
FROM ({ITEM_CF_ERRORS}) LEFT JOIN user_means USING (user_id) GROUP BY ALL
"""

CALIBRATION = f"""
SELECT route, round(round(prediction, 9) * 2) / 2 AS predicted_stars, count(*) AS evaluated_rows,
       avg(prediction) AS mean_prediction, avg(stars) AS mean_stars
FROM ({ITEM_CF_ERRORS}) GROUP BY ALL
"""

WORST_PREDICTED_BUSINESSES = f"""
WITH businesses AS (
    SELECT business_id, count(*) AS evaluated_rows,
           sum(pow(prediction - stars, 2)) AS squared_error,
           round(avg(prediction - stars), 9) AS mean_error
    FROM ({ITEM_CF_ERRORS}) WHERE business_id IS NOT NULL GROUP BY ALL
)
SELECT business_id,
       row_number() OVER (ORDER BY round(squared_error, 6) DESC, business_id)::INTEGER
           AS error_rank,
       evaluated_rows, squared_error, mean_error
FROM businesses QUALIFY error_rank <= 100
"""

RANKING_QUALITY = f"""
WITH held_out AS (
    FROM ({ITEM_CF_ERRORS}) WHERE user_id IS NOT NULL AND business_id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY user_id, business_id)
),
placed AS (
    SELECT user_id, stars,
           row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 9) DESC, business_id)
               AS place,
           row_number() OVER (PARTITION BY user_id ORDER BY stars DESC) AS ideal_place
    FROM held_out
)
SELECT user_id, count(*) AS pair_count, sum(stars / log2(place + 1)) FILTER (place <= 5) AS dcg,
       sum(stars / log2(ideal_place + 1)) FILTER (ideal_place <= 5) AS ideal_dcg,
       dcg / ideal_dcg AS ndcg
FROM placed GROUP BY user_id HAVING pair_count >= 2
"""

_NEIGHBOUR_LIMITS = "unnest([1, 2, 5, 10, 20, 50]) AS max_neighbours"

NEIGHBOURHOOD_SIZE_SWEEP = f"""
WITH limited AS (
    SELECT max_neighbours, user_id, business_id, count(*) AS kept,
           sum(weight * stars) FILTER (neighbour_rank <= max_neighbours)
               / sum(weight) FILTER (neighbour_rank <= max_neighbours) AS score
    FROM (SELECT *, {_NEIGHBOUR_LIMITS} FROM ({RANKED_NEIGHBOURS}))
    GROUP BY ALL
)
SELECT max_neighbours, count(stars) AS evaluated_rows,
       count(*) FILTER (kept > max_neighbours) AS shortened_rows,
       sqrt(avg(pow(stars - coalesce(score, prediction), 2))) AS rmse
FROM (SELECT *, {_NEIGHBOUR_LIMITS} FROM ({ITEM_CF_ERRORS}))
LEFT JOIN limited USING (max_neighbours, user_id, business_id)
RIGHT JOIN (SELECT {_NEIGHBOUR_LIMITS}) USING (max_neighbours)
GROUP BY max_neighbours
"""

_FOLDS = " UNION ALL ".join(f"""(
WITH ratings AS (FROM assigned WHERE fold != {fold}),
     candidate_pairs AS (FROM assigned WHERE fold = {fold})
SELECT {fold} AS fold, (SELECT count(*) FROM ratings) AS training_rows, count(*) AS evaluated_rows,
       count(*) FILTER (route = 'cf') AS cf_rows, sqrt(avg(pow(stars - prediction, 2))) AS rmse
FROM ({ITEM_CF_ERRORS})
)""" for fold in range(5))

CROSS_VALIDATION = f"""
WITH assigned AS (
    SELECT *, (min(seq) OVER (PARTITION BY user_id, business_id) % 5 + 5) % 5 AS fold FROM ratings
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
)
FROM ({_FOLDS})
"""
