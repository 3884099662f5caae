"""The results of ``profiling`` in plain DuckDB SQL."""

from starcast.operators.features import FEATURES
from starcast.plans.feature_tables_sql import (
    CURRENT_BUSINESSES,
    SCORING_FEATURE_TABLE,
    TRAINING_FEATURE_TABLE,
    TRAINING_ROWS,
)

_FEATURE_NAMES = f"(SELECT unnest({list(FEATURES)}) AS feature)"
_UNPIVOTED_FEATURES = (
    f"unnest({list(FEATURES)}) AS feature, unnest([{', '.join(FEATURES)}]) AS value"
)

FEATURE_COVERAGE = f"""
WITH pairs AS (
    SELECT 'training' AS dataset, user_id, business_id FROM {TRAINING_ROWS}
    UNION ALL
    SELECT 'scoring', user_id, business_id FROM candidate_pairs
),
counts AS (
    SELECT dataset,
           coalesce(user_id IN (SELECT user_id FROM user_profiles), false) AS has_user,
           coalesce(business_id IN (SELECT business_id FROM businesses), false) AS has_business,
           coalesce(user_id IN (SELECT user_id FROM reviews), false) AS has_review,
           count(*) AS row_count, count(DISTINCT user_id) AS user_count,
           count(DISTINCT business_id) AS business_count
    FROM pairs GROUP BY 1, 2, 3, 4
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY dataset) AS row_share FROM counts
"""

REVIEW_LEAKAGE = f"""
WITH pairs AS (
    SELECT 'training' AS dataset, user_id, business_id, label FROM {TRAINING_ROWS}
    UNION ALL
    SELECT 'held_out', user_id, business_id, stars FROM candidate_pairs WHERE stars IS NOT NULL
),
groups AS (
    SELECT dataset, coalesce(p.business_id = r.business_id, false) AS own_business,
           count(*) AS row_count, count(*) FILTER (stars = label) / count(*) AS equal_share,
           sqrt(avg(pow(stars - label, 2))) AS rmse
    FROM pairs p
    JOIN (FROM reviews QUALIFY seq = max(seq) OVER (PARTITION BY user_id)) r USING (user_id)
    WHERE stars IS NOT NULL GROUP BY ALL
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY dataset) AS row_share FROM groups
"""

FEATURE_STATISTICS = f"""
SELECT feature, count(value) AS value_count, count(label) - count(value) AS null_count,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       stddev_pop(value) AS std_dev, nullif(corr(value, label), 'NaN') AS label_correlation
FROM {_FEATURE_NAMES} LEFT JOIN (SELECT {_UNPIVOTED_FEATURES}, label FROM ({TRAINING_FEATURE_TABLE})) USING (feature)
GROUP BY feature
"""

FEATURE_SHIFT = f"""
WITH counts AS (
    SELECT feature, value,
           count(*) FILTER (is_training) AS t, count(*) FILTER (NOT is_training) AS s
    FROM (
        SELECT {_UNPIVOTED_FEATURES}, true AS is_training FROM ({TRAINING_FEATURE_TABLE})
        UNION ALL
        SELECT {_UNPIVOTED_FEATURES}, false FROM ({SCORING_FEATURE_TABLE})
    ) GROUP BY ALL
),
gaps AS (
    SELECT feature, abs(sum(t) OVER so_far / nullif(sum(t) OVER whole, 0)
                        - sum(s) OVER so_far / nullif(sum(s) OVER whole, 0)) AS gap
    FROM counts WHERE value IS NOT NULL
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY value)
),
nulls AS (
    SELECT feature, sum(if(value IS NULL, t, 0)) / nullif(sum(t), 0) AS training_null_share,
           sum(if(value IS NULL, s, 0)) / nullif(sum(s), 0) AS scoring_null_share
    FROM counts GROUP BY ALL
)
FROM {_FEATURE_NAMES}
LEFT JOIN nulls USING (feature)
LEFT JOIN (SELECT feature, max(gap) AS max_gap FROM gaps GROUP BY ALL) USING (feature)
"""

FEATURE_CUT_POINTS = f"""
WITH sorted AS (
    SELECT feature, count(*) AS value_count, list(value ORDER BY value) AS ascending
    FROM (SELECT {_UNPIVOTED_FEATURES} FROM ({TRAINING_FEATURE_TABLE})) WHERE value IS NOT NULL GROUP BY feature
)
SELECT feature, unnest(range(1, 32))::INTEGER AS cut_no, value_count,
       unnest([ascending[ceil(cut * value_count / 32)::BIGINT] FOR cut IN range(1, 32)])
           AS cut_value
FROM sorted
"""

ATTRIBUTE_CENSUS = f"""
WITH entries AS (
    SELECT unnest(map_keys(attributes)) AS attribute_key, unnest(map_values(attributes)) AS value
    FROM {CURRENT_BUSINESSES}
),
rated AS (
    SELECT attributes, label FROM {TRAINING_ROWS} JOIN {CURRENT_BUSINESSES} USING (business_id)
)
SELECT attribute_key, count(*) AS business_count, count(*) FILTER (value = 'True') AS true_count,
       count(DISTINCT value) AS distinct_values,
       (SELECT avg(label) FROM rated WHERE attributes[attribute_key] = 'True') AS mean_stars_true,
       (SELECT avg(label) FROM rated WHERE attributes[attribute_key] IS DISTINCT FROM 'True')
           AS mean_stars_other
FROM entries GROUP BY attribute_key
"""

# The true numbers that the job's sketches estimate.
EXACT_AUDIENCE_SIZES = f"""
WITH listed AS (
    SELECT DISTINCT business_id, trim(unnest(string_split(categories, ',')), ' ') AS category
    FROM {CURRENT_BUSINESSES}
)
SELECT category, count(*) AS rating_count, count(DISTINCT user_id) AS raters
FROM {TRAINING_ROWS} JOIN listed USING (business_id) WHERE category != '' GROUP BY category
"""
