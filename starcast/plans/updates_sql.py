"""DuckDB SQL equivalents of the final ``updates`` tables, computed in a single batch."""

from starcast.plans.accuracy_sql import ERROR_MEASURES, ITEM_CF_ERRORS
from starcast.plans.feature_tables_sql import (
    BUSINESS_FEATURE_TABLE,
    LATEST_REVIEWS,
    LATEST_TIPS,
    USER_FEATURE_TABLE,
)
from starcast.plans.loading_sql import CSV_ROWS, LOADED_BUSINESS_PROFILES
from starcast.plans.rating_tables_sql import RATING_BASE_CTES

_UPDATES = """
updates AS (
    SELECT DISTINCT * FROM rating_updates
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
)
"""

CURRENT_RATINGS = f"""
WITH {RATING_BASE_CTES}, {_UPDATES},
newest AS (SELECT user_id, business_id, arg_max(stars, seq) AS stars FROM updates GROUP BY ALL)
SELECT user_id, business_id, coalesce(n.stars, s.stars) AS stars, s.stars AS previous_stars,
       CASE WHEN s.stars IS NULL THEN 'inserted' WHEN n.stars != s.stars THEN 'changed'
            ELSE 'unchanged' END AS status
FROM standing s FULL JOIN newest n USING (user_id, business_id)
"""

CURRENT_BUSINESS_FEATURES = f"""
WITH stored AS ({BUSINESS_FEATURE_TABLE}),
delivered AS (
    WITH businesses AS (
        SELECT *, map(attribute_keys, attribute_values) AS attributes
        FROM ({LOADED_BUSINESS_PROFILES})
    )
    {BUSINESS_FEATURE_TABLE}
)
SELECT business_id, 'kept' AS status, * EXCLUDE (business_id)
FROM stored ANTI JOIN delivered USING (business_id)
UNION ALL
SELECT business_id, if(business_id IN (SELECT business_id FROM stored), 'replaced', 'inserted'),
       * EXCLUDE (business_id)
FROM delivered
"""

INGESTED_RATINGS = f"""
SELECT seq, file_name, user_id, business_id, stars FROM ({CSV_ROWS})
WHERE feed = 'train' AND is_pair AND stars IS NOT NULL
"""

CURRENT_MEANS = f"""
WITH {RATING_BASE_CTES}, {_UPDATES},
everything AS (
    SELECT user_id, business_id, stars, false AS is_update FROM usable
    UNION ALL
    SELECT user_id, business_id, stars, true FROM updates
)
SELECT kind, entity_id, count(*) AS rating_count, count(*) FILTER (is_update) AS update_count,
       avg(stars) AS mean_stars
FROM (
    SELECT *, unnest(['user', 'business']) AS kind, unnest([user_id, business_id]) AS entity_id
    FROM everything
) GROUP BY ALL
"""

CURRENT_USER_FEATURES = f"""
SELECT user_id, profile_seq, review_seq, tip_seq, COLUMNS('^[ur]_'), likes AS tip_likes
FROM (SELECT user_id, max(seq) AS profile_seq FROM user_profiles GROUP BY ALL)
JOIN ({USER_FEATURE_TABLE}) USING (user_id)
FULL JOIN ({LATEST_REVIEWS}) USING (user_id)
FULL JOIN ({LATEST_TIPS}) USING (user_id)
"""

DAILY_ERRORS = f"""
WITH {_UPDATES},
candidate_pairs AS (FROM updates WHERE rated_at IS NOT NULL)
SELECT rated_at::DATE AS rated_on, count(*) AS evaluated_rows, {ERROR_MEASURES}
FROM ({ITEM_CF_ERRORS}) JOIN updates USING (seq) GROUP BY ALL
"""
