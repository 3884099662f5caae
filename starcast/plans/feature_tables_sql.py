"""DuckDB reference queries for the ``feature_tables`` jobs."""

from starcast.functions.business import WEEKDAYS
from starcast.operators.features import (
    BUSINESS_FEATURES,
    BUSINESS_FIELDS,
    FEATURES,
    FLAG_ATTRIBUTES,
    REVIEW_FIELDS,
    USER_FEATURES,
    USER_FIELDS,
)

_USER_COLUMNS = ", ".join(f"{field}::DOUBLE AS u_{field}" for field in USER_FIELDS)
_BUSINESS_COLUMNS = ", ".join(
    f"{field}::DOUBLE AS b_{field}" for field in BUSINESS_FIELDS
)
_REVIEW_COLUMNS = ", ".join(f"{field}::DOUBLE AS r_{field}" for field in REVIEW_FIELDS)
_FLAG_COLUMNS = ", ".join(
    f"coalesce(attributes['{key}'] = 'True', false)::DOUBLE AS {name}"
    for name, key in FLAG_ATTRIBUTES.items()
)
_LATEST_PER_USER = (
    "WHERE user_id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY user_id)"
)

CURRENT_BUSINESSES = (
    "(FROM businesses QUALIFY seq = max(seq) OVER (PARTITION BY business_id))"
)
TRAINING_ROWS = """(
    SELECT seq, user_id, business_id, stars AS label FROM ratings
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
)"""

USER_FEATURE_TABLE = (
    f"SELECT user_id, {_USER_COLUMNS} FROM user_profiles {_LATEST_PER_USER}"
)
LATEST_REVIEWS = f"SELECT user_id, seq AS review_seq, {_REVIEW_COLUMNS} FROM reviews {_LATEST_PER_USER}"
LATEST_TIPS = f"SELECT user_id, seq AS tip_seq, likes FROM tips {_LATEST_PER_USER}"

BUSINESS_FEATURE_TABLE = f"""
SELECT business_id, {_BUSINESS_COLUMNS},
       coalesce(CASE WHEN regexp_full_match(attributes['RestaurantsPriceRange2'], ' *[+-]?[0-9]+ *')
                     THEN try_cast(attributes['RestaurantsPriceRange2'] AS INTEGER) END,
                0)::DOUBLE AS b_price_range,
       {_FLAG_COLUMNS}
FROM {CURRENT_BUSINESSES}
"""

PREVIOUS_REVIEW_FEATURES = f"""
WITH dated AS (FROM reviews WHERE user_id IS NOT NULL AND written_at IS NOT NULL),
instants AS (
    SELECT user_id, written_at, seq AS previous_seq, {_REVIEW_COLUMNS}
    FROM dated QUALIFY seq = max(seq) OVER (PARTITION BY user_id, written_at)
)
SELECT d.seq, d.user_id, i.* EXCLUDE (user_id, written_at)
FROM dated d ASOF LEFT JOIN instants i ON d.user_id = i.user_id AND d.written_at > i.written_at
"""

CATEGORY_COUNTS = f"""
SELECT business_id, coalesce(len(string_split(categories, ',')), 0)::INTEGER AS category_count
FROM {CURRENT_BUSINESSES}
"""

OPENING_HOURS = f"""
WITH days AS (
    SELECT business_id, hours, unnest({list(WEEKDAYS)}) AS day_name FROM {CURRENT_BUSINESSES}
),
parts AS (SELECT *, hours[day_name] AS times, regexp_split_to_array(times, '[:-]') AS n FROM days)
SELECT business_id, day_name,
       CASE WHEN regexp_full_match(times, '[0-9][0-9]?:[0-9][0-9]?-[0-9][0-9]?:[0-9][0-9]?')
            THEN (n[3]::INTEGER - n[1]::INTEGER + 120) % 24 ELSE 0 END AS open_hours
FROM parts
"""

PARKING_OPTIONS = f"""
SELECT business_id,
       coalesce(len(string_split(attributes['BusinessParking'], 'True')) - 1, 0)::INTEGER
           AS parking_options
FROM {CURRENT_BUSINESSES}
"""

PAIR_PROFILE_FEATURES = f"""
SELECT seq, user_id, business_id, [{", ".join(USER_FEATURES + BUSINESS_FEATURES)}] AS features
FROM candidate_pairs
JOIN ({USER_FEATURE_TABLE}) USING (user_id)
JOIN ({BUSINESS_FEATURE_TABLE}) USING (business_id)
"""

EXTRA_PAIR_FEATURES = f"""
SELECT seq, user_id, business_id, likes AS tip_likes, category_count, weekly_hours, parking_options,
       label
FROM {TRAINING_ROWS}
LEFT JOIN ({LATEST_TIPS}) USING (user_id)
LEFT JOIN ({CATEGORY_COUNTS}) USING (business_id)
LEFT JOIN ({PARKING_OPTIONS}) USING (business_id)
LEFT JOIN (
    SELECT business_id, sum(open_hours)::INTEGER AS weekly_hours FROM ({OPENING_HOURS}) GROUP BY ALL
) USING (business_id)
"""

_FEATURE_COLUMNS = f"""
p.seq, p.user_id, p.business_id,
u.user_id IS NOT NULL AND b.business_id IS NOT NULL AND r.user_id IS NOT NULL AS has_features,
{", ".join(f"CASE WHEN has_features THEN {name[0]}.{name} END AS {name}" for name in FEATURES)}
"""
_FEATURE_JOINS = f"""
LEFT JOIN ({USER_FEATURE_TABLE}) u ON u.user_id = p.user_id
LEFT JOIN ({BUSINESS_FEATURE_TABLE}) b ON b.business_id = p.business_id
LEFT JOIN ({LATEST_REVIEWS}) r ON r.user_id = p.user_id
"""

TRAINING_FEATURE_TABLE = (
    f"SELECT {_FEATURE_COLUMNS}, label FROM {TRAINING_ROWS} p {_FEATURE_JOINS}"
)
SCORING_FEATURE_TABLE = (
    f"SELECT {_FEATURE_COLUMNS} FROM candidate_pairs p {_FEATURE_JOINS}"
)

_PRIOR_ROWS_WINDOW = (
    "ORDER BY given_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP"
)
_LATEST_PER_TIMESTAMP = """
WHERE user_id IS NOT NULL AND written_at IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY user_id, written_at)
"""

POINT_IN_TIME_TABLE = f"""
WITH dated AS (
    SELECT 'review' AS origin, seq, user_id, business_id, stars, written_at AS given_at FROM reviews
    UNION
    SELECT 'update', seq, user_id, business_id, stars, rated_at FROM rating_updates
), with_means AS (
    SELECT *, count(*) OVER of_user AS user_ratings, avg(stars) OVER of_user AS user_mean,
           count(*) OVER of_business AS business_ratings,
           avg(stars) OVER of_business AS business_mean
    FROM dated WHERE COLUMNS(*) IS NOT NULL
    WINDOW of_user AS (PARTITION BY user_id {_PRIOR_ROWS_WINDOW}),
           of_business AS (PARTITION BY business_id {_PRIOR_ROWS_WINDOW})
)
SELECT d.* EXCLUDE (stars, given_at), r.seq AS review_seq, r.stars AS r_stars,
       r.useful::DOUBLE AS r_useful, r.funny::DOUBLE AS r_funny, r.cool::DOUBLE AS r_cool,
       t.likes AS tip_likes, d.stars AS label
FROM with_means d
ASOF LEFT JOIN (FROM reviews {_LATEST_PER_TIMESTAMP}) r
    ON d.user_id = r.user_id AND d.given_at > r.written_at
ASOF LEFT JOIN (FROM tips {_LATEST_PER_TIMESTAMP}) t
    ON d.user_id = t.user_id AND d.given_at > t.written_at
"""
