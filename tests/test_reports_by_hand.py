"""Tests comparing reports on small tables with hand-computed results."""

import math
from datetime import datetime

import pytest

from starcast.operators import evaluation
from starcast.plans import feature_tables, profiling
from starcast.sources.tables import SCHEMAS
from tests.support import assert_same_rows, create_df, write_table

# Only A and B share a rater, so the other weights are ratios of means. For user "me", the weights
# of A and B are 4/5 and 1/4 for target T (mean 4), and 1/5 and 1 for target U (mean 1).
RATINGS = [("me", "A", 5.0), ("me", "B", 1.0), ("you", "T", 4.0), ("them", "U", 1.0)]
PAIRS = [("me", "T", 2.0), ("me", "U", 5.0), ("new", "T", 3.0), ("newer", "T", 4.0)]
FOR_T = (0.8 * 5 + 0.25 * 1) / 1.05
FOR_U = (0.2 * 5 + 1 * 1) / 1.2


@pytest.fixture
def tables(spark, tmp_path):
    def write_tables(**rows_by_table) -> str:
        for name in SCHEMAS:
            rows = enumerate(rows_by_table.get(name, []))
            rows = [
                {"seq": i, **row} if isinstance(row, dict) else (i, *row)
                for i, row in rows
            ]
            write_table(tmp_path, name, rows)
        return str(tmp_path)

    return write_tables


def test_feature_shift(spark, tables):
    data_dir = tables(
        user_profiles=[
            {"user_id": user, "fans": fans} for user, fans in zip("abc", (1, 2, 3))
        ],
        reviews=[{"user_id": user} for user in "abc"],
        businesses=[{"business_id": "B"}],
        ratings=[(user, "B", 3.0) for user in "aabc"],
        candidate_pairs=[(user, "B", None) for user in "bccx"],
    )
    fans_shift_df = profiling.feature_shift_report(spark, data_dir).filter(
        "feature = 'u_fans'"
    )
    assert_same_rows(fans_shift_df, [("u_fans", 0.0, 0.25, 0.5)])


def test_review_leakage(spark, tables):
    reviews = [("me", "B", 3.0), ("me", "A", 5.0)]
    data_dir = tables(reviews=reviews, ratings=RATINGS, candidate_pairs=PAIRS)
    report_df = profiling.review_leakage_report(spark, data_dir)
    assert_same_rows(
        report_df.select("dataset", "own_business", "row_count", "equal_share", "rmse"),
        [
            ("training", True, 1, 1.0, 0.0),
            ("training", False, 1, 0.0, 4.0),
            ("held_out", False, 2, 0.5, math.sqrt(9 / 2)),
        ],
    )


def test_compare_recommendation_lists(spark):
    recs_df, liked_df, empty_df = (
        create_df(spark, rows, "user_id string, business_id string")
        for rows in (["uA", "uB", "vA"], ["uA", "wA"], [])
    )
    report_df = evaluation.compare_recommendation_lists(
        {"some": recs_df, "none": empty_df}, liked_df, spark.range(8)
    )
    expected = [
        ("some", 2, 8, 3, 2, 2, 1, 0.5, 0.25),
        ("none", 2, 8, 0, 0, 0, 0, 0.0, 0.0),
    ]
    assert_same_rows(report_df, expected)


def test_point_in_time_features_use_only_earlier_events(spark, tables):
    day1, day2, day3 = (datetime(2024, 1, day) for day in (1, 2, 3))
    review_events = (5.0, day2), (2.0, day2), (1.0, None)
    data_dir = tables(
        reviews=[
            ("u", "A", stars, 0, 0, 0, "", event_time)
            for stars, event_time in review_events
        ],
        rating_updates=[("u", "B", 4.0, day3), ("v", "A", 3.0, day1)],
        tips=[("u", None, 7, "", day2), ("u", None, 9, "", day3)],
    )
    training_df = feature_tables.point_in_time_training_table(spark, data_dir)
    assert_same_rows(
        training_df.select(
            "label",
            "user_ratings",
            "user_mean",
            "business_mean",
            "r_stars",
            "tip_likes",
        ),
        [
            (3.0, 0, None, None, None, None),
            (5.0, 0, None, 3.0, None, None),
            (2.0, 0, None, 3.0, None, None),
            (4.0, 2, 3.5, None, 2.0, 7),
        ],
    )
