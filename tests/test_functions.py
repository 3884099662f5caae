"""Edge-case tests for profile feature and error metric column expressions."""

import math

import pytest
from pyspark.sql.functions import col, create_map, lit

from starcast.functions import business
from starcast.functions.errors import error_summary
from starcast.operators.evaluation import error_report, prediction_errors
from starcast.operators.features import (
    FEATURES,
    FLAG_ATTRIBUTES,
    FeatureLookups,
    business_features,
    without_own_review,
)
from tests.support import assert_same_rows, create_df, with_seq


def wrap_attribute_decoder(decode):
    return lambda text: decode(create_map(lit("key"), text), "key")


@pytest.mark.parametrize(
    "decode, expected",
    [
        (
            wrap_attribute_decoder(business.price_range),
            {
                "2": 2,
                " 3 ": 3,
                "None": 0,
                "2.5": 0,
                "2\n": 0,
                "2147483648": 0,
                "": 0,
                None: 0,
            },
        ),
        (
            wrap_attribute_decoder(business.has_attribute),
            {"True": True, "False": False, "true": False, "True ": False, None: False},
        ),
        (
            wrap_attribute_decoder(business.parking_options),
            {
                "{'garage': True, 'street': False, 'lot': True}": 2,
                "True": 1,
                "true": 0,
                None: 0,
            },
        ),
        (business.category_count, {None: 0, "": 1, "a, b": 2, "a,b,": 3}),
        (
            business.category_names,
            {None: None, " ": [], " a , b,a,,A": ["a", "b", "A"]},
        ),
        (
            business.open_hours,
            {
                "10:0-22:0": 12,
                "8:30-17:0": 9,
                "18:0-2:0": 8,
                "0:0-0:0": 0,
                "9-17": 0,
                None: 0,
            },
        ),
    ],
    ids=["price", "flag", "parking", "category_count", "category_names", "hours"],
)
def test_parses_profile_fields(spark, decode, expected):
    input_df = create_df(spark, [(text,) for text in expected], "text string")
    assert dict(input_df.select("text", decode(col("text"))).collect()) == expected


def test_each_attribute_sets_only_its_own_flags(spark):
    keys = set(FLAG_ATTRIBUTES.values())
    rows = [{"seq": 1, "business_id": key, "attributes": {key: "True"}} for key in keys]
    for row in business_features(create_df(spark, rows, "businesses")).collect():
        assert {FLAG_ATTRIBUTES[name] for name in FLAG_ATTRIBUTES if row[name]} == {
            row.business_id
        }
        assert row.b_outdoor_seating == row.b_outdoor_seating_2


def test_unmatched_lookup_nulls_all_features_and_keeps_label(spark):
    lookups = FeatureLookups.of(
        create_df(spark, with_seq([("writer", 9), ("silent", 9)]), "user_profiles"),
        create_df(spark, with_seq([("b",)]), "businesses"),
        create_df(
            spark, with_seq([("writer", "x", 5.0), ("writer", "y", 2.0)]), "reviews"
        ),
    )
    ratings_df = create_df(
        spark, with_seq([("writer", "b", 4.0), ("silent", "b", 1.0)]), "ratings"
    )
    matched, unmatched = lookups.training_table(ratings_df).orderBy("seq").collect()
    assert (
        matched.has_features,
        matched.u_useful,
        matched.r_stars,
        matched.b_stars,
    ) == (True, 9, 2, None)
    assert (unmatched.has_features, unmatched.label) == (False, 1.0)
    assert [unmatched[name] for name in FEATURES] == [None] * 40


def test_review_features_exclude_all_reviews_of_target_business(spark):
    rows = [
        ("u", "a", 1.0),
        ("u", None, 2.0),
        ("u", "b", 3.0),
        ("u", "b", 4.0),
        ("v", "b", 5.0),
    ]
    reviews_df = create_df(spark, with_seq(rows), "reviews")
    lookups = FeatureLookups.of(
        create_df(spark, with_seq("uv"), "user_profiles"),
        create_df(spark, with_seq("ab"), "businesses"),
        reviews_df,
    )
    expected = [
        ("u", "a", 4.0),
        ("u", "b", 2.0),
        ("v", "b", None),
        ("u", "unknown", None),
    ]
    scoring_df = lookups.scoring_table(
        create_df(spark, with_seq(expected), "candidate_pairs")
    )
    actual_df = without_own_review(scoring_df, reviews_df).select(
        "user_id", "business_id", "r_stars"
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize(
    "errors, expected",
    [
        ([0, 0.5, 1, 2, 3, 4, 4.5, None], (7, math.sqrt(50.5 / 7), 2, 1, 1, 1, 2)),
        ([0, 0.5], (2, math.sqrt(0.125), 2, 0, 0, 0, 0)),
        ([None], (0, None, 0, 0, 0, 0, 0)),
    ],
)
def test_error_summary(spark, errors, expected):
    errors_df = create_df(spark, [(error,) for error in errors], "error double")
    assert tuple(errors_df.agg(*error_summary(col("error"))).first()) == pytest.approx(
        expected
    )


def test_duplicate_predictions_do_not_cause_join_fan_out(spark):
    labels = [("u", "b", 4.0), ("u", "b", 4.0), ("u", "other", 2.0), ("u", "b", None)]
    predictions = [("u", "b", 3.0)] * 3
    errors_df = prediction_errors(
        create_df(spark, with_seq(labels), "candidate_pairs"),
        create_df(
            spark, predictions, "user_id string, business_id string, prediction double"
        ),
    )
    assert tuple(error_report(errors_df).first()) == (2, 1, 1.0, 0, 2, 0, 0, 0)
