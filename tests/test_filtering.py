"""Tests for collaborative filtering: hand-computed cases and precision at very large counts."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from starcast.functions.similarity import centred_sums
from starcast.operators import item_cf
from starcast.operators.item_cf import CoRaters
from starcast.operators.matrix import RatingMatrix
from tests.support import (
    assert_same_rows,
    create_df,
    with_seq,
    write_table,
)

STARS = {
    "A": {"u1": 5, "u2": 3, "u3": 4},
    "B": {"u1": 4, "u2": 1, "u4": 4},
    "C": {"u1": 1, "u3": 3, "u4": 2, "u5": 2},
    "D": {"u4": 5},
    "E": {"u6": 2},
    "F": {"u3": 1, "u6": 1},
    "G": {"u1": 1, "u2": 1, "u4": 4},
}
PAIRS_SCHEMA = "user_id string, business_id string"


def make_rating_matrix(spark, rows) -> RatingMatrix:
    return RatingMatrix.of(create_df(spark, with_seq(rows), "ratings"))


@pytest.fixture(scope="module")
def worked(spark):
    rows = [
        (user, item, stars)
        for item, ratings in STARS.items()
        for user, stars in ratings.items()
    ]
    return make_rating_matrix(spark, rows)


@pytest.mark.parametrize(
    "co_raters, weight_of_b",
    [(CoRaters.ALL, 3 / math.sqrt(10)), (CoRaters.ONE_STAR, 1.0)],
)
def test_predictions_for_each_route(spark, worked, co_raters, weight_of_b):
    expected = [
        ("u4", "A", "cf", (weight_of_b * 4 + 0.8 * 5) / (weight_of_b + 0.8)),
        ("u6", "A", "cf", (0.5 * 2 + 1 * 1) / 1.5),
        ("u2", "A", "cf", (1 * 3 + weight_of_b * 1) / (1 + weight_of_b)),
        ("u5", "A", "no_neighbour", 4.0),
        ("u9", "A", "cold_user", 4.0),
        (None, "A", "cold_user", 4.0),
        ("u1", "Z", "cold_item", 2.75),
        ("u1", "Z", "cold_item", 2.75),
        ("u9", None, "cold_both", 44 / 17),
    ]
    pairs_df = create_df(spark, [row[:2] for row in expected], PAIRS_SCHEMA)
    assert_same_rows(item_cf.predict(worked, pairs_df, co_raters), expected)


def test_requested_weights_for_each_weight_type(spark, worked):
    pairs_df = create_df(spark, [("u1", "A"), ("u4", "A"), ("u6", "A")], PAIRS_SCHEMA)
    assert_same_rows(
        item_cf.requested_weights(worked, pairs_df).drop("business_id"),
        [
            ("A", 3, "pearson", 1.0, 1.0),
            ("B", 2, "pearson", 3 / math.sqrt(10), 3 / math.sqrt(10)),
            ("C", 2, "pearson", -math.sqrt(0.5), None),
            ("D", 0, "mean_ratio", 0.8, 0.8),
            ("E", 0, "mean_ratio", 2.0, 0.5),
            ("F", 1, "flat", 1.0, 1.0),
            ("G", 2, "pearson", 0.0, None),
        ],
    )


def test_duplicate_rating_counts_twice_in_means_and_once_as_neighbour(spark):
    matrix = make_rating_matrix(spark, [("u", "A", 2), ("u", "A", 4), ("v", "B", 3)])
    actual_df = item_cf.predict(
        matrix, create_df(spark, [("u", "B"), ("new", "A")], PAIRS_SCHEMA)
    )
    assert_same_rows(actual_df, [("u", "B", "cf", 4.0), ("new", "A", "cold_user", 3.0)])


def test_zero_mean_neighbour_has_no_weight(spark):
    matrix = make_rating_matrix(spark, [("u", "A", 0), ("v", "B", 3.5)])
    actual_df = item_cf.predict(matrix, create_df(spark, [("u", "B")], PAIRS_SCHEMA))
    assert_same_rows(actual_df, [("u", "B", "no_neighbour", 3.5)])


def test_centred_sums_preserve_sign_for_billions_of_ratings(spark):
    n, num_co_raters = 3_000_000_019, 1_000_000_000
    # Co-raters give (1, 1), (1, 5), (5, 1) and (5, 5) equally often. Each business has an overall
    # mean of 3, with its rating total offset by at most one star.
    offsets = [(0, 0), (1, 0), (1, 1), (1, -1)]
    moments = [num_co_raters * mean for mean in (3.0, 3.0, 13.0, 13.0, 9.0)]
    rows = [
        (n, n, num_co_raters, 3.0 * n + a, 3.0 * n + b, *moments) for a, b in offsets
    ]
    schema = """count_a long, count_b long, common long, total_a double, total_b double,
                sum_a double, sum_b double, sum_aa double, sum_bb double, sum_ab double"""
    actual = [
        row.sxy
        for row in create_df(spark, rows, schema).withColumns(centred_sums()).collect()
    ]
    expected = [float(Fraction(num_co_raters * a * b, n * n)) for a, b in offsets]
    assert actual == pytest.approx(expected, rel=1e-12, abs=0)
