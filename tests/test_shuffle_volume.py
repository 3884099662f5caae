"""Tests that large-table plans minimise shuffles of rows exploded from rating histories."""

import random

import pytest

from starcast.operators import evaluation, item_cf
from starcast.operators.matrix import (
    KEY_PAIR,
    RatingMatrix,
    _narrowest_types,
    _with_contiguous_keys,
    moments_by_pair,
)
from starcast.storage import publish_table, stage
from tests.support import (
    assert_same_rows,
    final_plan,
    create_df,
    with_seq,
    recorded_plans,
)


@pytest.fixture(scope="module", autouse=True)
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="module")
def ratings(spark):
    randrange = random.Random(0).randrange
    rows = [
        (f"u{randrange(30)}", f"b{randrange(25)}", randrange(2, 11) / 2)
        for _ in range(300)
    ]
    return stage(create_df(spark, with_seq(rows), "ratings"), "ratings")


@pytest.fixture(scope="module")
def matrix(ratings):
    return RatingMatrix.of(ratings)


def find_exchanges(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "Exchange " in line]


def test_pair_moments_avoid_shuffle_by_pair(matrix):
    moments_df = matrix.all_pair_moments()
    assert not any("key_a" in line for line in find_exchanges(final_plan(moments_df)))
    assert_same_rows(moments_df, moments_by_pair(matrix.all_co_ratings()))


def test_weights_avoid_shuffle_by_pair(matrix, ratings):
    weighted_df = item_cf.weighted_neighbours(matrix, ratings)
    assert not any("key_a" in line for line in find_exchanges(final_plan(weighted_df)))


def test_ratings_are_shuffled_once_per_id_column(ratings):
    with recorded_plans() as plans:
        RatingMatrix.of(ratings)
    assert len(find_exchanges(plans[-1])) == 4


def test_batch_join_does_not_shuffle_stored_moments(spark, matrix):
    moments_df = matrix.for_many_batches().short_moments
    batch_df = spark.range(9).selectExpr("id AS key_a", "id AS key_b")
    assert (
        len(
            find_exchanges(final_plan(moments_df.join(batch_df, KEY_PAIR, "left_semi")))
        )
        == 1
    )
    assert not spark.catalog.listTables()


def test_ranked_neighbours_avoid_range_partitioning(matrix, ratings):
    with recorded_plans() as plans:
        ranked_df = item_cf.ranked_neighbours(matrix, ratings)
    assert not any(
        "rangepartitioning" in plan for plan in [*plans, final_plan(ranked_df)]
    )


def test_candidate_neighbour_ids_are_joined_before_fan_out(matrix, ratings):
    candidates_df = item_cf.candidate_neighbours(matrix, ratings)
    assert all("(rater" in line for line in find_exchanges(final_plan(candidates_df)))


def test_one_star_weights_avoid_shuffle_by_pair(matrix, ratings):
    weighted_df = item_cf.weighted_neighbours(
        matrix, ratings, item_cf.CoRaters.ONE_STAR
    )
    assert not any("key_a" in line for line in find_exchanges(final_plan(weighted_df)))


def test_neighbour_links_are_packed_into_arrays_without_loss(matrix, ratings):
    requests = matrix.requests(ratings)
    num_arrays, num_links = (
        matrix._link_lists(requests).selectExpr("count(*)", "sum(size(key))").first()
    )
    assert 3 * num_arrays < num_links == matrix.neighbours(requests).count()


def test_predictor_comparison_plan_excludes_pair_keys(matrix, ratings):
    assert "key_a" not in final_plan(evaluation.compare_predictors(matrix, ratings))


def test_large_batch_joins_stored_moments_with_one_shuffle(matrix, ratings):
    weighted_df = item_cf.weighted_neighbours(matrix.for_many_batches(), ratings)
    assert len(find_exchanges(final_plan(weighted_df))) == 1
    assert_same_rows(weighted_df, item_cf.weighted_neighbours(matrix, ratings))


def test_business_keys_are_compact_and_ordered_across_partitions(spark):
    df = spark.range(10, numPartitions=3).selectExpr(
        "id", "monotonically_increasing_id() AS key"
    )
    keys = [row.key for row in _with_contiguous_keys(df).collect()]
    assert keys == sorted(set(keys)) and keys[-1] < 12


def test_type_narrowing_is_lossless(spark):
    schema = "a long, b long, c double, d double, e double, f double"
    rows = [(1, 1, 1.0, 1.0, 1.0, 1.0), (2**31 - 1, 2**31, 5.0, 300.0, 3.5, 3.7)]
    dtypes = _narrowest_types(create_df(spark, rows, schema))
    assert list(dtypes.values()) == [
        "int",
        "bigint",
        "tinyint",
        "int",
        "float",
        "double",
    ]


def test_business_id_is_dropped_after_surrogate_key_lookup(ratings):
    with recorded_plans() as plans:
        RatingMatrix.of(ratings)
    after_shuffle_by_user = plans[-1].split("Exchange hashpartitioning(user_id")[0]
    assert "business_id" not in after_shuffle_by_user


def test_published_ids_are_compressed(spark, tmp_path):
    ids_df = spark.range(20_000, numPartitions=1).selectExpr(
        "md5(string(id)) AS user_id"
    )
    publish_table(ids_df, str(tmp_path / "ids"))
    assert (
        sum(part.stat().st_size for part in tmp_path.glob("ids/*.parquet"))
        < 20_000 * 24
    )


def test_requested_weights_avoid_shuffle_by_business_or_neighbour_key(matrix, ratings):
    with recorded_plans() as plans:
        plans.append(final_plan(item_cf.requested_weights(matrix, ratings)))
    keys = ("key_a", "business_key", "neighbour_key")
    assert not any(
        key in line for plan in plans for line in find_exchanges(plan) for key in keys
    )


def test_predict_looks_up_pair_ids_once(matrix, ratings):
    with recorded_plans() as plans:
        plans.append(final_plan(item_cf.predict(matrix, ratings)))
    assert sum("hashpartitioning(user_id" in plan for plan in plans) == 1
