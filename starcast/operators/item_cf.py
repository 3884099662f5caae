"""Item-based collaborative filtering.

A user's rating for a target business is predicted as the weighted mean of their ratings for other
businesses (the neighbours). A neighbour's weight is its Pearson similarity to the target over
their co-raters, or the ratio of the two mean ratings if there are no co-raters. All neighbours
with a positive weight contribute, and the rest are ignored.
"""

from enum import Enum

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, isnull, row_number, struct, when

from starcast.functions.similarity import (
    centred_sums,
    desc_rounded,
    has_zero_variance,
    neighbour_weight,
    pearson,
)
from starcast.operators.matrix import (
    KEY_PAIR,
    REQUEST_KEY,
    RatingMatrix,
    moments_by_pair,
)
from starcast.operators.ordering import SortOrder, rank_within_group
from starcast.operators.ratings import PAIR_COLUMNS
from starcast.operators.skew import (
    salted_many_to_many_join,
    find_hot_keys_from_counts,
    is_small_input,
    join_lookups,
    salted_join,
)
from starcast.storage import stage

_TARGET_AND_NEIGHBOUR = [
    "if(target_is_a, key_a, key_b) AS business_key",
    "if(target_is_a, key_b, key_a) AS neighbour_key",
]


class CoRaters(Enum):
    """Which co-raters to include: all of them, or only those who gave the neighbour one star."""

    ALL = "all"
    ONE_STAR = "one_star"

    @property
    def neighbour_stars(self) -> float | None:
        """The rating a co-rater must have given the neighbour, or ``None`` for no filter."""
        return 1 if self is CoRaters.ONE_STAR else None


def predict(
    matrix: RatingMatrix, pairs: DataFrame, co_raters: CoRaters = CoRaters.ALL
) -> DataFrame:
    """Add ``route`` and ``prediction`` to every row of ``pairs``.

    ============ ==================================== =======================
    route        condition                            prediction
    ============ ==================================== =======================
    cf           some neighbour has a positive weight the weighted mean
    no_neighbour no neighbour has a positive weight   the business's mean
    cold_user    only the user has no ratings         the business's mean
    cold_item    only the business has no ratings     the user's mean
    cold_both    neither has ratings                  the global mean
    ============ ==================================== =======================
    """
    with_means, requests = matrix.means_and_requests(pairs)
    weights = _compute_neighbour_weights(matrix, requests, co_raters)
    scores = weights.groupBy(*REQUEST_KEY).agg(
        expr("sum(weight * stars) / sum(weight) AS cf_stars")
    )
    return join_lookups(with_means, (scores, REQUEST_KEY)).selectExpr(
        *pairs.columns,
        """CASE WHEN cf_stars IS NOT NULL THEN 'cf'
                WHEN user_mean IS NULL AND business_mean IS NULL THEN 'cold_both'
                WHEN user_mean IS NULL THEN 'cold_user'
                WHEN business_mean IS NULL THEN 'cold_item'
                ELSE 'no_neighbour'
           END AS route""",
        "coalesce(cf_stars, fallback_stars) AS prediction",
    )


def weighted_neighbours(
    matrix: RatingMatrix, pairs: DataFrame, co_raters: CoRaters = CoRaters.ALL
) -> DataFrame:
    """Return each distinct pair's neighbours with the user's ``stars`` and a ``weight``.

    Weights are null or positive. IDs are encoded as the matrix's keys: ``user_key``,
    ``business_key`` and ``neighbour_key``.
    """
    return _compute_neighbour_weights(matrix, matrix.requests(pairs), co_raters)


def _compute_neighbour_weights(
    matrix: RatingMatrix, requests: DataFrame, co_raters: CoRaters
) -> DataFrame:
    if matrix.short_moments is None and matrix.suits_lists(requests):
        moments = matrix.neighbour_moments(requests, co_raters.neighbour_stars)
    else:
        extra_columns = "rater.key AS user_key", "neighbour.stars"
        business_pairs = _as_business_pairs(
            matrix.neighbours(requests), co_raters, *extra_columns
        )
        if not is_small_input(business_pairs):
            business_pairs = stage(business_pairs, "links")
        moments = _with_moments(matrix, requests, business_pairs, co_raters)
    return _with_weights(moments).selectExpr(
        "user_key", *_TARGET_AND_NEIGHBOUR, "stars", "weight"
    )


def candidate_neighbours(matrix: RatingMatrix, pairs: DataFrame) -> DataFrame:
    """Join each distinct pair to all of its user's ratings, excluding cold-start pairs."""
    # Map keys back to IDs before the join fans out, to avoid shuffling the larger result.
    requests = matrix.requests(pairs).selectExpr(
        "user_key AS rater", "user_key", "target.key AS business_key"
    )
    ratings = matrix.cells.selectExpr(
        "user_key AS rater", "business_key AS neighbour_key", "stars"
    )
    requests, ratings = (
        stage(matrix.with_ids(df), "named") for df in (requests, ratings)
    )
    return salted_many_to_many_join(requests, ratings, "rater").select(
        *PAIR_COLUMNS, "neighbour_id", "stars"
    )


def requested_co_ratings(
    matrix: RatingMatrix, pairs: DataFrame, co_raters: CoRaters = CoRaters.ALL
) -> DataFrame:
    """Return the target and neighbour ratings of each co-rater used by ``requested_weights``."""
    requests = matrix.requests(pairs)
    business_pairs = matrix.neighbours(requests).selectExpr(
        "target.key AS key_a",
        "neighbour.key AS key_b",
        "least(target.count, neighbour.count) AS most_raters",
    )
    business_pairs = stage(business_pairs.distinct(), "wanted")
    hot_keys = (
        {}
        if is_small_input(business_pairs)
        else find_hot_keys_from_counts(business_pairs, KEY_PAIR, col("most_raters"))
    )
    co_rater_filter = "true" if co_raters is CoRaters.ALL else "stars_b = 1"
    co_ratings = matrix.co_ratings(requests, business_pairs, co_rater_filter)
    return matrix.with_ids(
        salted_join(
            co_ratings, business_pairs, KEY_PAIR, hot_keys, "left_semi"
        ).selectExpr(
            "key_a AS business_key",
            "key_b AS neighbour_key",
            "rater.key AS user_key",
            "stars_a AS stars",
            "stars_b AS neighbour_stars",
        )
    )


def requested_weights(
    matrix: RatingMatrix, pairs: DataFrame, co_raters: CoRaters = CoRaters.ALL
) -> DataFrame:
    """Return the ``weight`` and its ``basis`` for each (target, neighbour) needed by ``pairs``."""
    requests = matrix.requests(pairs)
    columns = [
        *_TARGET_AND_NEIGHBOUR,
        "coalesce(common, 0) AS co_raters",
        "basis",
        "similarity",
    ]
    if matrix.short_moments is None and matrix.suits_lists(requests):
        moments = matrix.neighbour_moments(
            requests, co_raters.neighbour_stars, per_user=False
        )
        similarities = _with_weights(moments).selectExpr("owner", "owner_id", *columns)
        with_ids = matrix.with_pair_ids(similarities, requests)
    else:
        business_pairs = _as_business_pairs(
            matrix.neighbours(requests), co_raters
        ).distinct()
        moments = _with_moments(
            matrix, requests, stage(business_pairs, "links"), co_raters
        )
        with_ids = matrix.with_ids(_with_weights(moments).selectExpr(*columns))
    return with_ids.withColumn("weight", neighbour_weight(col("similarity")))


def ranked_neighbours(
    matrix: RatingMatrix, pairs: DataFrame, co_raters: CoRaters = CoRaters.ALL
) -> DataFrame:
    """Return each pair's positive-weight neighbours with a 1-based ``neighbour_rank``."""
    requests = matrix.requests(pairs)
    positive_weights = stage(
        _compute_neighbour_weights(matrix, requests, co_raters), "neighbours"
    ).filter("weight > 0")
    if matrix.hot_users:
        ranked = rank_within_group(
            positive_weights, REQUEST_KEY, neighbour_sort_order()
        ).selectExpr(
            *REQUEST_KEY, "neighbour_key", "place AS neighbour_rank", "weight", "stars"
        )
        return matrix.with_ids(ranked)
    # With no hot users to skew a partition, the ranking window and ID join can share one shuffle.
    request_keys = requests.selectExpr("user_key", "target.key AS business_key")
    request_ids = matrix.with_ids(
        request_keys.select("*", struct(*REQUEST_KEY).alias("request"))
    )
    neighbour_ids = matrix.businesses.selectExpr(
        "key AS neighbour_key", "business_id AS neighbour_id"
    )
    rank = row_number().over(
        Window.partitionBy(*REQUEST_KEY).orderBy(*neighbour_sort_order())
    )
    return (
        salted_join(
            positive_weights, neighbour_ids, "neighbour_key", matrix.hot_businesses
        )
        .withColumn("neighbour_rank", rank.cast("long"))
        .join(request_ids.select(*PAIR_COLUMNS, "request.*"), REQUEST_KEY, "left")
        .select(*PAIR_COLUMNS, "neighbour_id", "neighbour_rank", "weight", "stars")
    )


def neighbour_sort_order() -> SortOrder:
    """Return the sort order for a pair's neighbours: descending weight, with ties broken by ID."""
    return [desc_rounded("weight"), "neighbour_key"]


def _as_business_pairs(
    neighbours: DataFrame, co_raters: CoRaters, *extra_columns: str
) -> DataFrame:
    """Map target and neighbour to a and b, ordering symmetric pairs by key to compute each once."""
    target_is_a = "target.key <= neighbour.key" if co_raters is CoRaters.ALL else "true"
    pair_exprs = [
        f"if({target_is_a}, {first}.{field}, {second}.{field}) AS {field}_{side}"
        for side, first, second in (
            ("a", "target", "neighbour"),
            ("b", "neighbour", "target"),
        )
        for field in ("key", "count", "total")
    ]
    return neighbours.selectExpr(
        *extra_columns, f"{target_is_a} AS target_is_a", *pair_exprs
    )


def _with_moments(
    matrix: RatingMatrix,
    requests: DataFrame,
    business_pairs: DataFrame,
    co_raters: CoRaters,
) -> DataFrame:
    if co_raters is CoRaters.ALL:
        return matrix.with_moments(requests, business_pairs)
    moments = moments_by_pair(
        matrix.co_ratings(requests, business_pairs, "stars_b = 1")
    )
    # Force a sort-merge join to prevent a broadcast: Spark estimates the size of the moments from
    # the input pages, which are far smaller.
    return join_lookups(business_pairs, (moments.hint("merge"), KEY_PAIR))


def _with_weights(moments: DataFrame) -> DataFrame:
    no_co_raters = isnull("common")
    basis = (
        when(no_co_raters, "mean_ratio")
        .when(has_zero_variance(), "flat")
        .otherwise("pearson")
    )
    mean_a = "total_a / count_a"
    mean_b = "total_b / count_b"
    mean_ratio = expr(
        f"if(target_is_a, try_divide({mean_a}, {mean_b}), try_divide({mean_b}, {mean_a}))"
    )
    similarity = when(no_co_raters, mean_ratio).otherwise(pearson())
    return (
        moments.withColumns(centred_sums())
        .withColumns({"basis": basis, "similarity": similarity})
        .withColumn("weight", neighbour_weight(col("similarity")))
    )
