"""Ratings table operations: filtering, means, fallbacks, lookup indexes and data quality metrics.

Ratings have the columns ``seq``, ``user_id``, ``business_id`` and ``stars``. A user may rate a
business several times. Means include every such rating; everything else uses only the latest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
)

from starcast.operators.ordering import latest_per_key, rank_within_group
from starcast.operators.skew import join_lookups

PAIR_COLUMNS = ["user_id", "business_id"]
RATING_COLUMNS = ["seq", *PAIR_COLUMNS, "stars"]


def usable(ratings: DataFrame) -> DataFrame:
    """Return the rows with non-null ``user_id``, ``business_id`` and ``stars``."""
    return ratings.filter(
        "user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL"
    )


def labelled(pairs: DataFrame) -> DataFrame:
    """Return the pairs with a non-null ``stars`` label."""
    return pairs.filter("stars IS NOT NULL")


def deduplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating for each user-business pair."""
    return latest_per_key(usable(ratings).select(*RATING_COLUMNS), PAIR_COLUMNS)


def aggregate_ratings(ratings: DataFrame, key: str) -> DataFrame:
    """Compute ``rating_count``, ``star_total`` and ``mean_stars`` per user or per business."""
    return (
        usable(ratings)
        .groupBy(key)
        .agg(expr("count(*) AS rating_count"), expr("sum(stars) AS star_total"))
        .withColumn("mean_stars", expr("star_total / rating_count"))
    )


def aggregate_ratings_by_kind(ratings: DataFrame) -> DataFrame:
    """Compute rating counts and star totals for both users and businesses in a single pass."""
    unpivot_sql = (
        "stack(2, 'user', user_id, 'business', business_id) AS (kind, entity_id)"
    )
    return (
        usable(ratings)
        .selectExpr(unpivot_sql, "stars")
        .groupBy("kind", "entity_id")
        .agg(expr("count(*) AS rating_count"), expr("sum(stars) AS star_total"))
    )


def overall_mean(entity_totals: DataFrame) -> Column:
    """Return the global mean from ``aggregate_ratings`` output as a scalar subquery; null if empty."""
    return entity_totals.selectExpr("sum(star_total) / sum(rating_count)").scalar()


def with_means(pairs: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Add fallback means for predictions, given ``aggregate_ratings`` of users and businesses.

    ``user_mean`` and ``business_mean`` are null for an id without ratings. ``fallback_stars`` is
    the first non-null of ``business_mean``, ``user_mean`` and ``overall_mean``. Any extra columns
    in the two tables are passed through.
    """
    total_columns = ["rating_count", "star_total"]
    user_means = users.drop(*total_columns).withColumnRenamed("mean_stars", "user_mean")
    business_means = businesses.drop(*total_columns).withColumnRenamed(
        "mean_stars", "business_mean"
    )
    return (
        join_lookups(pairs, (user_means, "user_id"), (business_means, "business_id"))
        .withColumn("overall_mean", overall_mean(businesses))
        .withColumn(
            "fallback_stars", coalesce("business_mean", "user_mean", "overall_mean")
        )
    )


def assign_routes(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Flag whether each pair's user, its business and the pair itself appear in the ratings."""
    rated_pairs = (
        usable(ratings).select(*PAIR_COLUMNS).distinct().withColumn("rated", lit(True))
    )
    enriched_pairs = with_means(
        pairs,
        aggregate_ratings(ratings, "user_id"),
        aggregate_ratings(ratings, "business_id"),
    )
    return join_lookups(
        enriched_pairs, (rated_pairs, PAIR_COLUMNS), skew_of=pairs
    ).selectExpr(
        *pairs.columns,
        "user_mean IS NOT NULL AS user_known",
        "business_mean IS NOT NULL AS business_known",
        "rated IS NOT NULL AS already_rated",
        "fallback_stars",
    )


def build_rating_index(
    ratings: DataFrame, key_entity: str, value_entity: str, page_size: int = 1000
) -> DataFrame:
    """Build a paginated index of deduplicated ratings per key entity, sorted by value entity id.

    ``key_entity`` and ``value_entity`` are ``"user"`` and ``"business"``, in either order.
    """
    key_column = f"{key_entity}_id"
    value_column = f"{value_entity}_id"
    return (
        rank_within_group(
            deduplicate_ratings(ratings).drop("seq"), [key_column], [value_column]
        )
        .groupBy(
            key_column,
            expr(f"int((place - 1) DIV {page_size}) + 1 AS page_no"),
            expr(f"group_size AS {value_entity}_count"),
        )
        .agg(sort_array(collect_list(struct(value_column, "stars"))).alias("page"))
        .withColumns(
            {
                f"{value_column}s": col(f"page.{value_column}"),
                "stars": col("page.stars"),
            }
        )
        .drop("page")
    )


def audit_ratings(ratings: DataFrame) -> DataFrame:
    """Return one row of data quality metrics: invalid rows, duplicates, size and key skew."""
    pair_stats = (
        usable(ratings)
        .groupBy(*PAIR_COLUMNS)
        .agg(
            expr("count(*) AS row_count"),
            expr("min(stars) < max(stars) AS conflicting"),
        )
    )
    entity_stats = (
        pair_stats.selectExpr(
            "stack(2, true, user_id, false, business_id) AS (is_user, id)", "*"
        )
        .groupBy("is_user", "id")
        .agg(
            expr("count(*) AS pairs"),
            expr("sum(row_count) AS usable_rows"),
            expr("count_if(row_count > 1) AS repeated"),
            expr("count_if(conflicting) AS conflicting"),
        )
    )
    summary = entity_stats.selectExpr(
        "sum(usable_rows) FILTER (WHERE is_user) AS usable_rows",
        "sum(pairs) FILTER (WHERE is_user) AS pair_count",
        "count_if(is_user) AS user_count",
        "count_if(NOT is_user) AS business_count",
        "sum(repeated) FILTER (WHERE is_user) AS repeated_pairs",
        "sum(conflicting) FILTER (WHERE is_user) AS conflicting_pairs",
        "max(pairs) FILTER (WHERE is_user) AS max_user_pairs",
        "max(pairs) FILTER (WHERE NOT is_user) AS max_business_pairs",
    ).fillna(0)
    return summary.withColumn(
        "total_rows", ratings.selectExpr("count(*)").scalar()
    ).selectExpr(
        "total_rows",
        "total_rows - usable_rows AS skipped_rows",
        "pair_count",
        "user_count",
        "business_count",
        "repeated_pairs",
        "conflicting_pairs",
        "try_divide(pair_count, double(user_count) * business_count) AS density",
        "max_user_pairs",
        "max_business_pairs",
    )
