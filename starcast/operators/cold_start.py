"""Cold-start recommendations and estimates for users and businesses with no ratings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, struct

from starcast.functions.geo import AXES, chord_km, position
from starcast.functions.similarity import desc_rounded
from starcast.operators.features import latest_business_profiles
from starcast.operators.nearby import sum_within_radius
from starcast.operators.ordering import top_per_group
from starcast.operators.ratings import aggregate_ratings
from starcast.operators.skew import join_lookups
from starcast.storage import stage


def top_businesses_per_city(
    ratings: DataFrame, businesses: DataFrame, top_n: int = 10, min_ratings: int = 5
) -> DataFrame:
    """Return each city's top-rated open businesses as recommendations for cold-start users."""
    eligible = (
        aggregate_ratings(ratings, "business_id")
        .filter(col("rating_count") >= min_ratings)
        .join(latest_business_profiles(businesses, "city", "is_open"), "business_id")
        .filter("city IS NOT NULL AND is_open = 1")
    )
    sort_order = [desc_rounded("mean_stars"), desc("rating_count"), "business_id"]
    top_businesses = top_per_group(eligible, ["city"], sort_order, top_n, "list_rank")
    return top_businesses.select(
        "city", "list_rank", "business_id", "rating_count", "mean_stars"
    )


def estimate_from_nearby(
    ratings: DataFrame, businesses: DataFrame, radius_km: float = 1
) -> DataFrame:
    """For each unrated business, count nearby rated businesses and average their mean ratings."""
    locations = stage(
        latest_business_profiles(businesses, "latitude", "longitude")
        .join(aggregate_ratings(ratings, "business_id"), "business_id", "left")
        .withColumns(position(col("latitude"), col("longitude")))
        .select("business_id", "mean_stars", struct(*AXES).alias("centre")),
        "places",
    )
    rated = locations.filter("mean_stars IS NOT NULL")
    unrated = locations.filter("mean_stars IS NULL")
    has_coordinates = "centre.x IS NOT NULL"
    nearby_totals = sum_within_radius(
        unrated.filter(has_coordinates).select("centre").distinct(),
        rated.filter(has_coordinates).selectExpr(
            "centre AS place", "1 AS count", "mean_stars AS total"
        ),
        chord_km(radius_km),
    )
    return join_lookups(unrated, (nearby_totals, "centre")).selectExpr(
        "business_id", "coalesce(count, 0) AS nearby_count", "total / count AS estimate"
    )
