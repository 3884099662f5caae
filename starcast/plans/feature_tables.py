"""Jobs that build the model's features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from starcast.functions import business as decode
from starcast.operators import features, history
from starcast.operators.ratings import PAIR_COLUMNS
from starcast.plans._inputs import load_feature_lookups, load_pairs_to_score
from starcast.sources.tables import read_table
from starcast.storage import publish_table, scratch_path


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row of 15 features per user from the user profiles.

    Only the latest profile is used; its nulls are not filled from earlier versions.
    """
    return features.user_features(read_table(spark, data_dir, "user_profiles"))


def business_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row of 21 features per business from the business profiles.

    Only the latest profile is used. A flag is 1 only for the exact string ``True``, and an
    unparseable price range defaults to 0.
    """
    return features.business_features(read_table(spark, data_dir, "businesses"))


def last_review_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stars and votes of each user's last review in file order."""
    return features.last_reviews(read_table(spark, data_dir, "reviews"))


def last_tip_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the likes of each user's last tip in file order."""
    return features.last_tips(read_table(spark, data_dir, "tips"))


def previous_review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the features of the user's previous review to each review, avoiding label leakage.

    The previous review must have a strictly earlier ``written_at``, so reviews with the same
    timestamp never match each other.
    """
    return features.previous_reviews(read_table(spark, data_dir, "reviews"))


def business_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the categories listed for each business."""
    count = decode.category_count(col("categories")).alias("category_count")
    return features.latest_business_profiles(
        read_table(spark, data_dir, "businesses"), count
    )


def business_opening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of hours each business is open on each day of the week.

    Returns seven rows per business. Minutes are ignored; missing or unparseable days default to 0.
    """
    day = explode(lit(list(decode.WEEKDAYS)))
    hours_open = decode.open_hours(col("hours")[col("day_name")])
    return (
        features.latest_business_profiles(
            read_table(spark, data_dir, "businesses"), "hours"
        )
        .withColumn("day_name", day)
        .select("business_id", "day_name", hours_open.alias("open_hours"))
    )


def business_parking_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parking options that each business offers."""
    count = decode.parking_options(col("attributes")).alias("parking_options")
    return features.latest_business_profiles(
        read_table(spark, data_dir, "businesses"), count
    )


def pair_profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vector of the 36 profile features for each pair. No review is required."""
    return features.with_profile_vectors(
        load_pairs_to_score(spark, data_dir),
        read_table(spark, data_dir, "user_profiles"),
        read_table(spark, data_dir, "businesses"),
    )


def extra_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach tip likes, category count, weekly hours and parking options to every rating.

    The default model omits these features; ``feature_group_comparison`` measures their impact.
    """
    return features.with_extra_features(
        features.training_rows(read_table(spark, data_dir, "ratings")),
        read_table(spark, data_dir, "tips"),
        read_table(spark, data_dir, "businesses"),
    ).select("seq", *PAIR_COLUMNS, *features.EXTRA_FEATURES, "label")


def training_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the 40 features and the label for every valid rating.

    If the user profile, business profile or user's review is missing, ``has_features`` is false and
    all 40 features are null. These rows are kept so that the model learns a score for such pairs.
    """
    df = load_feature_lookups(spark, data_dir).training_table(
        read_table(spark, data_dir, "ratings")
    )
    return publish_table(df, output_dir or scratch_path(spark, "training_features"))


def scoring_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the 40 features for every candidate pair, excluding the label."""
    df = load_feature_lookups(spark, data_dir).scoring_table(
        load_pairs_to_score(spark, data_dir)
    )
    return publish_table(df, output_dir or scratch_path(spark, "scoring_features"))


def point_in_time_training_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every timestamped rating with its point-in-time means, latest review and latest tip.

    ``origin`` marks the rating as a review or an update. Features use only strictly earlier events.
    """
    tables = [
        read_table(spark, data_dir, name)
        for name in ("reviews", "rating_updates", "tips")
    ]
    path = output_dir or scratch_path(spark, "point_in_time_features")
    return publish_table(history.build_point_in_time_table(*tables), path)
