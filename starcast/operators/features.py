"""The features that the tree model learns from, and how they reach a (user, business) pair."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from starcast.functions import business as decode
from starcast.operators.ordering import latest_per_key, running_max
from starcast.operators.ratings import PAIR_COLUMNS, labelled, usable
from starcast.operators.skew import is_small_input, join_lookups, repartition_if_needed
from starcast.session import run_concurrently
from starcast.storage import stage

# Source fields for the model's 40 features, in model order: 15 user profile fields, 5 business
# profile fields, the price range, 15 attribute flags, and 4 fields from the user's last review.
USER_FIELDS = (
    "useful",
    "compliment_hot",
    "fans",
    "review_count",
    "average_stars",
    "compliment_funny",
    "compliment_more",
    "compliment_cool",
    "compliment_profile",
    "compliment_note",
    "compliment_cute",
    "compliment_list",
    "compliment_plain",
    "compliment_writer",
    "compliment_photos",
)
BUSINESS_FIELDS = ("review_count", "stars", "is_open", "latitude", "longitude")
FLAG_ATTRIBUTES = {
    "b_accepts_credit_cards": "BusinessAcceptsCreditCards",
    "b_bike_parking": "BikeParking",
    "b_outdoor_seating": "OutdoorSeating",
    "b_good_for_groups": "RestaurantsGoodForGroups",
    "b_delivery": "RestaurantsDelivery",
    "b_caters": "Caters",
    "b_has_tv": "HasTV",
    "b_reservations": "RestaurantsReservations",
    "b_table_service": "RestaurantsTableService",
    "b_outdoor_seating_2": "OutdoorSeating",
    "b_by_appointment_only": "ByAppointmentOnly",
    "b_take_out": "RestaurantsTakeOut",
    "b_accepts_insurance": "AcceptsInsurance",
    "b_wheelchair_accessible": "WheelchairAccessible",
    "b_good_for_kids": "GoodForKids",
}
REVIEW_FIELDS = ("stars", "useful", "funny", "cool")

USER_FEATURES = tuple(f"u_{field}" for field in USER_FIELDS)
BUSINESS_FEATURES = (
    *(f"b_{field}" for field in BUSINESS_FIELDS),
    "b_price_range",
    *FLAG_ATTRIBUTES,
)
REVIEW_FEATURES = tuple(f"r_{field}" for field in REVIEW_FIELDS)
FEATURES = (*USER_FEATURES, *BUSINESS_FEATURES, *REVIEW_FEATURES)
EXTRA_FEATURES = ("tip_likes", "category_count", "weekly_hours", "parking_options")


def to_feature_exprs(prefix: str, fields: tuple[str, ...]) -> list[str]:
    """Build SQL expressions that cast each field to double and alias it with ``prefix``."""
    return [f"double({field}) AS {prefix}_{field}" for field in fields]


def latest_business_profiles(
    businesses: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select ``business_id`` and the given columns or expressions from each business's last row."""
    selected = businesses.select("business_id", "seq", *columns)
    return latest_per_key(selected, ["business_id"]).drop("seq")


def user_features(profiles: DataFrame) -> DataFrame:
    """Extract ``USER_FEATURES`` from each user's latest profile."""
    features = profiles.selectExpr(
        "user_id", "seq", *to_feature_exprs("u", USER_FIELDS)
    )
    return latest_per_key(features, ["user_id"]).drop("seq")


def business_features(businesses: DataFrame) -> DataFrame:
    """Extract ``BUSINESS_FEATURES`` from each business's latest profile.

    Attributes are decoded before deduplication to shuffle numeric columns instead of maps.
    """
    attributes = col("attributes")
    return latest_business_profiles(
        businesses,
        *map(expr, to_feature_exprs("b", BUSINESS_FIELDS)),
        decode.price_range(attributes).cast("double").alias("b_price_range"),
        *[
            decode.has_attribute(attributes, key).cast("double").alias(name)
            for name, key in FLAG_ATTRIBUTES.items()
        ],
    )


def last_reviews(reviews: DataFrame) -> DataFrame:
    """Return ``review_seq`` and ``REVIEW_FEATURES`` for each user's last review in file order."""
    user_reviews = reviews.filter("user_id IS NOT NULL").selectExpr(
        "user_id", "seq AS review_seq", *to_feature_exprs("r", REVIEW_FIELDS)
    )
    return latest_per_key(user_reviews, ["user_id"], order="review_seq")


def last_tips(tips: DataFrame) -> DataFrame:
    """Return ``tip_seq`` and ``likes`` for each user's last tip in file order."""
    user_tips = tips.filter("user_id IS NOT NULL").selectExpr(
        "user_id", "seq AS tip_seq", "likes"
    )
    return latest_per_key(user_tips, ["user_id"], order="tip_seq")


def previous_reviews(reviews: DataFrame) -> DataFrame:
    """For each timestamped review, return features from the user's latest strictly earlier review.

    Unlike the last review in file order, this is never the review being predicted. Each review
    adds two rows to the user's timeline: a probe row and a data row. Probe rows sort before data
    rows with the same timestamp, so they only pick up earlier reviews.
    """
    review_struct = (
        f"struct(written_at, seq, {', '.join(to_feature_exprs('r', REVIEW_FIELDS))})"
    )
    timeline = reviews.filter(
        "user_id IS NOT NULL AND written_at IS NOT NULL"
    ).selectExpr(
        "user_id",
        "written_at",
        "seq",
        f"stack(2, false, NULL, true, {review_struct}) AS (is_seen, previous)",
    )
    return (
        running_max(timeline, ["user_id"], ["written_at", "is_seen", "seq"], "previous")
        .filter("NOT is_seen")
        .selectExpr(
            "seq",
            "user_id",
            "previous.seq AS previous_seq",
            *[f"previous.{name}" for name in REVIEW_FEATURES],
        )
    )


def without_own_review(
    features: DataFrame, reviews: DataFrame, prefix: str = ""
) -> DataFrame:
    """Recompute ``REVIEW_FEATURES`` from the user's last review of a *different* business.

    A review of the row's own business nearly always leaks the label. If ``prefix`` is set, the new
    features are added as prefixed columns instead of overwriting the existing ones.
    """
    review = expr(
        f"struct(business_id, {', '.join(to_feature_exprs('r', REVIEW_FIELDS))}) AS review"
    )
    user_reviews = reviews.filter("user_id IS NOT NULL").select(
        "user_id", "seq", review
    )
    latest = stage(
        user_reviews.groupBy("user_id").agg(expr("max_by(review, seq) AS last")),
        "reviews",
    )
    fallback_reviews = (
        join_lookups(user_reviews, (latest, "user_id"))
        .filter("NOT review.business_id <=> last.business_id")
        .groupBy("user_id")
        .agg(expr("max_by(review, seq) AS runner_up"))
    )
    is_same_business = expr("has_features AND business_id = last.business_id")
    new_columns = {
        prefix
        + name: when(is_same_business, col(f"runner_up.{name}")).otherwise(col(name))
        for name in REVIEW_FEATURES
    }
    lookup = latest.join(fallback_reviews, "user_id", "left")
    columns = dict.fromkeys([*features.columns, *new_columns])
    return (
        join_lookups(features, (lookup, "user_id"))
        .withColumns(new_columns)
        .select(*columns)
    )


def with_profile_vectors(
    pairs: DataFrame, profiles: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Add a ``features`` array (user, then business), dropping pairs that lack either profile."""
    lookups = (user_features(profiles), "user_id"), (
        business_features(businesses),
        "business_id",
    )
    vector = expr(f"array({', '.join(USER_FEATURES + BUSINESS_FEATURES)}) AS features")
    return join_lookups(pairs, *lookups, how="inner").select(*pairs.columns, vector)


def with_extra_features(
    pairs: DataFrame, tips: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Add ``EXTRA_FEATURES``, candidate features that the standard model does not use."""
    business_details = latest_business_profiles(
        businesses,
        decode.category_count(col("categories")).alias("category_count"),
        decode.weekly_hours(col("hours")).alias("weekly_hours"),
        decode.parking_options(col("attributes")).alias("parking_options"),
    )
    tip_likes = last_tips(tips).selectExpr("user_id", "likes AS tip_likes")
    joined = join_lookups(
        pairs, (tip_likes, "user_id"), (business_details, "business_id")
    )
    return joined.select(*pairs.columns, *EXTRA_FEATURES)


def training_rows(ratings: DataFrame) -> DataFrame:
    """Return the valid ratings, with ``stars`` renamed to ``label``."""
    return usable(ratings).selectExpr("seq", *PAIR_COLUMNS, "stars AS label")


@dataclass(frozen=True)
class FeatureLookups:
    """User and business feature tables keyed by ID. Users must have both a profile and a review."""

    users: DataFrame
    businesses: DataFrame

    @classmethod
    def of(
        cls, profiles: DataFrame, businesses: DataFrame, reviews: DataFrame
    ) -> "FeatureLookups":
        users = user_features(profiles).join(
            last_reviews(reviews).drop("review_seq"), "user_id"
        )
        return cls(users, business_features(businesses))

    def staged(self) -> "FeatureLookups":
        """Materialise both lookup tables so that a job can reuse them without recomputation."""
        return FeatureLookups(
            *run_concurrently(
                self.users.sparkSession,
                lambda: stage(self.users, "user_features"),
                lambda: stage(self.businesses, "business_features"),
            )
        )

    def enrich(self, pairs: DataFrame) -> DataFrame:
        """Add ``has_features`` and ``FEATURES``. If any lookup misses, all features are null."""
        joined = join_lookups(
            pairs,
            (self.users.selectExpr("*", "true AS _has_user"), "user_id"),
            (self.businesses.selectExpr("*", "true AS _has_business"), "business_id"),
        )
        has_features = "_has_user IS NOT NULL AND _has_business IS NOT NULL"
        return joined.selectExpr(
            *pairs.columns,
            f"{has_features} AS has_features",
            *[f"if({has_features}, {name}, NULL) AS {name}" for name in FEATURES],
        )

    def training_table(self, ratings: DataFrame) -> DataFrame:
        """Return the features and ``label`` for every valid rating."""
        rows = training_rows(ratings)
        if is_small_input(self.users) and is_small_input(self.businesses):
            # Both lookups are broadcast, so there is no join shuffle to redistribute the rows.
            rows = repartition_if_needed(rows)
        return self.enrich(rows).selectExpr(
            "seq", *PAIR_COLUMNS, "has_features", *FEATURES, "label"
        )

    def scoring_table(self, pairs: DataFrame) -> DataFrame:
        """Return the features for every pair, omitting ``stars`` to prevent label leakage."""
        return self.enrich(pairs.select("seq", *PAIR_COLUMNS))

    def held_out_table(self, pairs: DataFrame) -> DataFrame:
        """Return the features for labelled pairs, with the actual rating as ``label``."""
        return self.enrich(
            labelled(pairs).selectExpr("seq", *PAIR_COLUMNS, "stars AS label")
        )
