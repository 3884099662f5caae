"""Point-in-time training data, with features computed as of just before each rating.

No row's features use its own rating or a later one, which prevents label leakage. Timelines are
split into sorted ranges, so a hot key (a business with a third of all ratings) overloads no task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from starcast.operators.features import REVIEW_FEATURES, REVIEW_FIELDS, to_feature_exprs
from starcast.operators.ordering import running_max, running_sums
from starcast.operators.ratings import PAIR_COLUMNS, usable
from starcast.operators.skew import join_lookups
from starcast.session import run_concurrently
from starcast.storage import stage


def build_point_in_time_table(
    reviews: DataFrame, updates: DataFrame, tips: DataFrame
) -> DataFrame:
    """Join each timestamped rating to the means, last review and last tip strictly before it."""
    columns = ["seq", *PAIR_COLUMNS, "stars AS label"]
    review_ratings = usable(reviews).selectExpr(
        "'review' AS origin", *columns, "written_at AS at"
    )
    update_ratings = (
        usable(updates).selectExpr("'update'", *columns, "rated_at").distinct()
    )
    ratings = stage(
        review_ratings.union(update_ratings).filter("at IS NOT NULL"), "dated"
    )
    business_stats, user_stats, user_activity = run_concurrently(
        reviews.sparkSession,
        lambda: _prior_rating_means(ratings, "business"),
        lambda: _prior_rating_means(ratings, "user"),
        lambda: _prior_reviews_and_tips(ratings, reviews, tips),
    )
    user_lookup = user_stats.join(user_activity, ["user_id", "at"]), ["user_id", "at"]
    return join_lookups(
        ratings, user_lookup, (business_stats, ["business_id", "at"])
    ).selectExpr(
        "origin",
        "seq",
        *PAIR_COLUMNS,
        *[
            f"{entity}_{stat}"
            for entity in ("user", "business")
            for stat in ("ratings", "mean")
        ],
        "review.seq AS review_seq",
        *[f"review.{name}" for name in REVIEW_FEATURES],
        "tip.likes AS tip_likes",
        "label",
    )


def _prior_rating_means(ratings: DataFrame, entity: str) -> DataFrame:
    """Compute the count and mean of earlier ratings for each user or business at each timestamp."""
    timestamp_totals = (
        ratings.groupBy(f"{entity}_id", "at")
        .agg(expr("count(*) AS count_now"), expr("sum(label) AS total_now"))
        .withColumns({"count": col("count_now"), "total": col("total_now")})
    )
    return running_sums(
        timestamp_totals, [f"{entity}_id"], ["at"], ["count", "total"]
    ).selectExpr(
        f"{entity}_id",
        "at",
        f"count - count_now AS {entity}_ratings",
        f"try_divide(total - total_now, count - count_now) AS {entity}_mean",
    )


def _prior_reviews_and_tips(
    ratings: DataFrame, reviews: DataFrame, tips: DataFrame
) -> DataFrame:
    """Return each user's latest ``review`` and ``tip`` strictly before each rating timestamp."""

    def to_events(df: DataFrame, name: str, *fields: str) -> DataFrame:
        payload = f"struct(written_at, seq, {', '.join(fields)}) AS {name}"
        valid_rows = df.dropna(subset=["user_id", "written_at"])
        return valid_rows.selectExpr("user_id", "written_at AS at", "seq", payload)

    # Probe rows have a null seq, so they sort before reviews and tips with the same timestamp.
    timeline = ratings.select("user_id", "at").distinct()
    for events in (
        to_events(reviews, "review", *to_feature_exprs("r", REVIEW_FIELDS)),
        to_events(tips, "tip", "likes"),
    ):
        timeline = timeline.unionByName(events, allowMissingColumns=True)
    latest = running_max(timeline, ["user_id"], ["at", "seq"], "review", "tip")
    return latest.filter("seq IS NULL").drop("seq")
