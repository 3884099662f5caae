"""Idempotent upserts of new deliveries into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators.features import BUSINESS_FEATURES, business_features
from starcast.operators.ratings import PAIR_COLUMNS, deduplicate_ratings
from starcast.stores.versioned import KeyedTable


class RatingStore:
    """Stores the current and initial rating for each user-business pair."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, PAIR_COLUMNS)

    def start(self, ratings: DataFrame) -> None:
        """Write the initial snapshot if it does not already exist."""
        columns = ["stars", "stars AS previous_stars", "bigint(NULL) AS update_seq"]
        self._table.upsert(
            deduplicate_ratings(ratings).selectExpr(*PAIR_COLUMNS, *columns), version=0
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert updates over the initial ratings, keeping the highest ``seq`` across batches."""
        existing_df = self._table.rows_for(updates).drop("stars")
        self._table.upsert(
            deduplicate_ratings(updates)
            .join(existing_df, PAIR_COLUMNS, "left")
            .filter("update_seq IS NULL OR seq > update_seq")
            .selectExpr(*PAIR_COLUMNS, "stars", "previous_stars", "seq AS update_seq")
        )

    def read(self) -> DataFrame:
        return self._table.read().selectExpr(
            *PAIR_COLUMNS,
            "stars",
            "previous_stars",
            """CASE WHEN previous_stars IS NULL THEN 'inserted'
                    WHEN previous_stars != stars THEN 'changed'
                    ELSE 'unchanged'
               END AS status""",
        )


class BusinessFeatureStore:
    """Stores features per business, with a change ``status`` relative to the initial snapshot."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ["business_id"])

    def start(self, businesses: DataFrame) -> None:
        """Write the initial snapshot if it does not already exist."""
        self._upsert(business_features(businesses), status="'kept'", version=0)

    def merge(self, profiles: DataFrame) -> None:
        """Upsert each business's latest profile, overwriting the entire row, even with nulls."""
        existing_df = self._table.rows_for(profiles).select("business_id", "status")
        updates_df = business_features(profiles).join(
            existing_df, "business_id", "left"
        )
        self._upsert(
            updates_df, status="if(status != 'inserted', 'replaced', 'inserted')"
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _upsert(
        self, features: DataFrame, status: str, version: int | None = None
    ) -> None:
        df = features.selectExpr(
            "business_id", f"{status} AS status", *BUSINESS_FEATURES
        )
        self._table.upsert(df, version)
