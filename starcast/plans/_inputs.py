"""Input loaders shared by the batch jobs."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import boosting
from starcast.operators.boosting import BoostedTrees
from starcast.operators.features import FeatureLookups
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ratings import labelled
from starcast.sources.tables import read_table


def load_rating_matrix(spark: SparkSession, data_dir: str) -> RatingMatrix:
    return RatingMatrix.of(read_table(spark, data_dir, "ratings"))


def load_pairs_to_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all candidate pairs without the ``stars`` label."""
    return read_table(spark, data_dir, "candidate_pairs").drop("stars")


def load_labelled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the candidate pairs that have a label, including duplicates and rows with null IDs."""
    return labelled(read_table(spark, data_dir, "candidate_pairs"))


def load_feature_lookups(spark: SparkSession, data_dir: str) -> FeatureLookups:
    return FeatureLookups.of(
        read_table(spark, data_dir, "user_profiles"),
        read_table(spark, data_dir, "businesses"),
        read_table(spark, data_dir, "reviews"),
    )


def load_or_fit_tree_model(
    spark: SparkSession,
    data_dir: str,
    lookups: FeatureLookups,
    model_dir: str | None = None,
) -> BoostedTrees:
    """Load the model from ``model_dir`` if given; otherwise fit the default model on ratings."""
    if model_dir:
        return BoostedTrees.load(spark, model_dir)
    return boosting.fit(lookups.training_table(read_table(spark, data_dir, "ratings")))
