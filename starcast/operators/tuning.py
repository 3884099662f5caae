"""Model comparison and hyperparameter selection based on validation error.

``training_df`` and ``validation_df`` are feature tables with a ``label`` column.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    col,
    count,
    desc,
    expr,
    lit,
    posexplode,
    row_number,
    struct,
)

from starcast.functions.errors import rmse
from starcast.operators.blend import blend_scores
from starcast.operators.boosting import BoostedTrees
from starcast.operators.evaluation import aggregate_to_rows
from starcast.operators.ratings import usable
from starcast.session import run_concurrently


def baseline_rmse(ratings: DataFrame, pairs: DataFrame) -> Column:
    """Return the RMSE of the global-mean baseline on the labelled pairs, as a scalar subquery."""
    global_mean = usable(ratings).selectExpr("avg(stars)").scalar()
    errors = pairs.select((col("stars") - global_mean).alias("error"))
    return errors.agg(rmse(col("error"))).scalar().alias("baseline_rmse")


def evaluate_models(
    models: Mapping[str | int, BoostedTrees], df: DataFrame, key_col: str
) -> DataFrame:
    """Return each model's key (as ``key_col``), ``evaluated_rows`` and ``rmse`` in one pass."""
    metrics = []
    for i, (key, model) in enumerate(models.items()):
        df = model.score(df).withColumnRenamed("model_score", f"score_{i}")
        metrics.append(
            struct(
                lit(key).alias(key_col),
                count("*").alias("evaluated_rows"),
                rmse(expr(f"label - score_{i}")).alias("rmse"),
            )
        )
    return aggregate_to_rows(df, metrics)


def is_best(*tiebreakers: Column | str) -> Column:
    """Flag the row with the lowest ``rmse`` in a small DataFrame, using ``tiebreakers`` on ties."""
    rank = row_number().over(Window.orderBy(asc_nulls_last("rmse"), *tiebreakers))
    return (rank == 1).alias("is_best")


def error_curve(
    trees: BoostedTrees, training_df: DataFrame, validation_df: DataFrame
) -> DataFrame:
    """Return ``training_rmse`` and validation ``rmse`` of the model at each ``tree_count``."""
    spark = training_df.sparkSession
    training_rmse, validation_rmse = run_concurrently(
        spark,
        lambda: trees.rmse_by_tree_count(training_df),
        lambda: trees.rmse_by_tree_count(validation_df),
    )
    curve = _create_numbered_df(
        spark, "tree_count", training_rmse=training_rmse, rmse=validation_rmse
    )
    return curve.withColumn("rmse", col("rmse").cast("double"))


def compute_feature_importances(spark: SparkSession, trees: BoostedTrees) -> DataFrame:
    """Return each feature's importance (its share of the squared error reduction) and rank."""
    importances = trees.model.featureImportances.toArray().tolist()
    rank = row_number().over(Window.orderBy(desc("importance"), "feature_no"))
    df = _create_numbered_df(
        spark, "feature_no", feature=trees.settings.features, importance=importances
    )
    return df.select(
        "feature", "feature_no", "importance", rank.alias("importance_rank")
    )


def evaluate_blend_weights(
    scored_pairs: DataFrame, weights_bp: Sequence[int]
) -> DataFrame:
    """Return the blended score's RMSE on labelled pairs for each model weight, in basis points."""
    metrics = [
        struct(
            lit(weight).alias("model_weight_bp"),
            count("*").alias("evaluated_rows"),
            rmse(expr("stars - cf_score")).alias("cf_rmse"),
            rmse(col("stars") - blend_scores(weight / 10_000)).alias("rmse"),
        )
        for weight in weights_bp
    ]
    return aggregate_to_rows(scored_pairs, metrics).select(
        "*", is_best("model_weight_bp")
    )


def _create_numbered_df(
    spark: SparkSession, index_col: str, **columns: Sequence
) -> DataFrame:
    """Build a DataFrame from per-tree or per-feature values, with a 1-based ``index_col``."""
    return (
        spark.range(1, numPartitions=1)
        .select(*[lit(list(values)).alias(name) for name, values in columns.items()])
        .select(posexplode(arrays_zip(*columns)))
        .selectExpr(f"pos + 1 AS {index_col}", "col.*")
    )
