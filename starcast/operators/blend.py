"""Blend gradient-boosted tree scores with collaborative filtering scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

# Weight of the tree model in the blend; collaborative filtering gets 1 - MODEL_WEIGHT.
MODEL_WEIGHT = 0.9999


def blend_scores(model_weight: float | Column = MODEL_WEIGHT) -> Column:
    """Return the weighted average of ``model_score`` and ``cf_score``, unclipped and unrounded."""
    return model_weight * col("model_score") + (1 - model_weight) * col("cf_score")


def blend(
    cf_predictions: DataFrame,
    model_scores: DataFrame,
    model_weight: float = MODEL_WEIGHT,
) -> DataFrame:
    """Blend two sets of scores for the same pairs, joining on ``seq`` rather than row position.

    ``cf_predictions`` provides the ids, ``route`` and ``prediction``; ``model_scores`` provides
    ``model_score``.
    """
    return (
        cf_predictions.selectExpr(
            "seq", "user_id", "business_id", "route", "prediction AS cf_score"
        )
        .join(model_scores.select("seq", "model_score"), "seq")
        .withColumn("prediction", blend_scores(model_weight))
    )
