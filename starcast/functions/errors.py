"""Aggregate expressions for prediction error metrics. Rows with a null error are ignored."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, sqrt

# Absolute errors in [0, 1), [1, 2), [2, 3), [3, 4) and [4, inf).
ERROR_BUCKETS = (
    "errors_0_to_1",
    "errors_1_to_2",
    "errors_2_to_3",
    "errors_3_to_4",
    "errors_4_up",
)


def absolute_error(
    prediction_col: str = "prediction", decimals: int | None = None
) -> Column:
    """Return the absolute difference between the prediction and the actual ``stars``.

    Floating-point error can leave a weighted mean slightly off an exact integer. Rounding to
    ``decimals`` places keeps the resulting error in the correct bucket.
    """
    error = F.abs(col("stars") - col(prediction_col))
    return error if decimals is None else F.round(error, decimals)


def rmse(error: Column) -> Column:
    """Return the root mean squared error, or null for empty input."""
    return sqrt(avg(error * error))


def error_histogram(error: Column) -> list[Column]:
    """Return one count aggregate per bucket in ``ERROR_BUCKETS``."""
    *bounded_buckets, overflow_bucket = ERROR_BUCKETS
    counts = [
        count_if((error >= lower_bound) & (error < lower_bound + 1)).alias(name)
        for lower_bound, name in enumerate(bounded_buckets)
    ]
    return [*counts, count_if(error >= len(bounded_buckets)).alias(overflow_bucket)]


def error_summary(error: Column) -> list[Column]:
    """Return aggregates that compute ``evaluated_rows``, ``rmse`` and the histogram in one pass."""
    return [
        count(error).alias("evaluated_rows"),
        rmse(error).alias("rmse"),
        *error_histogram(error),
    ]
