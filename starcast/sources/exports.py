"""Exports for downstream systems: the predictions CSV and globally sorted pairs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from starcast.sources.lines import assign_seq, placed
from starcast.storage import publish, publish_table

PREDICTION_SCHEMA = "user_id string, business_id string, prediction double"
ROWS_PER_CSV_FILE = 5_000_000

# Quote fields only when needed, escape quotes by doubling them, and preserve whitespace in IDs.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_predictions(
    predictions: DataFrame, path: str, keep_order: bool = False
) -> None:
    """Overwrite ``path`` with a folder of CSV files headed ``user_id,business_id,prediction``.

    With ``keep_order``, the files taken by name hold the lines in order of ``seq``.
    """
    output_df = predictions.orderBy("seq") if keep_order else predictions
    writer = output_df.select("user_id", "business_id", "prediction").write.options(
        maxRecordsPerFile=ROWS_PER_CSV_FILE, **_CSV_OPTIONS
    )
    publish(predictions.sparkSession, path, writer.csv, replace=True)


def read_predictions(
    spark: SparkSession, path: str, line_breaks_in_ids: bool = False
) -> DataFrame:
    """Read prediction CSVs, dropping headers and any other rows without a valid prediction.

    Large files are read in parallel splits, unless ``line_breaks_in_ids`` enables multiline mode,
    which is not splittable. Files from ``write_predictions`` are small enough to read unsplit.
    """
    df = spark.read.csv(
        path, PREDICTION_SCHEMA, multiLine=line_breaks_in_ids, **_CSV_OPTIONS
    )
    return df.filter("prediction IS NOT NULL AND NOT isnan(prediction)").fillna("")


def read_predictions_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_predictions``, adding a 1-based ``line_no`` across all files."""
    df = spark.read.csv(path, PREDICTION_SCHEMA, multiLine=True, **_CSV_OPTIONS)
    numbered_df = assign_seq(placed(df, "predictions"))
    return numbered_df.selectExpr("seq AS line_no", *df.columns).fillna("")


def write_sorted_pairs(pairs: DataFrame, path: str) -> DataFrame:
    """Write pairs by user, business and ``seq``, so that files in name order continue each other.

    Returns the written rows with their ``sort_position``, as found in the files.
    """
    stored_df = publish_table(pairs.orderBy("user_id", "business_id", "seq"), path)
    indexed_df = stored_df.select("*", "_metadata.file_name", "_metadata.row_index")
    preceding_files = Window.orderBy("file_name").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # One row per output file.
    offsets_df = (
        indexed_df.groupBy("file_name")
        .count()
        .select("file_name", F.sum("count").over(preceding_files).alias("rows_before"))
    )
    return indexed_df.join(broadcast(offsets_df), "file_name").selectExpr(
        *pairs.columns, "coalesce(rows_before, 0) + row_index + 1 AS sort_position"
    )
