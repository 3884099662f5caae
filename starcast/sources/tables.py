"""Input tables and their schemas.

In every table, ``seq`` is the row's position in its source: never null, and higher for later rows.
Timestamps have no time zone and are interpreted as UTC.
"""

from pyspark.sql import DataFrame, SparkSession

_RATING_SCHEMA = "seq bigint, user_id string, business_id string, stars double"
LINES_SCHEMA = "seq bigint, feed string, file_name string, line_text string"

SCHEMAS = {
    "ratings": _RATING_SCHEMA,
    "candidate_pairs": _RATING_SCHEMA,
    "rating_updates": f"{_RATING_SCHEMA}, rated_at timestamp_ntz",
    "user_profiles": """
        seq bigint, user_id string, useful bigint, compliment_hot bigint, fans bigint,
        review_count bigint, average_stars double, compliment_funny bigint, compliment_more bigint,
        compliment_cool bigint, compliment_profile bigint, compliment_note bigint,
        compliment_cute bigint, compliment_list bigint, compliment_plain bigint,
        compliment_writer bigint, compliment_photos bigint
    """,
    "businesses": """
        seq bigint, business_id string, business_name string, city string, review_count bigint,
        stars double, is_open bigint, latitude double, longitude double,
        attributes map<string, string>, categories string, hours map<string, string>
    """,
    "reviews": f"""
        {_RATING_SCHEMA}, useful bigint, funny bigint, cool bigint, review_text string,
        written_at timestamp_ntz
    """,
    "tips": """
        seq bigint, user_id string, business_id string, likes bigint, tip_text string,
        written_at timestamp_ntz
    """,
    "csv_lines": LINES_SCHEMA,
    "json_lines": LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
