"""Jobs that audit, aggregate, index and export ratings and candidate pairs."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import ratings
from starcast.operators.components import find_business_components
from starcast.plans._inputs import load_pairs_to_score
from starcast.sources.exports import write_sorted_pairs
from starcast.sources.tables import read_table
from starcast.storage import scratch_path


def rating_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the ratings before training for invalid rows, duplicates, density and key skew.

    Returns one row. A pair is repeated if it has multiple ratings, and conflicting if they differ.
    """
    return ratings.audit_ratings(read_table(spark, data_dir, "ratings"))


def rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per user and per business.

    The means serve as fallback predictions. ``kind`` distinguishes users from businesses. Repeated
    ratings of a pair are not deduplicated.
    """
    return ratings.aggregate_ratings_by_kind(
        read_table(spark, data_dir, "ratings")
    ).selectExpr(
        "kind", "entity_id", "rating_count", "star_total / rating_count AS mean_stars"
    )


def user_rating_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index of each user's rated businesses and stars, with 1,000 entries per page.

    Intended for serving rating histories by id. Entries are sorted by id and hold the latest rating
    of each pair.
    """
    return ratings.build_rating_index(
        read_table(spark, data_dir, "ratings"), "user", "business"
    )


def business_rating_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index of each business's raters and stars, with 1,000 entries per page.

    Pagination bounds the row size, even for a business rated by most users.
    """
    return ratings.build_rating_index(
        read_table(spark, data_dir, "ratings"), "business", "user"
    )


def pair_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each candidate's user, business and pair have ratings, and add a fallback mean.

    Returns one row per candidate row, showing how much of a batch is cold-start before scoring.
    """
    return ratings.assign_routes(
        read_table(spark, data_dir, "ratings"), load_pairs_to_score(spark, data_dir)
    )


def sorted_pairs_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the candidate pairs, globally sorted by user and then business.

    The sort order holds across files read in name order, for consumers that merge or compare
    exports. Nulls sort first, and ``sort_position`` is 1-based.
    """
    path = output_dir or scratch_path(spark, "sorted_pairs")
    return write_sorted_pairs(load_pairs_to_score(spark, data_dir), path)


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of businesses linked by shared raters.

    Returns one row per rated business. Each component is labelled with its smallest business id.
    Ratings carry no signal across components.
    """
    return find_business_components(read_table(spark, data_dir, "ratings"))
