"""End-to-end hybrid recommender: boosted trees blended with item-based collaborative filtering."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starcast.functions.errors import ERROR_BUCKETS, absolute_error, error_summary
from starcast.operators import boosting, evaluation, item_cf, tuning
from starcast.operators.blend import MODEL_WEIGHT, blend, blend_scores
from starcast.operators.boosting import BoostedTrees, BoostingSettings
from starcast.operators.features import FeatureLookups
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ratings import PAIR_COLUMNS, labelled
from starcast.plans._inputs import (
    load_feature_lookups,
    load_labelled_pairs,
    load_pairs_to_score,
)
from starcast.session import run_concurrently
from starcast.sources.delivery import find_files, load_files
from starcast.sources.exports import read_predictions, write_predictions
from starcast.sources.quarantine import (
    BrokenDelivery,
    count_rejected_lines,
    write_rejected,
)
from starcast.sources.tables import read_table, table_path
from starcast.storage import (
    check_replaceable,
    claim_folder,
    exists,
    resumable_table,
    scratch_path,
)

INPUT_TABLES = ("ratings", "candidate_pairs", "user_profiles", "businesses", "reviews")
BLEND_WEIGHTS_BP = (0, 2_500, 5_000, 7_500, 9_000, 9_999, 10_000)


@dataclass(frozen=True)
class HybridSettings:
    trees: BoostingSettings = BoostingSettings()
    co_raters: item_cf.CoRaters = item_cf.CoRaters.ALL
    model_weight: float = MODEL_WEIGHT


@dataclass(frozen=True)
class FileOptions:
    """File handling options for ``predict_from_files``. None of them affect the scores.

    ``feed_paths`` gives explicit paths for feeds that do not match ``FEED_PATTERNS``. ``strict``
    fails the job before training or scoring if any line is rejected. ``keep_order`` preserves the
    row order of the pairs file in the output.
    """

    feed_paths: Mapping[str, str] | None = None
    strict: bool = False
    keep_order: bool = False


@dataclass(frozen=True)
class FileRunResult:
    """Result of ``predict_from_files``.

    ``pairs`` holds the scores and ``line_count`` of each distinct pair.
    ``report`` holds the RMSE and error histogram, or ``None`` if no pair is labelled.
    ``rejected`` maps each feed to its number of rejected lines.
    """

    pairs: DataFrame
    report: Row | None
    rejected: dict[str, int]


def predict_in_stages(
    ratings: DataFrame,
    pairs: DataFrame,
    lookups: FeatureLookups,
    work_dir: str,
    settings: HybridSettings = HybridSettings(),
) -> DataFrame:
    """Score every row of ``pairs``, checkpointing each completed stage under ``work_dir``.

    Rerunning with the same directory reuses completed stages and runs only the rest. A directory
    is therefore valid for only one set of inputs and settings, which ``claim_folder`` can enforce.
    """
    spark = ratings.sparkSession
    pairs = pairs.select("seq", *PAIR_COLUMNS)

    def build_cf_scores() -> DataFrame:
        return item_cf.predict(RatingMatrix.of(ratings), pairs, settings.co_raters)

    def build_predictions() -> DataFrame:
        cf_scores, model_scores = run_concurrently(
            spark,
            lambda: resumable_table(spark, f"{work_dir}/cf_scores", build_cf_scores),
            lambda: _run_tree_stages(ratings, pairs, lookups, work_dir, settings.trees),
        )
        return blend(cf_scores, model_scores, settings.model_weight)

    return resumable_table(spark, f"{work_dir}/predictions", build_predictions)


def _run_tree_stages(
    ratings: DataFrame,
    pairs: DataFrame,
    lookups: FeatureLookups,
    work_dir: str,
    settings: BoostingSettings,
) -> DataFrame:
    """Return the pairs with their ``model_score``, checkpointing the features and the model."""
    spark = ratings.sparkSession

    def make_stage(
        name: str, build: Callable[[], DataFrame]
    ) -> Callable[[], DataFrame]:
        return partial(resumable_table, spark, f"{work_dir}/{name}", build)

    users, businesses = run_concurrently(
        spark,
        make_stage("user_features", lambda: lookups.users),
        make_stage("business_features", lambda: lookups.businesses),
    )
    saved_lookups = FeatureLookups(users, businesses)
    training_stage = make_stage(
        "training_features", lambda: saved_lookups.training_table(ratings)
    )
    scoring_stage = make_stage(
        "scoring_features", lambda: saved_lookups.scoring_table(pairs)
    )

    def load_or_fit_model() -> BoostedTrees:
        if exists(spark, f"{work_dir}/model"):
            return BoostedTrees.load(spark, f"{work_dir}/model")
        model = boosting.fit(training_stage(), settings)
        model.save(spark, f"{work_dir}/model")
        return model

    model, scoring_features = run_concurrently(spark, load_or_fit_model, scoring_stage)
    return model.score(scoring_features)


def predict_from_files(
    spark: SparkSession,
    input_folder: str,
    pairs_path: str,
    output_path: str,
    work_dir: str | None = None,
    settings: HybridSettings = HybridSettings(),
    options: FileOptions = FileOptions(),
) -> FileRunResult:
    """Score the pairs at ``pairs_path`` from raw files, write them as CSV and evaluate that CSV.

    Rejected lines are quarantined in the table ``<output_path>-rejected``. ``work_dir`` stores the
    parsed feeds, the model and the other intermediate outputs.
    """
    work_dir = work_dir or scratch_path(spark, "work")
    paths = find_files(spark, input_folder, pairs_path, options.feed_paths)
    check_replaceable(spark, output_path)
    claim_folder(spark, work_dir, list(chain(*paths.values())), (settings, paths))

    feeds = load_files(spark, paths, f"{work_dir}/feeds")
    accepted = {name: feed.accepted for name, feed in feeds.items()}
    rejected_counts = count_rejected_lines(feeds)
    rejected_path = f"{output_path.rstrip('/')}-rejected"

    def quarantine() -> None:
        if any(rejected_counts.values()) or exists(spark, rejected_path):
            write_rejected(feeds, rejected_path)

    def predict() -> DataFrame:
        lookups = FeatureLookups.of(
            accepted["user"], accepted["business"], accepted["review"]
        )
        return predict_in_stages(
            accepted["train"], accepted["pairs"], lookups, work_dir, settings
        )

    if options.strict and any(rejected_counts.values()):
        quarantine()
        raise BrokenDelivery(rejected_counts, rejected_path)
    predictions, _ = run_concurrently(spark, predict, quarantine)

    write_predictions(predictions, output_path, options.keep_order)
    has_labels = not labelled(accepted["pairs"]).isEmpty()
    report = (
        evaluate_file(accepted["pairs"], output_path).first() if has_labels else None
    )
    score_aggs = [
        F.min(name).alias(name)
        for name in predictions.drop("seq", *PAIR_COLUMNS).columns
    ]
    pairs = predictions.groupBy(*PAIR_COLUMNS).agg(
        count("*").alias("line_count"), *score_aggs
    )
    return FileRunResult(pairs, report, rejected_counts)


def export_blend(
    ratings: DataFrame, model_scores: DataFrame, output_path: str
) -> DataFrame:
    """Blend any model's scores with item-based CF scores and write the result as CSV.

    ``model_scores`` holds pairs with their ``seq`` and ``model_score``. Reads the CSV back and
    returns the ``prediction`` and ``line_count`` of each distinct pair.
    """
    cf_predictions = item_cf.predict(RatingMatrix.of(ratings), model_scores)
    scores = cf_predictions.withColumnRenamed("prediction", "cf_score")
    write_predictions(scores.withColumn("prediction", blend_scores()), output_path)
    return (
        read_predictions(ratings.sparkSession, output_path, line_breaks_in_ids=True)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.min("prediction").alias("prediction"), count("*").alias("line_count"))
    )


def evaluate_file(
    pairs: DataFrame, predictions_path: str, line_breaks_in_ids: bool = False
) -> DataFrame:
    """Report the RMSE and error histogram of a saved predictions CSV on the labelled pairs."""
    predictions = read_predictions(
        pairs.sparkSession, predictions_path, line_breaks_in_ids
    )
    return evaluation.error_report(evaluation.prediction_errors(pairs, predictions))


def hybrid_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the hybrid prediction of every candidate pair, resuming any run in ``output_dir``."""
    work_dir = output_dir or scratch_path(spark, "hybrid")
    settings = HybridSettings()
    claim_folder(
        spark, work_dir, [table_path(data_dir, name) for name in INPUT_TABLES], settings
    )
    return predict_in_stages(
        read_table(spark, data_dir, "ratings"),
        load_pairs_to_score(spark, data_dir),
        load_feature_lookups(spark, data_dir),
        work_dir,
        settings,
    )


def hybrid_evaluation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the RMSE and error histogram of the published hybrid predictions.

    Returns a single row. ``baseline_rmse`` is the RMSE of always predicting the global mean rating.
    """
    pairs = load_labelled_pairs(spark, data_dir)
    baseline = tuning.baseline_rmse(read_table(spark, data_dir, "ratings"), pairs)
    return (
        _join_labels(hybrid_predictions(spark, data_dir, output_dir), pairs)
        .agg(*error_summary(absolute_error()))
        .select("evaluated_rows", baseline, "rmse", *ERROR_BUCKETS)
    )


def blend_weight_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the blend weight for tree and CF scores with the lowest RMSE, using one hybrid run."""
    predictions = hybrid_predictions(spark, data_dir, output_dir)
    scored_pairs = _join_labels(predictions, load_labelled_pairs(spark, data_dir))
    return tuning.evaluate_blend_weights(scored_pairs, BLEND_WEIGHTS_BP)


def _join_labels(predictions: DataFrame, pairs: DataFrame) -> DataFrame:
    return predictions.join(pairs.select("seq", "stars"), "seq")
