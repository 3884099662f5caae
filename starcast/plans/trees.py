"""Jobs that train, apply, tune and explain the boosted tree model.

Candidate pair labels are used only for evaluation, never for training.
"""

from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    stddev_pop,
    when,
)

from starcast.functions.errors import rmse
from starcast.operators import boosting, features, leaves, tuning
from starcast.operators.boosting import BoostedTrees, BoostingSettings
from starcast.operators.ratings import PAIR_COLUMNS, RATING_COLUMNS, usable
from starcast.plans._inputs import (
    load_feature_lookups,
    load_labelled_pairs,
    load_pairs_to_score,
    load_or_fit_tree_model,
)
from starcast.session import run_concurrently
from starcast.sources.tables import read_table
from starcast.storage import scratch_path
from starcast.stores.models import ModelRegistry

RATE_PERCENTS = (5, 10, 23, 30, 50)
CURVE_TREE_COUNT = 50
MIN_LEAF_ROWS = (1, 20, 200)
MIN_GAIN = 0.002
FEATURE_SETS = {
    "user": features.USER_FEATURES,
    "business": features.BUSINESS_FEATURES,
    "profiles": features.USER_FEATURES + features.BUSINESS_FEATURES,
    "all": features.FEATURES,
    "extended": features.FEATURES + features.EXTRA_FEATURES,
}


def boosted_tree_predictions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score every pair with the boosted tree model, including pairs without features."""
    lookups = load_feature_lookups(spark, data_dir).staged()
    tree_model = load_or_fit_tree_model(spark, data_dir, lookups, model_dir)
    scored = tree_model.score(
        lookups.scoring_table(load_pairs_to_score(spark, data_dir))
    )
    return scored.select("seq", *PAIR_COLUMNS, "has_features", "model_score")


def prediction_explanations(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Decompose each prediction into a shared base score and per-feature contributions.

    Returns one row per candidate row. ``base_score`` and the 40 feature columns sum to
    ``model_score``.
    """
    lookups = load_feature_lookups(spark, data_dir).staged()
    tree_model = load_or_fit_tree_model(spark, data_dir, lookups, model_dir)
    return leaves.explain(
        tree_model, lookups.scoring_table(load_pairs_to_score(spark, data_dir))
    )


def feature_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank the 40 features by gain-based importance in the fitted model."""
    lookups = load_feature_lookups(spark, data_dir)
    return tuning.compute_feature_importances(
        spark, load_or_fit_tree_model(spark, data_dir, lookups, model_dir)
    )


def boosted_tree_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the model for later scoring, then reload it and report training metrics."""
    path = output_dir or scratch_path(spark, "model")
    ratings = read_table(spark, data_dir, "ratings")
    training = load_feature_lookups(spark, data_dir).staged().training_table(ratings)
    boosting.fit(training).save(spark, path)
    tree_model = BoostedTrees.load(spark, path)
    return tree_model.score(training).agg(
        count("*").alias("training_rows"),
        count_if(~col("has_features")).alias("featureless_rows"),
        avg("label").alias("label_mean"),
        stddev_pop("label").alias("label_std_dev"),
        lit(tree_model.model.getNumTrees).alias("tree_count"),
        rmse(expr("label - model_score")).alias("training_rmse"),
    )


def learning_rate_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best learning rate by RMSE on the labelled pairs.

    Returns one row per rate. ``baseline_rmse`` is the RMSE of always predicting the mean rating.
    """
    training, held_out = _load_training_and_held_out(spark, data_dir)
    models = boosting.fit_each(
        training,
        {rate: BoostingSettings(learning_rate=rate / 100) for rate in RATE_PERCENTS},
    )
    error_report = _build_error_report(
        spark, data_dir, models, training, held_out, "rate_percent"
    )
    return error_report.select("*", tuning.is_best("rate_percent"))


def tree_regularisation_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search the minimum leaf size and minimum split gain for the lowest held-out RMSE.

    Returns one row per setting, with the total leaf count and the number of training rows in the
    smallest leaf. Ties go to the more strongly regularised setting.
    """
    training, held_out = _load_training_and_held_out(spark, data_dir)
    param_grid = list(product(MIN_LEAF_ROWS, (False, True)))
    candidates = [
        BoostingSettings(min_leaf_rows=min_rows, min_gain=MIN_GAIN * use_min_gain)
        for min_rows, use_min_gain in param_grid
    ]
    models = boosting.fit_each(training, dict(enumerate(candidates)))
    leaves_per_model = run_concurrently(
        spark, *[partial(leaves.leaves_of, spark, m) for m in models.values()]
    )
    setting_structs = [
        expr(
            f"""struct({min_rows} AS min_leaf_rows, {use_min_gain} AS gain_limited,
                          {len(model_leaves.rows)}L AS leaf_count, {model_leaves.rows.min()}L AS smallest_leaf)"""
        )
        for (min_rows, use_min_gain), model_leaves in zip(param_grid, leaves_per_model)
    ]
    return (
        _build_error_report(spark, data_dir, models, training, held_out, "setting")
        .withColumn("setting", array(*setting_structs)[col("setting")])
        .selectExpr("setting.*", "* EXCEPT (setting)")
        .select("*", tuning.is_best(desc("min_leaf_rows"), desc("gain_limited")))
    )


def feature_group_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a feature ablation, comparing models trained with and without each feature group."""
    tips, businesses = (
        read_table(spark, data_dir, name) for name in ("tips", "businesses")
    )
    training, held_out = (
        features.with_extra_features(table, tips, businesses)
        for table in _load_training_and_held_out(spark, data_dir)
    )
    candidates = {
        name: BoostingSettings(features=columns)
        for name, columns in FEATURE_SETS.items()
    }
    models = boosting.fit_each(training, candidates)
    feature_count = coalesce(
        *[
            when(col("feature_set") == name, len(columns))
            for name, columns in FEATURE_SETS.items()
        ]
    )
    return tuning.evaluate_models(models, held_out, "feature_set").select(
        "feature_set",
        feature_count.alias("feature_count"),
        "evaluated_rows",
        _baseline_rmse(spark, data_dir),
        "rmse",
    )


def leak_free_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the standard model with one whose features exclude reviews of the target business."""
    reviews = read_table(spark, data_dir, "reviews")
    # Keep both sets of review features in one table so the two fits share the same rows and scans.
    training, held_out = (
        features.without_own_review(table, reviews, prefix="other_")
        for table in _load_training_and_held_out(spark, data_dir)
    )
    other_review_features = tuple(f"other_{name}" for name in features.REVIEW_FEATURES)
    leak_free_settings = BoostingSettings(
        features=FEATURE_SETS["profiles"] + other_review_features
    )
    models = boosting.fit_each(
        training, {"standard": BoostingSettings(), "leak_free": leak_free_settings}
    )
    return tuning.evaluate_models(models, held_out, "review_features")


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report training and held-out RMSE after each boosting round, to choose the tree count."""
    training, held_out = _load_training_and_held_out(spark, data_dir)
    tree_model = boosting.fit(training, BoostingSettings(tree_count=CURVE_TREE_COUNT))
    evaluated_rows = (
        load_labelled_pairs(spark, data_dir).selectExpr("count(*)").scalar()
    )
    return tuning.error_curve(tree_model, training, held_out).select(
        "tree_count",
        evaluated_rows.alias("evaluated_rows"),
        _baseline_rmse(spark, data_dir),
        "training_rmse",
        "rmse",
        tuning.is_best("tree_count"),
    )


def model_refresh_after_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain with the rating updates added, and promote the model only if held-out RMSE improves.

    ``output_dir`` is a model registry. If it has no active model, one is fitted to the base ratings.
    """
    registry = ModelRegistry(spark, output_dir or scratch_path(spark, "registry"))
    lookups = load_feature_lookups(spark, data_dir).staged()
    ratings = read_table(spark, data_dir, "ratings")
    updates = (
        usable(read_table(spark, data_dir, "rating_updates"))
        .select(*RATING_COLUMNS)
        .distinct()
    )
    active_model = registry.model_in_use() if registry.name_in_use() else None
    settings = active_model.settings if active_model else BoostingSettings()
    base_training, new_training = (
        boosting.materialise_if_needed(lookups.training_table(df))
        for df in (ratings, updates)
    )

    def bootstrap_model() -> BoostedTrees:
        tree_model = boosting.fit(base_training, settings)
        registry.promote(registry.add(tree_model, "initial"))
        return tree_model

    current, refreshed = run_concurrently(
        spark,
        lambda: active_model or bootstrap_model(),
        lambda: boosting.fit(base_training.union(new_training), settings),
    )
    models = {"current": current, "refreshed": refreshed}
    held_out = lookups.held_out_table(load_labelled_pairs(spark, data_dir))
    current_metrics, refreshed_metrics = tuning.evaluate_models(
        models, held_out, "model_name"
    ).collect()
    should_promote = (
        refreshed_metrics.evaluated_rows > 0
        and refreshed_metrics.rmse < current_metrics.rmse
    )
    name = registry.add(refreshed, "refreshed")
    if should_promote:
        registry.promote(name)
    return spark.createDataFrame(
        [
            (
                "current",
                current.training_rows,
                current_metrics.evaluated_rows,
                current_metrics.rmse,
                not should_promote,
            ),
            (
                "refreshed",
                refreshed.training_rows,
                refreshed_metrics.evaluated_rows,
                refreshed_metrics.rmse,
                should_promote,
            ),
        ],
        "model_name string, training_rows long, evaluated_rows long, rmse double, promoted boolean",
    )


def _load_training_and_held_out(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    lookups = load_feature_lookups(spark, data_dir).staged()
    return (
        boosting.materialise_if_needed(
            lookups.training_table(read_table(spark, data_dir, "ratings"))
        ),
        lookups.held_out_table(load_labelled_pairs(spark, data_dir)),
    )


def _build_error_report(
    spark: SparkSession,
    data_dir: str,
    models: dict[str | int, BoostedTrees],
    training: DataFrame,
    held_out: DataFrame,
    name: str,
) -> DataFrame:
    training_metrics = tuning.evaluate_models(models, training, name).selectExpr(
        name, "rmse AS training_rmse"
    )
    return (
        tuning.evaluate_models(models, held_out, name)
        .join(training_metrics, name)
        .select(
            name,
            "evaluated_rows",
            _baseline_rmse(spark, data_dir),
            "training_rmse",
            "rmse",
        )
    )


def _baseline_rmse(spark: SparkSession, data_dir: str) -> Column:
    ratings = read_table(spark, data_dir, "ratings")
    return tuning.baseline_rmse(ratings, load_labelled_pairs(spark, data_dir))
