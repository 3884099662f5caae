"""Train and apply MLlib gradient-boosted regression trees on user-business pair features."""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, expr, row_number

from starcast.operators.binned_trees import compute_split_thresholds, fit_binned
from starcast.operators.features import FEATURES
from starcast.operators.ratings import PAIR_COLUMNS
from starcast.operators.skew import is_small_input
from starcast.session import run_concurrently
from starcast.storage import (
    checkpoint_rows,
    publish,
    read_text,
    scratch_scope,
    stage,
    write_text,
)

# MLlib trees do not accept nulls. A sentinel below every real value lets one split isolate them.
MISSING = -1e9
FEWEST_ROWS_PER_TASK = 3_000
MOST_ROWS_PER_TASK = 1_000_000
# Larger training sets are pre-binned, which adds setup time but uses far less memory.
MAX_UNBINNED_ROWS = 1_000_000
# MLlib samples about this many rows for split candidates, or max_bins squared if that is larger.
_SPLIT_SAMPLE_ROWS = 10_000


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient-boosted trees.

    ``learning_rate`` scales the fitted residual of each tree after the first. A split must leave at
    least ``min_leaf_rows`` training rows in each child and reduce the variance of the tree's target
    at that node by at least ``min_gain``.
    """

    learning_rate: float = 0.23
    tree_count: int = 20
    max_depth: int = 5
    max_bins: int = 32
    seed: int = 42
    features: tuple[str, ...] = FEATURES
    min_leaf_rows: int = 1
    min_gain: float = 0.0

    def estimator(self) -> GBTRegressor:
        return GBTRegressor(
            predictionCol="model_score",
            lossType="squared",
            # MLlib fits each tree to the gradient of the squared error, twice the residual.
            stepSize=self.learning_rate / 2,
            maxIter=self.tree_count,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            minInstancesPerNode=self.min_leaf_rows,
            minInfoGain=self.min_gain,
            seed=self.seed,
        )


def feature_array(names: Sequence[str]) -> Column:
    """Return the named columns as an array of doubles, replacing nulls with ``MISSING``."""
    return expr(f"array({', '.join(map(_fill_missing_sql, names))})")


def _fill_missing_sql(name: str) -> str:
    return f"coalesce(double({name}), {MISSING}D)"


def feature_vector(names: Sequence[str]) -> Column:
    return array_to_vector(feature_array(names))


def with_feature_vector(df: DataFrame, names: Sequence[str] = FEATURES) -> DataFrame:
    """Add the MLlib ``features`` vector column, preserving the ids and any label."""
    return df.withColumn("features", feature_vector(names))


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model and its settings, including the feature order."""

    model: GBTRegressionModel
    settings: BoostingSettings
    training_rows: int

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``model_score``. It is never null and is not clipped to the star range."""
        return self.model.transform(
            with_feature_vector(df, self.settings.features)
        ).drop("features")

    def rmse_by_tree_count(self, df: DataFrame) -> list[float | None]:
        """Compute the RMSE against ``label`` after each boosting iteration, in a single pass."""
        if df.isEmpty():
            return [None] * self.settings.tree_count
        vectors = with_feature_vector(df, self.settings.features)
        return [
            math.sqrt(loss)
            for loss in self.model.evaluateEachIteration(vectors, "squared")
        ]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model atomically, replacing any existing model at ``path``."""

        def write_model(output_dir: str) -> None:
            self.model.write().session(spark).save(f"{output_dir}/trees")
            metadata = {
                "settings": asdict(self.settings),
                "training_rows": self.training_rows,
            }
            write_text(
                spark, f"{output_dir}/model.json", json.dumps(metadata, indent=2)
            )
            write_text(spark, f"{output_dir}/_SUCCESS", "")

        publish(spark, path, write_model, replace=True)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedTrees":
        metadata = json.loads(read_text(spark, f"{path}/model.json"))
        settings = {
            **metadata["settings"],
            "features": tuple(metadata["settings"]["features"]),
        }
        model = GBTRegressionModel.read().session(spark).load(f"{path}/trees")
        return cls(model, BoostingSettings(**settings), metadata["training_rows"])


def fit(
    training: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> BoostedTrees:
    """Fit a model on all rows of a DataFrame with ``seq``, id, feature and ``label`` columns."""
    return fit_each(training, {"only": settings})["only"]


def fit_each(
    training: DataFrame, candidates: Mapping[str | int, BoostingSettings]
) -> dict[str | int, BoostedTrees]:
    """Fit one model per candidate concurrently, sharing one copy of the training data."""
    with scratch_scope(training.sparkSession):
        training = materialise_if_needed(training)
        size = training.count()
        if not size:
            raise ValueError("there are no usable ratings to fit a model to")
        fit_all = _fit_binned if size > MAX_UNBINNED_ROWS else _fit_vectors
        return fit_all(training, size, candidates)


def materialise_if_needed(training: DataFrame) -> DataFrame:
    """Materialise a DataFrame for repeated reads, unless it is small or already materialised."""
    is_materialised = _is_scan_only(training._jdf.queryExecution().analyzed())
    return (
        training
        if is_materialised or is_small_input(training)
        else stage(training, "training")
    )


def _is_scan_only(plan) -> bool:
    """Return whether a logical plan is a table scan or a union of table scans."""
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    return not children or (
        plan.nodeName() == "Union" and all(map(_is_scan_only, children))
    )


def _fit_vectors(
    training: DataFrame, size: int, candidates: Mapping[str | int, BoostingSettings]
) -> dict[str | int, BoostedTrees]:
    feature_sets = list(
        dict.fromkeys(settings.features for settings in candidates.values())
    )
    vectors = [
        feature_vector(names).alias(f"set_{i}") for i, names in enumerate(feature_sets)
    ]
    vectors_df = checkpoint_rows(
        _repartition_deterministically(training, size).select("label", *vectors)
    )

    def fit_candidate(settings: BoostingSettings) -> BoostedTrees:
        df = vectors_df.selectExpr(
            "label", f"set_{feature_sets.index(settings.features)} AS features"
        )
        return BoostedTrees(settings.estimator().fit(df), settings, size)

    jobs = [partial(fit_candidate, settings) for settings in candidates.values()]
    return dict(zip(candidates, run_concurrently(vectors_df.sparkSession, *jobs)))


def _fit_binned(
    training: DataFrame, size: int, candidates: Mapping[str | int, BoostingSettings]
) -> dict[str | int, BoostedTrees]:
    """Fit the candidates on pre-binned features.

    Candidates with the same ``max_bins`` and ``seed`` share one binned dataset and all passes over it.
    """
    models = {}
    for binning in dict.fromkeys(
        (cfg.max_bins, cfg.seed) for cfg in candidates.values()
    ):
        group = {
            key: cfg
            for key, cfg in candidates.items()
            if (cfg.max_bins, cfg.seed) == binning
        }
        names = list(
            dict.fromkeys(name for cfg in group.values() for name in cfg.features)
        )
        feature_exprs = [
            f"{_fill_missing_sql(name)} AS feature_{i}" for i, name in enumerate(names)
        ]
        max_bins, seed = binning
        fraction = min(1.0, max(max_bins**2, _SPLIT_SAMPLE_ROWS) / size)
        sample = (
            _sample_for_splits(training, size, fraction, seed)
            .selectExpr(*feature_exprs)
            .toArrow()
        )
        splits = [
            compute_split_thresholds(col.to_numpy(), fraction * size, max_bins)
            for col in sample
        ]
        model_specs = [
            (cfg.estimator(), list(map(names.index, cfg.features)))
            for cfg in group.values()
        ]
        features_df = training.selectExpr(*feature_exprs, "double(label) AS label")
        models.update(zip(group, fit_binned(features_df, splits, model_specs)))
    return {
        key: BoostedTrees(models[key], settings, size)
        for key, settings in candidates.items()
    }


def _sample_for_splits(
    training: DataFrame, size: int, fraction: float, seed: int
) -> DataFrame:
    """Reproduce the sample MLlib would draw from the ``_repartition_deterministically`` output.

    Only the ``seq`` column is repartitioned to identify the sampled rows.
    """
    spark = training.sparkSession
    seq_window = Window.partitionBy("seq")
    row_keys = training.select("seq").repartition(_num_partitions(size), "seq")
    row_keys = row_keys.withColumn(
        "_repeat", row_number().over(seq_window.orderBy("seq"))
    )._jdf
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_keys = row_keys.javaRDD().sample(False, fraction, sample_seed)
    sampled_keys = DataFrame(
        spark._jsparkSession.createDataFrame(sampled_keys, row_keys.schema()), spark
    )
    sampled_keys = broadcast(stage(sampled_keys, "sample"))
    return (
        training.join(sampled_keys, "seq", "left_semi")
        .withColumn("_repeat", row_number().over(seq_window.orderBy(*PAIR_COLUMNS)))
        .join(sampled_keys, ["seq", "_repeat"], "left_semi")
    )


def _repartition_deterministically(training: DataFrame, size: int) -> DataFrame:
    """Repartition the rows evenly and sort each partition in a deterministic order.

    MLlib samples split candidates per partition, so the partition count depends only on the row
    count to keep the model reproducible across machines. Repartitioning also removes any skew from
    upstream joins.
    """
    return training.repartition(_num_partitions(size), "seq").sortWithinPartitions(
        "seq", *PAIR_COLUMNS
    )


def _num_partitions(size: int) -> int:
    return max(
        math.isqrt(size // FEWEST_ROWS_PER_TASK), math.ceil(size / MOST_ROWS_PER_TASK)
    )
