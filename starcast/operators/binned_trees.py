"""Histogram-based gradient-boosted trees for tables too large for MLlib to cache in memory.

MLlib caches several objects per row for each model, and scans every row for every level of every
tree. Here all models share one cached copy with one byte per feature, and a single Spark pass
aggregates one level's histograms for all of them. Only the smaller child of a split is aggregated;
its sibling is derived by histogram subtraction from the parent. Features are bundled into joint
histograms, and models whose trees are identical so far share one aggregation. Every row is used.
Split candidates, splitting rules and the returned model type match MLlib; ties between splits go
to the first.
"""

import json
import math
from collections.abc import Generator, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, Row, SparkSession

from starcast.session import run_concurrently
from starcast.storage import scratch_path, write_text

ROWS_PER_TASK = 4_000_000
_BATCHES_PER_BLOCK = 12
# Above this many partitions, use treeReduce to merge partial sums on the executors first.
_MERGE_FAN_IN = 64
# Features can share a joint histogram if the product of their bin counts is within this limit.
_MAX_JOINT_BINS = 1_024
_NODE_SCHEMA = """
    treeID int, nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: long,
        gain: double, leftChild: int, rightChild: int,
        split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>,
                      numCategories: int>>
"""

# Maps a block's bins (one row per feature) and labels to statistics that sum across blocks.
BlockAggregator = partial[np.ndarray]


@dataclass
class _Node:
    """Tree node. Rows with a ``column`` bin <= ``cut`` go to ``left``, the rest to ``left + 1``."""

    rows: float = 0.0
    total: float = 0.0
    squares: float = 0.0
    gain: float = -1.0
    column: int = -1
    cut: int = -1
    left: int = -1


Tree = list[_Node]


def fit_binned(
    df: DataFrame,
    cuts: Sequence[np.ndarray],
    candidates: Sequence[tuple[GBTRegressor, list[int]]],
) -> list[GBTRegressionModel]:
    """Fit one model for each (estimator, feature column indices) pair in ``candidates``.

    ``df`` should be materialised, with one double column per array in ``cuts``, then the label.
    """
    spark = df.sparkSession
    widths = [len(thresholds) + 1 for thresholds in cuts]
    ensembles: list[list[Tree]] = [[] for _ in candidates]
    trainers = [
        _boost(trees, *candidate, widths)
        for trees, candidate in zip(ensembles, candidates)
    ]
    blocks = _build_binned_blocks(df, cuts, max(widths)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        pending = {trainer: next(trainer) for trainer in trainers}
        while pending:
            results = zip(pending, _aggregate_blocks(blocks, list(pending.values())))
            pending = {
                trainer: aggregator
                for trainer, sums in results
                if (aggregator := trainer.send(sums))
            }
    finally:
        blocks.unpersist()
    model_builders = [
        partial(_to_mllib_model, spark, trees, *candidate, cuts)
        for trees, candidate in zip(ensembles, candidates)
    ]
    return run_concurrently(spark, *model_builders)


def compute_split_thresholds(
    sample: np.ndarray, expected_rows: float, max_bins: int
) -> np.ndarray:
    """Return midpoint thresholds that split a feature's sampled values into equal-frequency bins.

    As in MLlib, the zero count is inferred as ``expected_rows`` minus the non-zero count.
    """
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (zero_count := expected_rows - counts.sum()) > 1e-9:
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    thresholds = []
    cumulative_counts = np.cumsum(counts)
    target = stride = expected_rows / max_bins
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target) < abs(next_count - target):
            thresholds.append(midpoint)
            target += stride
    return np.array(thresholds)


def _build_binned_blocks(
    df: DataFrame, cuts: Sequence[np.ndarray], bin_count: int
) -> RDD:
    """Build (bins, labels) blocks, evenly repartitioned to a multiple of the core count."""
    bin_dtype = np.min_scalar_type(bin_count - 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *features, labels = columns = [
                column.to_numpy() for column in batch.columns
            ]
            if not all(np.isfinite(column).all() for column in columns):
                raise ValueError("features and labels must be finite")
            bins = np.array(list(map(np.searchsorted, cuts, features)), dtype=bin_dtype)
            yield pa.record_batch(
                {"bins": [bins.tobytes()], "labels": [labels.tobytes()]}
            )

    def unpack(packed: Iterator[Row]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for block in batched(packed, _BATCHES_PER_BLOCK):
            bins = [
                np.frombuffer(batch.bins, bin_dtype).reshape(len(cuts), -1)
                for batch in block
            ]
            yield np.hstack(bins), np.hstack(
                [np.frombuffer(batch.labels) for batch in block]
            )

    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = n_cores * math.ceil(df.count() / (n_cores * ROWS_PER_TASK))
    packed = df.mapInArrow(pack, "bins binary, labels binary").repartition(n_partitions)
    return packed.rdd.mapPartitions(unpack)


def _aggregate_blocks(
    blocks: RDD, aggregators: Sequence[BlockAggregator]
) -> list[np.ndarray]:
    def merge_sums(left: list[np.ndarray], right: list[np.ndarray]) -> list[np.ndarray]:
        return list(map(np.add, left, right))

    dedup_keys = [(aggregator.func, aggregator.args) for aggregator in aggregators]
    first_indices = list(map(dedup_keys.index, dedup_keys))
    unique_aggregators = {i: aggregators[i] for i in first_indices}
    sums = blocks.map(
        lambda block: [aggregator(*block) for aggregator in unique_aggregators.values()]
    )
    use_tree_reduce = blocks.getNumPartitions() > _MERGE_FAN_IN
    results = dict(
        zip(
            unique_aggregators,
            sums.treeReduce(merge_sums) if use_tree_reduce else sums.reduce(merge_sums),
        )
    )
    return [results[i] for i in first_indices]


def _boost(
    trees: list[Tree], estimator: GBTRegressor, columns: list[int], widths: list[int]
) -> Generator[BlockAggregator | None, np.ndarray, None]:
    """Grow ``trees`` in place. Yields aggregators, receives their sums, then yields None."""
    step = estimator.getStepSize()
    max_depth = estimator.getMaxDepth()
    make_aggregator = partial(partial, _build_histograms, trees, step, columns, widths)
    for _ in range(estimator.getMaxIter()):
        trees.append(tree := [_Node()])
        (root_hist,) = yield make_aggregator([0])
        tree[0].rows, tree[0].total = root_hist[:, 0].sum(axis=1).tolist()
        level_hists = {0: root_hist}
        for depth in range(1, max_depth + 1):
            parents = [
                i
                for i in level_hists
                if _split_node(tree, i, level_hists[i], estimator, columns)
            ]
            if not parents or depth == max_depth:
                break
            children = [(tree[i].left, tree[i].left + 1) for i in parents]
            smaller, larger = zip(
                *[sorted(pair, key=lambda i: tree[i].rows) for pair in children]
            )
            smaller_hists = yield make_aggregator(list(smaller))
            larger_hists = np.array([level_hists[i] for i in parents]) - smaller_hists
            level_hists = dict(zip(smaller + larger, [*smaller_hists, *larger_hists]))
    sums_of_squares = iter((yield partial(_leaf_sums_of_squares, trees, step)).tolist())
    for tree in trees:
        for node in tree:
            node.squares = next(sums_of_squares)
        for node in reversed(tree):
            if node.left >= 0:
                node.squares = tree[node.left].squares + tree[node.left + 1].squares
    yield None


def _split_node(
    tree: Tree,
    node_id: int,
    histogram: np.ndarray,
    estimator: GBTRegressor,
    columns: list[int],
) -> bool:
    """Apply the valid split with the largest variance reduction; return False if there is none."""
    node = tree[node_id]
    left = histogram.cumsum(axis=2)
    right = left[:, :, -1:] - left
    mean_diffs = left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(right[0], 1)
    gains = left[0] * right[0] * (mean_diffs / node.rows) ** 2
    gains[np.minimum(left[0], right[0]) < estimator.getMinInstancesPerNode()] = 0
    best_gain = gains.max()
    if best_gain < max(estimator.getMinInfoGain(), np.finfo(float).eps):
        return False
    # Floating-point error depends on partitioning, so use a tolerance to stop it breaking ties.
    feature, cut = np.argwhere(gains >= best_gain * (1 - 1e-9))[0].tolist()
    node.gain, node.column, node.cut, node.left = (
        float(best_gain),
        columns[feature],
        cut,
        len(tree),
    )
    tree += [_Node(*side[:, feature, cut].tolist()) for side in (left, right)]
    return True


def _leaf_indices(tree: Tree, bins: np.ndarray) -> np.ndarray:
    """Return the index of the leaf node that each row reaches."""
    return np.broadcast_to(_leaf_indices_from(0, tree, bins), bins.shape[1])


def _leaf_indices_from(node_id: int, tree: Tree, bins: np.ndarray) -> np.ndarray:
    node = tree[node_id]
    if node.left < 0:
        return np.min_scalar_type(len(tree)).type(node_id)
    left = _leaf_indices_from(node.left, tree, bins)
    right = _leaf_indices_from(node.left + 1, tree, bins)
    return left ^ ((left ^ right) * (bins[node.column] > node.cut).view(np.uint8))


def _node_means(tree: Tree) -> np.ndarray:
    return np.array([node.total / node.rows for node in tree])


def _iter_boosting_targets(
    trees: list[Tree], step: float, bins: np.ndarray, labels: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each tree's targets: the labels for the first tree, then twice the residuals."""
    yield labels
    targets = 2 * labels
    for tree_id, tree in enumerate(trees[:-1]):
        targets = targets - (2 * (step if tree_id else 1) * _node_means(tree)).take(
            _leaf_indices(tree, bins)
        )
        yield targets


def _build_histograms(
    trees: list[Tree],
    step: float,
    columns: list[int],
    widths: list[int],
    nodes: list[int],
    bins: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Compute row counts and target sums by column and bin for the last tree's given ``nodes``."""
    node_slots = np.full(len(trees[-1]), -1, np.int32)
    node_slots[nodes] = np.arange(len(nodes))
    node_slots = node_slots.take(_leaf_indices(trees[-1], bins))
    if len(active_rows := np.flatnonzero(node_slots >= 0)) < len(labels):
        node_slots = node_slots.take(active_rows)
        bins = bins.take(active_rows, axis=1)
        labels = labels.take(active_rows)
    targets = reduce(lambda _, x: x, _iter_boosting_targets(trees, step, bins, labels))
    widths = [widths[column] for column in columns]
    histograms = np.zeros((len(nodes), 2, len(columns), max(widths)))
    for bundle in _bundle_features(widths):
        flat_indices, size = node_slots.copy(), len(nodes)
        for feature in bundle:
            flat_indices *= widths[feature]
            flat_indices += bins[columns[feature]]
            size *= widths[feature]
        flat_indices = flat_indices.astype(np.intp)
        joint_hist = np.array(
            [
                np.bincount(flat_indices, None, size),
                np.bincount(flat_indices, targets, size),
            ]
        )
        for feature in bundle:
            joint_hist = joint_hist.reshape(2, len(nodes), widths[feature], -1)
            histograms[:, :, feature, : widths[feature]] = joint_hist.sum(
                axis=3
            ).swapaxes(0, 1)
            joint_hist = joint_hist.sum(axis=2)
    return histograms


def _bundle_features(widths: list[int]) -> list[list[int]]:
    """Group feature indices into joint histograms, using first-fit decreasing on bin counts."""
    bundles: list[list[int]] = []
    for feature in sorted(range(len(widths)), key=widths.__getitem__, reverse=True):
        for bundle in bundles:
            if (
                widths[feature] * math.prod(widths[other] for other in bundle)
                <= _MAX_JOINT_BINS
            ):
                bundle.append(feature)
                break
        else:
            bundles.append([feature])
    return bundles


def _leaf_sums_of_squares(
    trees: list[Tree], step: float, bins: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the sum of squared targets per node (zero unless a leaf), concatenated over trees."""
    tree_targets = zip(trees, _iter_boosting_targets(trees, step, bins, labels))
    return np.hstack(
        [
            np.bincount(_leaf_indices(tree, bins), targets**2, len(tree))
            for tree, targets in tree_targets
        ]
    )


def _to_mllib_model(
    spark: SparkSession,
    trees: list[Tree],
    estimator: GBTRegressor,
    columns: list[int],
    cuts: Sequence[np.ndarray],
) -> GBTRegressionModel:
    """Save the trees in MLlib's format and load them, the only way to import trees from Python."""

    def build_metadata(class_name: str, params: dict, **sizes: int) -> str:
        base_metadata = {
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": estimator.uid,
        }
        metadata = {"paramMap": params, "defaultParamMap": {}, **base_metadata, **sizes}
        return json.dumps(
            {"class": f"org.apache.spark.ml.regression.{class_name}", **metadata}
        )

    def to_node_data(node_id: int, node: _Node) -> dict:
        is_leaf = node.left < 0
        mean = node.total / node.rows
        return {
            "id": node_id,
            "prediction": mean,
            "impurity": max(node.squares / node.rows - mean**2, 0.0),
            "impurityStats": [node.rows, node.total, node.squares],
            "rawCount": int(node.rows),
            "gain": node.gain,
            "leftChild": node.left,
            "rightChild": -1 if is_leaf else node.left + 1,
            "split": {
                "featureIndex": -1 if is_leaf else columns.index(node.column),
                "leftCategoriesOrThreshold": (
                    [] if is_leaf else [cuts[node.column][node.cut]]
                ),
                "numCategories": -1,
            },
        }

    path = scratch_path(spark, "trees")

    def write_parquet(name: str, records: list[dict], schema: str) -> None:
        df = spark.createDataFrame(pa.Table.from_pylist(records), schema)
        df.coalesce(1).write.parquet(f"{path}/{name}")

    nodes = [
        {"treeID": tree_id, "nodeData": to_node_data(node_id, node)}
        for tree_id, tree in enumerate(trees)
        for node_id, node in enumerate(tree)
    ]
    write_parquet("data", nodes, _NODE_SCHEMA)
    tree_metadata = build_metadata("DecisionTreeRegressionModel", {})
    step = estimator.getStepSize()
    weights = [
        {"_1": i, "_2": tree_metadata, "_3": step if i else 1.0}
        for i in range(len(trees))
    ]
    write_parquet("treesMetadata", weights, "_1 int, _2 string, _3 double")
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    sizes = {"numFeatures": len(columns), "numTrees": len(trees)}
    model_metadata = build_metadata("GBTRegressionModel", params, **sizes)
    write_text(spark, f"{path}/metadata/part-00000", model_metadata)
    return GBTRegressionModel.read().session(spark).load(path)
