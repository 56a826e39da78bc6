"""Random forest training for datasets whose bootstrap samples are too large to store.

MLlib stores a bootstrap count per row and tree, which takes many times the space of the rows. Here
that count is derived from a hash on demand. Each tree level is one Spark job: tasks build
histograms of the sampled rows by node, candidate feature, label and bin, and a shuffle by tree
merges them and selects the splits. Counts are integers, so any cluster produces the same forest.
"""

import json
import math
import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, xxhash64
from pyspark.sql.types import ArrayType

from tallyhouse.model.features import FEATURES
from tallyhouse.schemas import DOUBLE, INT, LONG, TEXT, schema
from tallyhouse.session import create_local_dataframe, transient_shuffles
from tallyhouse.sources.scratch import create_scratch_folder, scratch_scope

# Limits on the counts and rows a task holds in memory. Levels with more nodes take several passes.
COUNTS_PER_PASS = 2**24
ROWS_PER_BLOCK = 60_000

MAX_ROWS_PER_TASK = 4_000_000
MIN_QUANTILE_SAMPLE_ROWS = 10_000

TREE_COUNTS_SCHEMA = schema(tree=INT, counts=ArrayType(INT))
BEST_SPLIT_SCHEMA = schema(
    schema(tree=INT, slot=INT, candidate=INT, cut=INT, gain=DOUBLE),
    left=ArrayType(LONG),
    right=ArrayType(LONG),
)
SAVED_TREE_SCHEMA = schema(treeID=INT, metadata=TEXT, weights=DOUBLE)
SAVED_NODE_SCHEMA = schema(
    treeID=INT,
    nodeData=schema(
        schema(
            id=INT, prediction=DOUBLE, impurity=DOUBLE, impurityStats=ArrayType(DOUBLE)
        ),
        schema(rawCount=LONG, gain=DOUBLE, leftChild=INT, rightChild=INT),
        split=schema(
            featureIndex=INT,
            leftCategoriesOrThreshold=ArrayType(DOUBLE),
            numCategories=INT,
        ),
    ),
)


@dataclass
class Node:
    """A tree node at index ``place``, with its bootstrap sample count per label in ``drawn``.

    Bins up to and including ``cut`` go to the child at index ``left``, the rest to ``left + 1``.
    """

    tree: int
    place: int
    drawn: Sequence[int] = (0, 0)
    feature: int = 0
    cut: int = 0
    gain: float = 0.0
    left: int | None = None


def fit(
    estimator: RandomForestClassifier, train_df: DataFrame
) -> RandomForestClassificationModel:
    """Fit the ``estimator``'s forest using Gini impurity on bootstrap samples of all training rows.

    ``train_df`` must be cheap to re-read, in a fixed order, and have one ``weight`` per ``label``.
    """
    seed = estimator.getSeed()
    max_depth = estimator.getMaxDepth()
    features_per_split = int(estimator.getFeatureSubsetStrategy())
    weights, num_rows = np.zeros(2), 0
    for label, weight, count in train_df.groupBy("label", "weight").count().collect():
        weights[int(label)], num_rows = weight, num_rows + count
    thresholds = _compute_split_thresholds(
        train_df, num_rows, estimator.getMaxBins(), seed
    )
    num_bins = max(map(len, thresholds)) + 1
    parallelism = train_df.sparkSession.sparkContext.defaultParallelism
    row_hash = xxhash64(lit(seed), monotonically_increasing_id()).alias("ticket")
    input_df = train_df.select(*FEATURES, col("label").cast("byte"), row_hash)
    input_df = input_df.coalesce(
        max(parallelism, math.ceil(num_rows / MAX_ROWS_PER_TASK))
    )

    rng = random.Random(seed)
    trees = [[Node(tree_id, 0)] for tree_id in range(estimator.getNumTrees())]
    hash_multipliers = [rng.getrandbits(64) | 1 for _ in trees]
    level, frontier = 0, [nodes[0] for nodes in trees]
    while frontier:
        children = []
        for batch in batched(
            frontier, max(COUNTS_PER_PASS // (features_per_split * num_bins * 2), 1)
        ):
            active_nodes = {
                tree_id: list(nodes)
                for tree_id, nodes in groupby(batch, attrgetter("tree"))
            }
            candidates = {
                tree_id: [
                    rng.sample(range(len(FEATURES)), features_per_split) for _ in nodes
                ]
                for tree_id, nodes in active_nodes.items()
            }
            routes = {
                tree_id: (
                    hash_multipliers[tree_id],
                    _build_routing_table(trees[tree_id], nodes, num_bins),
                    candidates[tree_id],
                )
                for tree_id, nodes in active_nodes.items()
            }
            histograms_df = _compute_histograms(
                input_df, routes, level, thresholds, num_bins
            )
            with transient_shuffles(train_df.sparkSession):
                splits = _find_best_splits(
                    histograms_df, features_per_split, num_bins, weights
                ).collect()
            for split in splits:
                node, nodes = active_nodes[split.tree][split.slot], trees[split.tree]
                node.drawn = np.add(split.left, split.right).tolist()
                if level < max_depth and split.gain > 0:
                    node.feature = candidates[split.tree][split.slot][split.candidate]
                    node.cut, node.gain, node.left = split.cut, split.gain, len(nodes)
                    for class_counts in (split.left, split.right):
                        nodes.append(Node(split.tree, len(nodes), class_counts))
                    children += nodes[-2:]
        level += 1
        impure_nodes = (
            node for node in children if level < max_depth and all(node.drawn)
        )
        frontier = sorted(impure_nodes, key=attrgetter("tree", "place"))
    node_rows = [
        (tree_id, node)
        for tree_id, nodes in enumerate(trees)
        for node in _serialize_subtree(nodes, nodes[0], 0, thresholds, weights)
    ]
    return _to_mllib_model(
        estimator,
        create_local_dataframe(train_df.sparkSession, node_rows, SAVED_NODE_SCHEMA),
    )


def _compute_split_thresholds(
    train_df: DataFrame, num_rows: int, max_bins: int, seed: int
) -> list[np.ndarray]:
    """Return split thresholds per feature, at weighted quantiles of a bounded sample as in MLlib."""
    fraction = min(max(max_bins**2, MIN_QUANTILE_SAMPLE_ROWS) / num_rows, 1.0)
    sample = train_df.select(*FEATURES, "weight").sample(fraction, seed).toArrow()

    def compute_midpoints(name: str) -> np.ndarray:
        values, inverse_indices = np.unique(
            sample[name].to_numpy(), return_inverse=True
        )
        midpoints = values[:-1] / 2 + values[1:] / 2
        if len(values) <= max_bins:
            return midpoints
        cum_weights = np.bincount(inverse_indices, sample["weight"].to_numpy()).cumsum()
        quantile_indices = cum_weights.searchsorted(
            cum_weights[-1] * np.arange(1, max_bins) / max_bins
        )
        return np.unique(midpoints.take(quantile_indices, mode="clip"))

    return list(map(compute_midpoints, FEATURES))


def _build_routing_table(
    nodes: list[Node], active_nodes: list[Node], num_bins: int
) -> np.ndarray:
    """Return each node's split feature, split bin, left child and slot in ``active_nodes``.

    Leaves route to themselves, and inactive leaves share one extra slot whose counts are discarded.
    """
    slots = {node.place: slot for slot, node in enumerate(active_nodes)}
    entries = [
        (
            (node.feature, node.cut, node.left, len(active_nodes))
            if node.left
            else (0, num_bins - 1, node.place, slots.get(node.place, len(active_nodes)))
        )
        for node in nodes
    ]
    return np.array(entries).T.copy()


def _compute_histograms(
    df: DataFrame,
    routes: dict[int, tuple],
    level: int,
    thresholds: list[np.ndarray],
    num_bins: int,
) -> DataFrame:
    """Count the sampled rows by candidate feature, slot, label and bin, for each task and tree.

    The task functions are nested so that executors do not need this package installed.
    """
    # Lookup table from the top 16 bits of a row's hash to its Poisson(1) bootstrap count.
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])
    poisson_lookup = poisson_cdf.searchsorted(
        (np.arange(2**16) + 0.5) / 2**16
    ).astype(np.uint8)
    # All indices are in range, and "wrap" is twice as fast as the bounds-checking mode.
    take = partial(np.take, mode="wrap")

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, num_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            num_rows += len(batch)
            if num_rows >= ROWS_PER_BLOCK:
                yield pa.Table.from_batches(buffer)
                buffer, num_rows = [], 0
        if num_rows:
            yield pa.Table.from_batches(buffer)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        candidates = {
            tree_id: np.array([*subsets, subsets[0]]).T
            for tree_id, (*_, subsets) in routes.items()
        }
        histograms = {
            tree_id: np.zeros((*subsets.shape, num_bins * 2), np.int32)
            for tree_id, subsets in candidates.items()
        }
        for block in iter_blocks(batches):
            columns = (block[name].to_numpy() for name in FEATURES)
            binned = np.concatenate(list(map(np.searchsorted, thresholds, columns)))
            binned = binned.astype(np.min_scalar_type(num_bins - 1))
            labels = block["label"].to_numpy()
            row_hashes = block["ticket"].to_numpy().view(np.uint64)
            for tree_id, (
                multiplier,
                (split_features, split_bins, left_children, slots),
                _,
            ) in routes.items():
                bootstrap_counts = take(
                    poisson_lookup,
                    (row_hashes * np.uint64(multiplier) >> 48).view(np.int64),
                )
                sampled_rows = np.flatnonzero(bootstrap_counts > 0)
                feature_offsets = split_features * len(block)
                max_left_bins = split_bins.astype(binned.dtype)
                node_ids = np.zeros_like(sampled_rows)
                for _ in range(level):
                    goes_right = take(
                        binned, take(feature_offsets, node_ids) + sampled_rows
                    ) > take(max_left_bins, node_ids)
                    node_ids = take(left_children, node_ids) + goes_right
                row_slots = take(slots, node_ids)
                bootstrap_counts = take(bootstrap_counts, sampled_rows).astype(float)
                bin_offsets = (row_slots * 2 + take(labels, sampled_rows)) * num_bins
                for candidate, histogram in zip(
                    candidates[tree_id], histograms[tree_id], strict=True
                ):
                    bin_indices = bin_offsets + take(
                        binned, take(candidate * len(block), row_slots) + sampled_rows
                    )
                    block_counts = np.bincount(
                        bin_indices, bootstrap_counts, histogram.size
                    )
                    histogram += block_counts.astype(np.int32).reshape(histogram.shape)
        for tree_id, histogram in histograms.items():
            flat_counts = histogram[:, :-1].ravel()
            counts = pa.ListArray.from_arrays([0, len(flat_counts)], flat_counts)
            yield pa.record_batch(
                {"tree": pa.array([tree_id], pa.int32()), "counts": counts}
            )

    return df.mapInArrow(aggregate_partition, TREE_COUNTS_SCHEMA)


def _find_best_splits(
    histograms_df: DataFrame,
    features_per_split: int,
    num_bins: int,
    weights: np.ndarray,
) -> DataFrame:
    """Return the split that most reduces the weighted Gini impurity, for each tree and slot."""

    def compute_purity(class_counts: np.ndarray) -> np.ndarray:
        weighted = class_counts * weights
        return (weighted**2).sum(-1) / np.maximum(
            weighted.sum(-1), np.finfo(float).tiny
        )

    def select_splits(group: pa.Table) -> pa.Table:
        histogram = sum(
            task_counts.values.to_numpy().astype(np.int64)
            for task_counts in group["counts"]
        )
        cum_counts = histogram.reshape(features_per_split, -1, 2, num_bins).cumsum(-1)
        left = cum_counts.transpose(1, 0, 3, 2).reshape(
            -1, features_per_split * num_bins, 2
        )
        parent = left[:, -1:]
        gains = (
            compute_purity(left)
            + compute_purity(parent - left)
            - compute_purity(parent)
        )
        slots = np.arange(len(left), dtype=np.int32)
        best = gains.argmax(1).astype(np.int32)
        parent_weight = np.maximum(
            (parent[:, 0] * weights).sum(-1), np.finfo(float).tiny
        )
        return pa.table(
            {
                "tree": pa.repeat(group["tree"][0], len(slots)),
                "slot": slots,
                "candidate": best // num_bins,
                "cut": best % num_bins,
                "gain": gains[slots, best] / parent_weight,
                "left": left[slots, best].tolist(),
                "right": (parent[:, 0] - left[slots, best]).tolist(),
            }
        )

    return histograms_df.groupBy("tree").applyInArrow(select_splits, BEST_SPLIT_SCHEMA)


def _serialize_subtree(
    nodes: list[Node],
    node: Node,
    node_id: int,
    thresholds: list[np.ndarray],
    weights: np.ndarray,
) -> list[dict]:
    """Serialize a subtree depth-first in MLlib's format, pruning splits that change no prediction."""
    legit, fraud = (weights * node.drawn).tolist()
    leaf = {
        "id": node_id,
        "prediction": float(fraud > legit),
        "impurity": 2 * legit * fraud / ((legit + fraud) ** 2 or 1),
        "impurityStats": [legit, fraud],
        "rawCount": sum(node.drawn),
        "gain": -1.0,
        "leftChild": -1,
        "rightChild": -1,
        "split": (-1, [], -1),
    }
    if node.left is None:
        return [leaf]
    left = _serialize_subtree(nodes, nodes[node.left], node_id + 1, thresholds, weights)
    right = _serialize_subtree(
        nodes, nodes[node.left + 1], node_id + 1 + len(left), thresholds, weights
    )
    if len(left) == len(right) == 1 and left[0]["prediction"] == right[0]["prediction"]:
        return [leaf]
    split = (node.feature, [float(thresholds[node.feature][node.cut])], -1)
    child_ids = {"leftChild": left[0]["id"], "rightChild": right[0]["id"]}
    return [leaf | child_ids | {"gain": node.gain, "split": split}, *left, *right]


@scratch_scope()
def _to_mllib_model(
    estimator: RandomForestClassifier, nodes: DataFrame
) -> RandomForestClassificationModel:
    """Write the nodes as a saved model and load it, the only way MLlib accepts prebuilt trees."""
    spark = nodes.sparkSession
    num_trees = estimator.getNumTrees()

    def build_metadata(
        model_type: str, params: Sequence[str], **dimensions: int
    ) -> str:
        metadata = {
            "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": estimator.uid,
            "paramMap": {name: estimator.getOrDefault(name) for name in params},
            "defaultParamMap": {},
        }
        return json.dumps(metadata | dimensions)

    tree_params = ("impurity", "maxDepth", "maxBins", "seed", "weightCol")
    forest_params = (*tree_params, "numTrees", "featureSubsetStrategy", "bootstrap")
    dimensions = {"numFeatures": len(FEATURES), "numClasses": 2, "numTrees": num_trees}
    forest_metadata_df = create_local_dataframe(
        spark,
        [[build_metadata("RandomForest", forest_params, **dimensions)]],
        schema(value=TEXT),
    )
    tree_metadata = [
        (tree_id, build_metadata("DecisionTree", tree_params), 1.0)
        for tree_id in range(num_trees)
    ]
    model_path = create_scratch_folder(spark, "forest")
    forest_metadata_df.coalesce(1).write.text(f"{model_path}/metadata")
    create_local_dataframe(spark, tree_metadata, SAVED_TREE_SCHEMA).write.parquet(
        f"{model_path}/treesMetadata"
    )
    nodes.write.parquet(f"{model_path}/data")
    return RandomForestClassificationModel.load(model_path)
