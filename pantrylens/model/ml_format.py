"""Convert trained trees to a Spark ML model by writing and loading its persistence format."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import SparkSession

from pantrylens.model.growing import GrownTrees
from pantrylens.model.histograms import BINS, NO_SPLIT
from pantrylens.runtime import scratch_folder, summary_frame

_TREE_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, "
    "leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)
_LEAF_DEFAULTS = (-1.0, -1, -1, (-1, [], -1))
_TREE_SETTINGS = ("labelCol", "impurity", "maxDepth", "minInstancesPerNode", "seed")


def as_ml_model(
    spark: SparkSession, grown_trees: GrownTrees, regressor: RandomForestRegressor
) -> RandomForestRegressionModel:
    """Build a Spark ML model from ``grown_trees`` with the params of ``regressor``."""
    params = {param.name: value for param, value in regressor.extractParamMap().items()}
    trees = range(len(grown_trees.leaf_sums))

    def build_metadata(model_type: str, param_map: dict) -> str:
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.regression.{model_type}RegressionModel",
                "timestamp": 0,
                "sparkVersion": spark.version,
                "uid": regressor.uid,
                "paramMap": param_map,
                "defaultParamMap": {},
                "numFeatures": len(grown_trees.cuts),
                "numTrees": len(trees),
            }
        )

    forest_meta_df = summary_frame(
        spark, [(build_metadata("RandomForest", params),)], "value string"
    )
    tree_meta = build_metadata(
        "DecisionTree", {name: params[name] for name in _TREE_SETTINGS}
    )
    tree_meta_df = summary_frame(
        spark, [(tree, tree_meta, 1.0) for tree in trees], _TREE_SCHEMA
    )
    nodes = ((tree, node) for tree in trees for node in _nodes(grown_trees, tree))
    with scratch_folder(spark) as temp_dir:
        forest_meta_df.write.text(f"{temp_dir}/metadata")
        tree_meta_df.write.parquet(f"{temp_dir}/treesMetadata")
        summary_frame(spark, nodes, _NODE_SCHEMA).write.parquet(f"{temp_dir}/data")
        return RandomForestRegressionModel.load(temp_dir)


def _nodes(grown_trees: GrownTrees, tree: int) -> Iterator[tuple]:
    """Yield the ``nodeData`` records of one tree, with IDs assigned in breadth-first order."""
    level_totals = [grown_trees.leaf_sums[tree]]
    for _ in grown_trees.levels:
        level_totals.insert(0, np.add(*np.hsplit(level_totals[0], 2)))
    node_stats = [level.T.tolist() for level in level_totals]
    queue = [(0, 0)]
    for node_id, (depth, node) in enumerate(queue):
        count, label_sum, sum_squares = node_stats[depth][node]
        mean = label_sum / count
        split_fields = _LEAF_DEFAULTS
        split = (
            int(grown_trees.levels[depth][tree, node])
            if depth < len(grown_trees.levels)
            else NO_SPLIT
        )
        if split != NO_SPLIT:
            feature_idx, bin_idx = divmod(split // 2, BINS)
            larger_child = (depth + 1, node)
            smaller_child = (depth + 1, node + 2**depth)
            child_count, child_sum, _ = node_stats[depth + 1][node + 2**depth]
            gain = (
                (child_sum / child_count - mean) ** 2
                * child_count
                / (count - child_count)
            )
            split_data = (
                feature_idx,
                [float(grown_trees.cuts[feature_idx][bin_idx])],
                -1,
            )
            split_fields = (gain, len(queue), len(queue) + 1, split_data)
            queue += (
                [larger_child, smaller_child]
                if split % 2
                else [smaller_child, larger_child]
            )
        variance = max(sum_squares / count - mean**2, 0.0)
        yield node_id, mean, variance, [count, label_sum, sum_squares], int(
            count
        ), *split_fields
