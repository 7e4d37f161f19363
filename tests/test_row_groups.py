"""Forest training and scoring on shared row groups match the per-tree computation."""

from __future__ import annotations

import numpy as np
import pytest

from pantrylens.model import forest, growing, histograms, row_groups, scoring
from pantrylens.model.dataset import FEATURES, LABEL, ZIP_RISK_TARGET
from pantrylens.model.forest import ForestSettings
from tests.test_large_forests import (
    make_synthetic_examples,
    collect_predictions,
    with_feature_vector,
)


@pytest.mark.parametrize("depth", [0, 1, 4, 9])
def test_grouped_sums_match_per_tree_sums(monkeypatch, depth):
    def make_block(block_id: int, num_rows: int) -> histograms.Block:
        bins = rng.integers(32, size=5 * num_rows, dtype=np.uint8)
        return histograms.Block(
            block_id, bins.tobytes(), rng.normal(3, 50, num_rows).tobytes()
        )

    def make_similar_splits(num_nodes: int) -> np.ndarray:
        splits = rng.integers(320, size=(24, num_nodes))
        return np.where(rng.random(splits.shape) < 0.02, splits, splits[0])

    monkeypatch.setattr(row_groups, "_PART_ROWS", 300)
    rng = np.random.default_rng(depth)
    tree_ids = range(1, 24, 2)
    blocks = [make_block(4, 1_001), make_block(9, 3)]
    levels = [make_similar_splits(2**n) for n in range(depth)]
    grouped = row_groups.GroupedRows(
        blocks, 42, levels, row_groups.shared_forks(levels)
    )
    bin_sums = grouped.bin_sums(tree_ids)
    node_sums = grouped.node_sums(tree_ids)
    for index, tree_id in enumerate(tree_ids):
        splits = [level[tree_id] for level in levels]
        samples = [block.sample(42, tree_id, splits) for block in blocks]
        all_rows = [block.all_rows(42, tree_id, splits) for block in blocks]
        assert np.allclose(
            bin_sums[index], histograms.bin_sums(samples, 2**depth, 5), 1e-12, 1e-11
        )
        assert np.allclose(
            node_sums[index], histograms.node_sums(all_rows, 2**depth), 1e-12, 1e-11
        )
    assert grouped.bin_sums([3]).tobytes() == bin_sums[1].tobytes()
    assert grouped.node_sums([3]).tobytes() == node_sums[1].tobytes()


def test_similar_trees_use_grouped_training_and_match_per_tree_training(
    spark, monkeypatch
):
    def fail_if_called(*_, **__):
        raise ValueError("A single tree.")

    def train_trees(num_groups: int) -> growing.GrownTrees:
        examples_df = make_synthetic_examples(spark, 60_000, 20)
        return growing.grow_trees(
            examples_df, ZIP_RISK_TARGET, 2, 200, 2, 2, 42, tree_groups=num_groups
        )

    with monkeypatch.context() as patch:
        patch.setattr(growing, "bin_sums", fail_if_called)
        patch.setattr(growing, "node_sums", fail_if_called)
        patch.setattr(growing, "_TREES_AT_ONCE", 64)
        grouped = train_trees(2)
    monkeypatch.setattr(growing, "shared_forks", lambda _: None)
    per_tree = train_trees(1)
    assert np.array_equal(np.hstack(grouped.levels), np.hstack(per_tree.levels))
    assert grouped.leaf_sums == pytest.approx(per_tree.leaf_sums, rel=1e-12)


def test_rows_with_identical_decision_paths_are_scored_once(spark, monkeypatch):
    def reached_nodes_with_row_limit(moved_by_split, levels, count):
        if count > 500:
            raise ValueError("Every single row.")
        return original_reached_nodes(moved_by_split, levels, count)

    original_reached_nodes = scoring.reached_nodes
    examples_df = make_synthetic_examples(spark, 5_003, 8).coalesce(1)
    examples_df = examples_df.selectExpr(
        "zip_code",
        *FEATURES,
        f"3 * {FEATURES[0]} + {FEATURES[1]} + {LABEL} / 10 AS {LABEL}",
    )
    model = forest.train_risk_model(examples_df, ForestSettings(trees=40, max_depth=3))
    monkeypatch.setattr(scoring, "reached_nodes", reached_nodes_with_row_limit)
    monkeypatch.setattr(scoring, "_PART_ROWS", 1_001)
    expected = collect_predictions(model.transform(with_feature_vector(examples_df)))
    assert collect_predictions(forest.predict(model, examples_df)) == expected
    null_feature_df = examples_df.limit(1).selectExpr(
        f"double(null) AS {FEATURES[0]}", *FEATURES[1:]
    )
    assert collect_predictions(forest.predict(model, null_feature_df)) == [None]
