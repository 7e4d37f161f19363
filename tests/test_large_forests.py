"""Tests for block-based forest training and scoring, using Spark ML as the reference."""

from __future__ import annotations

from threading import Barrier

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor

from pantrylens.model import evaluation, forest, growing, histograms, scoring, sizing
from pantrylens.model.dataset import FEATURES, LABEL, ZIP_RISK_TARGET, Target
from pantrylens.model.forest import Forest, ForestSettings
from pantrylens.model.saved import ModelStore, SavedForest
from tests.comparison import collect_tuples
from tests.failures import inject_failure


def make_synthetic_examples(spark, count: int, cardinality: int):
    """Generate synthetic rows with duplicate and null keys and a noisy feature-based label."""
    first, second, _, _, fifth, _ = FEATURES
    return spark.range(count).selectExpr(
        "nullif(string(id div 2), '7') AS zip_code",
        *(
            f"pmod(xxhash64(id, '{name}'), {cardinality}) - 3 AS {name}"
            for name in FEATURES
        ),
        f"{first} + abs({second} - {fifth}) + pmod(xxhash64(id), 9973) / 997 AS {LABEL}",
    )


def with_feature_vector(df, features=FEATURES):
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def collect_predictions(df) -> list[float]:
    return [value for (value,) in collect_tuples(df, "prediction")]


@pytest.mark.parametrize(
    ("features", "min_leaf_rows"), [(FEATURES, 2), (FEATURES[:5], 300)]
)
def test_trees_match_spark_ml_without_bootstrapping(
    spark, monkeypatch, features, min_leaf_rows
):
    monkeypatch.setattr(sizing, "_MIN_ROWS_PER_BLOCK_TASK", 2_000)
    monkeypatch.setattr(growing, "_BLOCK_ROWS", 701)
    monkeypatch.setattr(histograms, "_COPIES", np.ones(2**16, np.uint8))
    monkeypatch.setattr(histograms, "_LEAST_DRAW_IN_SAMPLE", 0)
    examples = with_feature_vector(make_synthetic_examples(spark, 6_000, 32), features)
    settings = ForestSettings(1, 5, min_leaf_rows)
    target = Target(LABEL, features, (LABEL,), "")
    with inject_failure(RandomForestRegressor, "fit"):
        actual = forest.train_risk_model(examples, settings, target=target)
    expected = RandomForestRegressor(
        labelCol=LABEL,
        numTrees=1,
        maxDepth=5,
        minInstancesPerNode=min_leaf_rows,
        bootstrap=False,
    ).fit(examples)
    assert actual.totalNumNodes == expected.totalNumNodes
    assert list(actual.featureImportances) == pytest.approx(
        list(expected.featureImportances)
    )
    assert collect_predictions(actual.transform(examples)) == pytest.approx(
        collect_predictions(expected.transform(examples)), rel=1e-9
    )


def test_bootstrap_of_large_dataset_is_full_size_and_deterministic(spark, tmp_path):
    examples = make_synthetic_examples(spark, 60_000, 1_000)
    settings = ForestSettings(4, 2)
    with inject_failure(RandomForestRegressor, "fit"):
        fitted_model = forest.train_risk_model(examples, settings)
        refitted_model = forest.train_risk_model(examples.repartition(5), settings)
    model_store = ModelStore(spark, str(tmp_path))
    model_store.save(fitted_model)
    loaded_model = model_store.load()
    assert SavedForest(loaded_model, {}).settings == settings
    assert (
        loaded_model.toDebugString.splitlines()[1:]
        == refitted_model.toDebugString.splitlines()[1:]
    )
    root_nodes = spark.read.parquet(f"{tmp_path}/risk_forest/data").filter(
        "nodeData.id = 0"
    )
    sample_sizes = {
        size for (size,) in collect_tuples(root_nodes.select("nodeData.rawCount"))
    }
    assert len(sample_sizes) == 4 and all(
        59_000 < size < 61_000 for size in sample_sizes
    )


def test_bins_have_equal_frequency_and_separate_rare_values(spark):
    df = spark.range(32_000).selectExpr(
        "id - 500 AS even", "int(id > 3) AS rare", "0 AS label"
    )
    even_edges, rare_edges = growing._compute_bin_edges(
        df, Target("label", ("even", "rare"), (), "")
    )
    assert even_edges == pytest.approx(np.arange(500, 31_000, 1_000), abs=20)
    assert list(rare_edges) == [0.5]
    unlabelled_df = make_synthetic_examples(spark, 9, 9).drop(LABEL)
    with pytest.raises(ValueError, match="finite"):
        growing._compute_bin_edges(
            unlabelled_df.selectExpr("*", f"double(null) AS {LABEL}"), ZIP_RISK_TARGET
        )


def test_batch_predictions_match_spark_ml_exactly(spark):
    examples = make_synthetic_examples(spark, 1_003, 20)
    fitted_model = forest.train_risk_model(
        examples, ForestSettings(trees=7, max_depth=9)
    )
    at_thresholds_df = examples.selectExpr(
        *(f"{name} + 0.5D AS {name}" for name in FEATURES)
    )
    df = examples.select(*FEATURES).union(at_thresholds_df).coalesce(2)
    with inject_failure(Forest, "transform"):
        predictions = forest.predict(fitted_model, df)
    assert collect_predictions(predictions) == collect_predictions(
        fitted_model.transform(with_feature_vector(df))
    )


def test_large_folds_are_fitted_concurrently(spark):
    assert sizing.fits_at_once(spark, 20_000_000, trees=200, max_depth=8) > 1
    assert sizing.fits_at_once(spark, 20_000_000, trees=200, max_depth=20) == 1


def test_tree_traversal_skips_empty_nodes():
    class CountingArray(np.ndarray):
        def take(self, splits, **kwargs):
            split_counts.append(len(splits))
            return super().take(splits, **kwargs)

    rng, split_counts = np.random.default_rng(1), []
    split_masks = np.repeat(rng.random((40, 3)) < 0.5, 8, axis=1)
    levels = [rng.integers(40, size=2**depth) for depth in range(9)]
    expected = np.zeros(24, int)
    for splits in levels:
        expected += len(splits) * split_masks[splits[expected], np.arange(24)]
    actual = histograms.reached_nodes(
        np.packbits(split_masks, axis=1).view(CountingArray), levels, 24
    )
    assert list(actual) == list(expected)
    assert sum(split_counts) < 50


def test_large_holdout_fit_runs_concurrently_with_cross_validation(spark, monkeypatch):
    both_running = Barrier(2, timeout=10)
    monkeypatch.setattr(sizing, "heap_per_core_mb", lambda _: 1)
    for func_name in ("fit_without_holdout", "cross_validate"):
        monkeypatch.setattr(evaluation, func_name, lambda *_: both_running.wait())
    monkeypatch.setattr(evaluation, "metrics_record", lambda *results: results[-1])
    assert sorted(evaluation.fit_and_evaluate(spark.range(100_000))) == [0, 1]


def test_leaf_sums_are_computed_without_copying_rows():
    rng = np.random.default_rng(2)
    labels = rng.random(1_001).tobytes()
    block = histograms.Block(
        3, rng.integers(32, size=6_006, dtype=np.uint8).tobytes(), labels
    )
    levels = [np.array([21]), np.array([80, 151])]
    all_rows = block.all_rows(42, 7, levels)
    sampled_rows = block.sample(42, 7, levels)
    assert np.shares_memory(all_rows.labels, np.frombuffer(labels))
    sums = histograms.node_sums([all_rows], 4)
    assert sums[0].sum() == block.sample(42, 7, []).copies.sum()
    for power in range(3):
        expected = np.bincount(
            sampled_rows.nodes, sampled_rows.copies * sampled_rows.labels**power
        )
        assert sums[power, 2:] == pytest.approx(expected[2:], rel=1e-12)


def test_scoring_combines_multiple_arrow_batches(spark, configure, monkeypatch):
    def require_multiple_batches(split_masks, levels, count):
        if count <= 100:
            raise ValueError("A single batch.")
        return original_func(split_masks, levels, count)

    original_func = scoring.reached_nodes
    examples = make_synthetic_examples(spark, 1_150, 20).coalesce(1)
    fitted_model = forest.train_risk_model(examples, ForestSettings(trees=3))
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    monkeypatch.setattr(scoring, "reached_nodes", require_multiple_batches)
    expected = collect_predictions(
        fitted_model.transform(with_feature_vector(examples))
    )
    assert collect_predictions(forest.predict(fitted_model, examples)) == expected


def test_tree_groups_scale_with_cores_without_changing_trees(spark, monkeypatch):
    def train_and_serialize(num_groups: int) -> list[bytes]:
        examples = make_synthetic_examples(spark, 2_000, 50)
        trees = growing.grow_trees(
            examples, ZIP_RISK_TARGET, 2, 5, 2, 2, 42, tree_groups=num_groups
        )
        return [array.tobytes() for array in (*trees.levels, trees.leaf_sums)]

    assert [
        sizing.tree_group_count(16_000_000, 200, cores) for cores in (8, 12, 64)
    ] == [1, 3, 4]
    assert train_and_serialize(3) == train_and_serialize(1)
