"""Train the random forest regressor and generate predictions."""

from __future__ import annotations

from contextlib import nullcontext
from dataclasses import asdict, dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.functions.exact import round_exact
from pantrylens.model.dataset import SEED, ZIP_RISK_TARGET, Target, has_features
from pantrylens.model.growing import grow_trees
from pantrylens.model.ml_format import as_ml_model
from pantrylens.model.scoring import batch_prediction
from pantrylens.model.sizing import (
    MAX_DEPTH_IN_BLOCKS,
    block_task_count,
    estimate_fit_budget,
    should_use_block_training,
    task_count,
    tree_group_count,
)
from pantrylens.operators.measures import predicted_risk_label
from pantrylens.runtime import cached, requires_shuffle, summary_frame

Forest = RandomForestRegressionModel


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. All features are considered at every split."""

    trees: int = 200
    max_depth: int = 8
    min_leaf_rows: int = 2
    seed: int = SEED


FOREST_SETTINGS = ForestSettings()


def train_risk_model(
    examples: DataFrame,
    settings: ForestSettings = FOREST_SETTINGS,
    min_tasks: int = 8,
    target: Target = ZIP_RISK_TARGET,
    shares_cores: bool = False,
) -> Forest:
    """Fit a forest on all rows of ``examples``, a training set or a subset of one.

    Spark samples each tree's rows per partition. Rows are therefore partitioned by key, with the
    partition count derived from the row count, so the same data yields the same forest on any
    cluster. ``min_tasks`` sets the parallelism for moderately sized training sets. Large ones use
    ``grow_trees``, which runs the same algorithm with far less time and memory per row.

    Input that requires no shuffle is scanned up to three times, which is faster than caching it.
    Set ``shares_cores`` for concurrent fits to avoid launching extra tasks just to use every core.
    """
    train_df = examples.select(*target.key, *target.features, target.label)
    with (
        cached(train_df) if requires_shuffle(examples) else nullcontext(train_df)
    ) as df:
        count = df.count()
        if count == 0:
            raise ValueError(f"There is no {target.example} to train on.")
        budget = estimate_fit_budget(df.sparkSession, count, settings.trees)
        regressor = RandomForestRegressor(
            labelCol=target.label,
            numTrees=settings.trees,
            maxDepth=settings.max_depth,
            minInstancesPerNode=settings.min_leaf_rows,
            featureSubsetStrategy="all",
            seed=settings.seed,
            cacheNodeIds=budget.cache_node_ids,
            maxMemoryInMB=budget.histogram_mb,
        )
        if should_use_block_training(count, settings.max_depth):
            cores = (
                1 if shares_cores else df.sparkSession.sparkContext.defaultParallelism
            )
            tasks = block_task_count(count)
            groups = tree_group_count(count, settings.trees, cores)
            grown_trees = grow_trees(
                df, target, tasks, **asdict(settings), tree_groups=groups
            )
            return as_ml_model(df.sparkSession, grown_trees, regressor)
        partitioned_df = df.repartition(task_count(count, min_tasks), *target.key)
        # Rows with similar labels follow similar tree paths, so sorting improves CPU cache locality.
        sorted_df = partitioned_df.sortWithinPartitions(target.label, *target.key)
        return regressor.fit(_with_feature_vector(sorted_df, target))


def predict(
    forest: Forest, rows: DataFrame, target: Target = ZIP_RISK_TARGET
) -> DataFrame:
    """Add the unrounded ``prediction``, null if any feature is null. Supports streaming input."""
    if forest.getMaxDepth() <= MAX_DEPTH_IN_BLOCKS:
        predictions_df = rows.withColumn(
            "prediction", batch_prediction(forest, target.features)
        )
    else:
        predictions_df = forest.transform(_with_feature_vector(rows, target)).drop(
            "features"
        )
    return predictions_df.withColumn(
        "prediction", F.when(has_features(target), F.col("prediction"))
    )


def rounded_prediction() -> Column:
    """Round ``prediction`` to 2 decimals, the precision used for publishing and labelling."""
    return round_exact(lambda n: n.real("prediction"), 2)


def with_predicted_score(
    forest: Forest, zips: DataFrame, name: str = "predicted_risk_score"
) -> DataFrame:
    """Add the prediction, rounded to 2 decimals, as column ``name``."""
    return (
        predict(forest, zips).withColumn(name, rounded_prediction()).drop("prediction")
    )


def score_zips(forest: Forest, zips: DataFrame) -> DataFrame:
    """Add ``predicted_risk_score`` and its ``risk_label`` to every ZIP."""
    return predicted_risk_label(with_predicted_score(forest, zips))


def get_feature_importances(
    forest: Forest, target: Target = ZIP_RISK_TARGET
) -> dict[str, float]:
    """Return each feature's share of the forest's variance reduction, rounded to 4 decimals."""
    importances = zip(target.features, forest.featureImportances.toArray(), strict=True)
    return {name: round(float(importance), 4) for name, importance in importances}


def feature_importances(spark: SparkSession, forest: Forest) -> DataFrame:
    """Return ``get_feature_importances`` as a DataFrame, sorted by descending importance."""
    importances = sorted(
        get_feature_importances(forest).items(), key=lambda item: -item[1]
    )
    return summary_frame(spark, importances, "feature string, importance double")


def tree_sizes(spark: SparkSession, forest: Forest) -> DataFrame:
    """Return the depth and node count of each tree."""
    sizes = [
        (tree_id, tree.depth, tree.numNodes)
        for tree_id, tree in enumerate(forest.trees, 1)
    ]
    return summary_frame(spark, sizes, "tree bigint, depth bigint, nodes bigint")


def _with_feature_vector(rows: DataFrame, target: Target) -> DataFrame:
    assembler = VectorAssembler(
        inputCols=list(target.features), outputCol="features", handleInvalid="keep"
    )
    return assembler.transform(rows)
