"""Evaluate the random forest on unseen ZIPs using a holdout set and cross-validation."""

from __future__ import annotations

from statistics import fmean, pstdev

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantrylens.functions.accuracy import mean_absolute_error, r_squared
from pantrylens.functions.labels import RISK_BINS
from pantrylens.model.dataset import LABEL, ZIP_RISK_TARGET, Target, with_folds
from pantrylens.model.forest import (
    FOREST_SETTINGS,
    Forest,
    ForestSettings,
    get_feature_importances,
    predict,
    rounded_prediction,
    train_risk_model,
)
from pantrylens.model.sizing import (
    estimate_fit_budget,
    fits_at_once,
    should_use_block_training,
)
from pantrylens.runtime import checkpoint, map_concurrently, summary_frame

FOLDS = 5


def fit_without_holdout(
    split: DataFrame, settings: ForestSettings = FOREST_SETTINGS
) -> Forest:
    """Fit a forest on the training rows of a ``holdout_split`` result."""
    return train_risk_model(split.filter(~F.col("is_test")), settings)


def regression_metrics(predictions_df: DataFrame, label: str = LABEL) -> DataFrame:
    """Return one row with the MAE and R-squared of ``prediction`` against the label."""
    return predictions_df.agg(
        F.round(mean_absolute_error(label, "prediction"), 3).alias("test_mae"),
        F.round(r_squared(label, "prediction"), 4).alias("test_r2"),
        F.count("*").alias("test_samples"),
    )


def cross_validate(
    examples: DataFrame, settings: ForestSettings = FOREST_SETTINGS, folds: int = FOLDS
) -> DataFrame:
    """Run k-fold cross-validation and return one row per fold with its out-of-fold R-squared.

    Every row also includes the mean and population standard deviation of the scores. ``examples``
    is scanned several times, so it should be read from storage or checkpointed.
    """
    spark = examples.sparkSession
    folds_df = with_folds(examples, folds)
    fold_stats = folds_df.groupBy("fold").agg(F.count("*"), F.avg(LABEL)).collect()
    stats_by_fold = {
        fold: (row_count, mean_label) for fold, row_count, mean_label in fold_stats
    }
    total = sum(row_count for row_count, _ in stats_by_fold.values())

    def evaluate_fold(fold: int) -> tuple:
        test_count, mean_label = stats_by_fold.get(fold, (0, None))
        r2 = None
        if 0 < test_count < total:
            train_df = folds_df.filter(F.col("fold") != fold)
            forest = train_risk_model(
                train_df, settings, min_tasks=3, shares_cores=True
            )
            predictions_df = predict(forest, folds_df.filter(F.col("fold") == fold))
            r2 = predictions_df.agg(r_squared(LABEL, "prediction")).first()[0]
        return fold, test_count, total - test_count, mean_label, r2

    parallelism = fits_at_once(
        spark, total - total // folds, settings.trees, settings.max_depth
    )
    results = map_concurrently(spark, evaluate_fold, range(1, folds + 1), parallelism)
    scores = [r2 for *_, r2 in results if r2 is not None]
    cv_stats = (
        (round(fmean(scores), 4), round(pstdev(scores), 4)) if scores else (None, None)
    )
    return summary_frame(
        spark,
        [result + cv_stats for result in results],
        "fold bigint, test_rows bigint, train_rows bigint, mean_label double, r2 double, "
        "cv_r2_mean double, cv_r2_std double",
    )


def fit_and_evaluate(
    split: DataFrame, settings: ForestSettings = FOREST_SETTINGS
) -> tuple[Forest, DataFrame]:
    """Fit a forest on the training rows and return it with its ``metrics_record``."""
    spark, total = split.sparkSession, split.count()
    use_blocks = should_use_block_training(
        total * (FOLDS - 1) // FOLDS, settings.max_depth
    )
    run_parallel = (
        use_blocks
        or estimate_fit_budget(spark, total, settings.trees).fits_at_once > FOLDS
    )
    forest, cv_df = map_concurrently(
        spark,
        lambda step: step(split, settings),
        (fit_without_holdout, cross_validate),
        at_once=2 if run_parallel else 1,
    )
    return forest, metrics_record(forest, split, cv_df)


def metrics_record(forest: Forest, split: DataFrame, cv_df: DataFrame) -> DataFrame:
    """Return one row with holdout metrics, ``cross_validate`` scores and feature importances."""
    holdout = regression_metrics(predict(forest, split.filter("is_test"))).first()
    first_fold = cv_df.first()
    record = (
        "RandomForestRegressor",
        forest.getNumTrees,
        holdout.test_mae,
        holdout.test_r2,
        first_fold.cv_r2_mean,
        first_fold.cv_r2_std,
        get_feature_importances(forest),
        first_fold.test_rows + first_fold.train_rows - holdout.test_samples,
        holdout.test_samples,
    )
    return summary_frame(
        split.sparkSession,
        [record],
        "model string, n_estimators bigint, test_mae double, test_r2 double, cv_r2_mean double, "
        "cv_r2_std double, feature_importances map<string,double>, training_samples bigint, "
        "test_samples bigint",
    )


def compute_holdout_metrics(
    forest: Forest, split: DataFrame, target: Target = ZIP_RISK_TARGET
) -> DataFrame:
    """Return one row with the forest's holdout metrics and feature importances."""
    return _scores_and_importances(
        forest, predict(forest, split.filter("is_test"), target), target
    )


def model_error_by_county(forest: Forest, split: DataFrame) -> DataFrame:
    """Return the holdout MAE and bias per county, null for counties with no holdout ZIPs."""
    return _errors_by_county(_predict_holdout(forest, split), split)


def model_error_by_label(forest: Forest, split: DataFrame) -> DataFrame:
    """Return the holdout MAE and fraction of correctly labelled ZIPs per true ``risk_label``."""
    return _errors_by_label(_predict_holdout(forest, split), split)


def evaluate_holdout(
    forest: Forest, split: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Score the holdout set once and return its metrics, errors by county and errors by label."""
    predictions_df = checkpoint(_predict_holdout(forest, split))
    metrics_df = _scores_and_importances(forest, predictions_df, ZIP_RISK_TARGET)
    return (
        metrics_df,
        _errors_by_county(predictions_df, split),
        _errors_by_label(predictions_df, split),
    )


def _predict_holdout(forest: Forest, split: DataFrame) -> DataFrame:
    return predict(forest, split.filter("is_test")).drop(
        *ZIP_RISK_TARGET.key, *ZIP_RISK_TARGET.features
    )


def _scores_and_importances(
    forest: Forest, predictions_df: DataFrame, target: Target
) -> DataFrame:
    metrics_df = regression_metrics(predictions_df, target.label)
    importances = get_feature_importances(forest, target)
    importances_map = F.map_from_arrays(
        F.lit(list(importances)), F.lit(list(importances.values()))
    )
    return metrics_df.withColumn("feature_importances", importances_map)


def _errors_by_county(predictions_df: DataFrame, split: DataFrame) -> DataFrame:
    bias = F.avg(F.col("prediction") - F.col(LABEL))
    return _aggregate_errors(
        F.col("county"), bias.alias("test_bias"), predictions_df, split
    )


def _errors_by_label(predictions_df: DataFrame, split: DataFrame) -> DataFrame:
    def to_label(score_col: str) -> Column:
        return F.ifnull(RISK_BINS.label(score_col), F.lit("Unlabelled"))

    is_correct = F.when(
        F.col("is_test"), to_label("predicted_risk_score") == to_label(LABEL)
    )
    hit_rate = F.avg(is_correct.cast("double")).alias("hit_rate")
    return _aggregate_errors(
        to_label(LABEL).alias("risk_label"), hit_rate, predictions_df, split
    )


def _aggregate_errors(
    group: Column, metric: Column, predictions_df: DataFrame, split: DataFrame
) -> DataFrame:
    return (
        predictions_df.withColumn("predicted_risk_score", rounded_prediction())
        .unionByName(split.filter(~F.col("is_test")), allowMissingColumns=True)
        .groupBy(group)
        .agg(
            F.count("*").alias("zip_count"),
            F.avg(LABEL).alias("mean_label"),
            F.count_if("is_test").alias("test_rows"),
            mean_absolute_error(LABEL, "prediction").alias("test_mae"),
            metric,
        )
    )
