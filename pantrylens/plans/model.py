"""Training, evaluation and scoring jobs for the ZIP risk random forest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.model import dataset, evaluation, forest, insecurity
from pantrylens.model.forest import FOREST_SETTINGS, Forest, ForestSettings
from pantrylens.model.saved import ModelStore, SavedForest
from pantrylens.operators.selection import REPORT_YEAR, filter_by_year
from pantrylens.plans.build import extracts_dir, ensure_stored_catalog
from pantrylens.plans.catalog import Catalog, Source
from pantrylens.runtime import checkpoint, map_concurrently, resolve_output_folder
from pantrylens.sources.exports import export_csv, export_json, export_parquet
from pantrylens.sources.schemas import ZIPS


def model_dir(output_dir: str) -> str:
    """Return the directory for the saved model, its metrics and its predictions."""
    return f"{output_dir}/model"


def training_set(spark: SparkSession, source: Source) -> DataFrame:
    """Return the features and label of each ZIP eligible for training."""
    return dataset.build_training_set(Catalog.of(spark, source).zips)


def holdout_split(
    spark: SparkSession,
    source: Source,
    test_share: float = dataset.TEST_SHARE,
    seed: int = dataset.SEED,
) -> DataFrame:
    """Return the training set with a seeded holdout (20% by default) flagged for testing."""
    return dataset.holdout_split(training_set(spark, source), test_share, seed)


def fit_forest(
    spark: SparkSession,
    source: Source,
    settings: ForestSettings = FOREST_SETTINGS,
    examples: DataFrame | None = None,
) -> tuple[Forest, DataFrame]:
    """Fit a random forest, excluding the holdout, and return it with the train/test split.

    Pass ``examples`` to reuse an already materialized training set for ``source``.
    """
    split_df = (
        _materialize_split(spark, source)
        if examples is None
        else dataset.holdout_split(examples)
    )
    return evaluation.fit_without_holdout(split_df, settings), split_df


def load_or_fit_forest(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    settings: ForestSettings = FOREST_SETTINGS,
    examples: DataFrame | None = None,
) -> SavedForest:
    """Load the model from ``output_dir``, first fitting and saving one if none exists."""
    model_store = ModelStore(spark, model_dir(output_dir))
    if not model_store.has_model():
        model_store.save(*fit_forest(spark, source, settings, examples))
    return SavedForest(model_store.load(), model_store.training_input())


def train_risk_model(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: ForestSettings = FOREST_SETTINGS,
) -> DataFrame:
    """Fit and save the model without evaluating it, and return the size of each tree."""
    model, split_df = fit_forest(spark, source, settings)
    ModelStore(spark, model_dir(resolve_output_folder(spark, output_dir))).save(
        model, split_df
    )
    return forest.tree_sizes(spark, model)


def score_zips(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: ForestSettings = FOREST_SETTINGS,
) -> DataFrame:
    """Score and label every ZIP with the saved model, fitting one only if none exists."""
    saved_model = load_or_fit_forest(
        spark, source, resolve_output_folder(spark, output_dir), settings
    )
    saved_model.check(settings, training_set(spark, source))
    return forest.score_zips(saved_model.forest, Catalog.of(spark, source).zips)


def export_predictions(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: ForestSettings = FOREST_SETTINGS,
) -> DataFrame:
    """Export the scored ZIPs as CSV to both the model and extracts directories."""
    output_dir = resolve_output_folder(spark, output_dir)
    return _publish_predictions(
        score_zips(spark, source, output_dir, settings), output_dir
    )


def regression_metrics(
    spark: SparkSession,
    source: Source,
    settings: ForestSettings = FOREST_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute the model's mean absolute error and R-squared on the holdout set."""
    model, split_df = _forest_to_evaluate(spark, source, settings, output_dir)
    return evaluation.regression_metrics(
        forest.predict(model, split_df.filter("is_test"))
    )


def feature_importances(
    spark: SparkSession,
    source: Source,
    settings: ForestSettings = FOREST_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the model's feature importances."""
    model, _ = _forest_to_evaluate(spark, source, settings, output_dir)
    return forest.feature_importances(spark, model)


def model_error_by_county(
    spark: SparkSession,
    source: Source,
    settings: ForestSettings = FOREST_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute prediction error by county on the holdout set."""
    model, split_df = _forest_to_evaluate(spark, source, settings, output_dir)
    return evaluation.model_error_by_county(model, split_df)


def audit_saved_model(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: ForestSettings = FOREST_SETTINGS,
) -> DataFrame:
    """Evaluate the saved model's risk label accuracy on the holdout set without refitting it.

    Writes metrics, feature importances, any mismatches with the current settings and training
    data, and per-county errors to ``model/audit``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    examples = checkpoint(training_set(spark, source))
    saved_model = load_or_fit_forest(spark, source, output_dir, settings, examples)
    mismatches = F.lit(saved_model.check(settings, examples)).cast("array<string>")
    split_df = saved_model.split(examples)
    audit_dir = f"{model_dir(output_dir)}/audit"
    metrics_df, county_errors_df, label_accuracy_df = evaluation.evaluate_holdout(
        saved_model.forest, split_df
    )
    export_json(metrics_df.withColumn("mismatches", mismatches), audit_dir, "metrics")
    export_parquet(county_errors_df, audit_dir, "by_county")
    return label_accuracy_df


def estimate_zip_insecurity(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: ForestSettings = FOREST_SETTINGS,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Estimate each ZIP's food insecurity rate with a model trained on observed county rates.

    This separate random forest and its holdout metrics are saved alongside the risk model. The
    estimates are exported as CSV.
    """
    catalog = Catalog.of(spark, source)
    output_dir = resolve_output_folder(spark, output_dir)
    target = insecurity.COUNTY_INSECURITY_TARGET
    folder = model_dir(output_dir)
    split_df = insecurity.build_county_examples(
        catalog.census, catalog.food_access, catalog.insecurity
    )
    model = forest.train_risk_model(
        split_df.filter(~F.col("is_test")), settings, target=target
    )
    ModelStore(spark, folder, "insecurity_forest").save(model)
    export_json(
        evaluation.compute_holdout_metrics(model, split_df, target),
        folder,
        "insecurity_metrics",
    )
    estimates_df = insecurity.estimate_zip_rates(
        model, catalog.zips, filter_by_year(catalog.insecurity, year)
    )
    scored_df = estimates_df.withColumn(
        "test_r2", insecurity.holdout_r2(model, split_df)
    )
    exported_df = export_parquet(scored_df, folder, "zip_insecurity")
    export_csv(exported_df, extracts_dir(output_dir), "zip_insecurity")
    return exported_df


def cross_validate(
    spark: SparkSession,
    source: Source,
    settings: ForestSettings = FOREST_SETTINGS,
    folds: int = evaluation.FOLDS,
) -> DataFrame:
    """Cross-validate the model to measure how well it generalizes to unseen counties."""
    return evaluation.cross_validate(
        checkpoint(training_set(spark, source)), settings, folds
    )


def metrics_report(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: ForestSettings = FOREST_SETTINGS,
) -> DataFrame:
    """Export holdout and cross-validation metrics and feature importances as one JSON record."""
    _, metrics_df = evaluation.fit_and_evaluate(
        _materialize_split(spark, source), settings
    )
    return export_json(
        metrics_df, model_dir(resolve_output_folder(spark, output_dir)), "metrics"
    )


def score_with_saved_model(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: ForestSettings = FOREST_SETTINGS,
) -> DataFrame:
    """Fit a model and score every ZIP before and after a save/load round trip for comparison."""
    model_store = ModelStore(spark, model_dir(resolve_output_folder(spark, output_dir)))
    zips_df = checkpoint(Catalog.of(spark, source).zips.drop("latitude", "longitude"))
    model, split_df = fit_forest(
        spark, source, settings, dataset.build_training_set(zips_df)
    )
    model_store.save(model, split_df)
    pre_save_scores_df = forest.with_predicted_score(
        model, zips_df, "score_before_saving"
    )
    return forest.score_zips(model_store.load(), pre_save_scores_df).select(
        "zip_code",
        "raw_risk_score",
        "score_before_saving",
        "predicted_risk_score",
        "risk_label",
    )


def train_and_score_zips(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: ForestSettings = FOREST_SETTINGS,
) -> DataFrame:
    """Fit and evaluate the model, score every ZIP, and save the model, metrics and predictions.

    Reads the stored ZIP table and fails if it is missing from the store of ``source``. Predictions
    are written as Parquet, with CSV copies in both the model and extracts directories.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    zips_df = dataset.holdout_split(
        ensure_stored_catalog(spark, source, output_dir, [ZIPS]).zips
    )
    split_df = dataset.build_training_set(zips_df, keep=["is_test"])
    model, metrics_df = evaluation.fit_and_evaluate(split_df, settings)
    ModelStore(spark, model_dir(output_dir)).save(model, split_df)
    export_json(metrics_df, model_dir(output_dir), "metrics")
    return _publish_predictions(forest.score_zips(model, zips_df), output_dir)


def _forest_to_evaluate(
    spark: SparkSession,
    source: Source,
    settings: ForestSettings,
    output_dir: str | None,
) -> tuple[Forest, DataFrame]:
    """Return the saved model, or a new one if ``output_dir`` is None, and its train/test split."""
    if output_dir is None:
        return fit_forest(spark, source, settings)
    saved_model = load_or_fit_forest(spark, source, output_dir, settings)
    examples = training_set(spark, source)
    saved_model.check(settings, examples)
    return saved_model.forest, saved_model.split(examples)


def _publish_predictions(scored_df: DataFrame, output_dir: str) -> DataFrame:
    """Write predictions to Parquet, then export both CSV copies from it to avoid rescoring."""
    exported_df = export_parquet(scored_df, model_dir(output_dir), "scored_zips")
    folders = (model_dir(output_dir), extracts_dir(output_dir))
    map_concurrently(
        scored_df.sparkSession,
        lambda folder: export_csv(exported_df, folder, "zip_predictions"),
        folders,
    )
    return exported_df


def _materialize_split(spark: SparkSession, source: Source) -> DataFrame:
    """Split the training set, checkpointing it first because fitting reads it many times."""
    return dataset.holdout_split(checkpoint(training_set(spark, source)))
