"""Tests for the risk model's train/test splits, holdout accuracy and save/load round trips."""

from __future__ import annotations

import csv
import json
import math
from collections import Counter

import numpy as np
import pytest

from pantrylens.model import dataset, evaluation, forest, insecurity
from pantrylens.model.dataset import FEATURES
from pantrylens.model.forest import ForestSettings
from pantrylens.model.saved import ModelMismatchWarning, ModelStore
from pantrylens.plans import model
from pantrylens.plans.catalog import Catalog
from pantrylens.sources.readers import MissingTableError
from pantrylens.sources.store import Store
from tests.comparison import assert_same_rows, collect_tuples
from tests.failures import inject_failure

SMALL_FOREST_SETTINGS = ForestSettings(trees=5)


def make_synthetic_examples(spark, count: int, label_expr: str = "id % 40"):
    return spark.range(count).selectExpr(
        "lpad(id, 9, '0') AS zip_code",
        "nullif(string(id % 4), '3') AS county",
        *(
            f"double(id % {40 + index}) AS {name}"
            for index, name in enumerate(FEATURES)
        ),
        f"double({label_expr}) AS risk_score",
    )


def r_squared(actual, predicted) -> float:
    return 1 - np.mean((actual - predicted) ** 2) / np.var(actual)


@pytest.mark.parametrize(
    ("count", "held_out"), [(0, 0), (1, 1), (15, 3), (40, 8), (42, 9)]
)
def test_holdout_has_exact_size(spark, count, held_out):
    split_df = dataset.holdout_split(make_synthetic_examples(spark, count))
    assert (split_df.count(), split_df.where("is_test").count()) == (count, held_out)


def test_holdout_is_deterministic_per_seed_and_unbiased(spark):
    def get_holdout_zips(df, seed=42) -> set[int]:
        split_df = dataset.holdout_split(df, seed=seed)
        return {
            int(code)
            for (code,) in collect_tuples(split_df.where("is_test"), "zip_code")
        }

    examples = make_synthetic_examples(spark, 20_000)
    holdout_zips = get_holdout_zips(examples)
    assert get_holdout_zips(examples.repartition(5, "total_pop")) == holdout_zips
    assert len(get_holdout_zips(examples, seed=7) & holdout_zips) < 0.3 * len(
        holdout_zips
    )
    by_county = Counter(code % 4 for code in holdout_zips)
    by_code_range = Counter(code // 5_000 for code in holdout_zips)
    assert all(
        900 < count < 1_100 for count in [*by_county.values(), *by_code_range.values()]
    )


@pytest.mark.parametrize(
    ("name", "tenths"), [("zip_code", 2), ("number", 7), ("county", 10)]
)
def test_holdout_selects_lowest_random_draws_without_checkpointing(spark, name, tenths):
    df = make_synthetic_examples(spark, 40_001).selectExpr(
        "*", "bigint(zip_code) AS number"
    )
    with inject_failure(type(df), "checkpoint"):
        split_df = dataset.with_test_flag(df, name, dataset.has_features(), tenths / 10)
    sorted_draws = sorted(
        collect_tuples(split_df.select(dataset.draw(name), "is_test"))
    )
    test_size = math.ceil(40_001 * tenths / 10)
    assert [is_test for _, is_test in sorted_draws] == [True] * test_size + [False] * (
        40_001 - test_size
    )


def test_split_query_preserves_all_training_set_rows(spark, awkward_dir):
    split_df = model.holdout_split(spark, awkward_dir)
    assert_same_rows(split_df.drop("is_test"), model.training_set(spark, awkward_dir))
    assert split_df.where("is_test").count() == math.ceil(split_df.count() / 5)


def test_training_ignores_holdout_labels_and_row_order(spark):
    split_df = dataset.holdout_split(make_synthetic_examples(spark, 9_000))
    corrupted_df = split_df.selectExpr(
        "* EXCEPT (risk_score)", "if(is_test, 1e6, risk_score) AS risk_score"
    )
    baseline_model, refitted_model = (
        evaluation.fit_without_holdout(df, SMALL_FOREST_SETTINGS)
        for df in (split_df, corrupted_df.repartition(5))
    )
    assert_same_rows(
        forest.predict(baseline_model, split_df),
        forest.predict(refitted_model, split_df),
    )


def test_default_forest_has_expected_size_and_accuracy(spark, sample_dir, tmp_path):
    tree_sizes = model.train_risk_model(spark, sample_dir, str(tmp_path)).toPandas()
    assert (len(tree_sizes), tree_sizes.depth.max()) == (200, 8)
    saved_model = ModelStore(spark, model.model_dir(str(tmp_path))).load()
    assert (
        saved_model.getMinInstancesPerNode(),
        saved_model.getFeatureSubsetStrategy(),
    ) == (2, "all")

    predictions = forest.predict(
        saved_model, model.holdout_split(spark, sample_dir).where("is_test")
    )
    metrics = evaluation.regression_metrics(predictions).first()
    assert metrics.test_r2 > 0.9 and metrics.test_mae < 1
    importances = dict(collect_tuples(forest.feature_importances(spark, saved_model)))
    assert sum(importances.values()) == pytest.approx(1, abs=0.001)
    assert sum(importances[name] for name in FEATURES[:4]) > 0.9


def test_cross_validation_matches_manual_fits_on_contiguous_folds(spark, frame):
    examples = make_synthetic_examples(spark, 42)
    sorted_rows = sorted(
        collect_tuples(examples), key=lambda row: (row[1] is not None, row[1], row[0])
    )
    expected = []
    for start, end in [(0, 9), (9, 18), (18, 26), (26, 34), (34, 42)]:
        fitted_model = forest.train_risk_model(
            frame(sorted_rows[:start] + sorted_rows[end:], examples.schema),
            SMALL_FOREST_SETTINGS,
        )
        fold = forest.predict(
            fitted_model, frame(sorted_rows[start:end], examples.schema)
        ).toPandas()
        score = r_squared(fold.risk_score, fold.prediction)
        expected.append((len(fold), 42 - len(fold), fold.risk_score.mean(), score))
    scores = [row[-1] for row in expected]
    assert collect_tuples(
        evaluation.cross_validate(examples, SMALL_FOREST_SETTINGS)
    ) == [
        pytest.approx(
            (fold_number, *row, round(np.mean(scores), 4), round(np.std(scores), 4))
        )
        for fold_number, row in enumerate(expected, start=1)
    ]


@pytest.mark.parametrize(("count", "label"), [(20, "0.1"), (3, "id"), (0, "id")])
def test_folds_with_constant_labels_have_null_r2(spark, count, label):
    folds = evaluation.cross_validate(
        make_synthetic_examples(spark, count, label), SMALL_FOREST_SETTINGS
    )
    assert (
        collect_tuples(folds, "r2", "cv_r2_mean", "cv_r2_std")
        == [(None, None, None)] * 5
    )


def test_model_job_scores_every_zip_and_writes_metrics(spark, awkward_dir, tmp_path):
    result = model.train_and_score_zips(
        spark, awkward_dir, str(tmp_path), SMALL_FOREST_SETTINGS
    )
    zips = Catalog(spark, awkward_dir).zips
    assert_same_rows(result.select(zips.columns), zips)
    scored_pdf = result.toPandas()
    has_features = scored_pdf[list(FEATURES)].notna().all(axis=1)
    assert (scored_pdf.predicted_risk_score.notna() == has_features).all()
    test_pdf = scored_pdf[scored_pdf.is_test]
    assert (
        len(test_pdf) == math.ceil(has_features.sum() / 5)
        and has_features[scored_pdf.is_test].all()
    )

    (metrics_file,) = (tmp_path / "model" / "metrics").glob("*.json")
    metrics = json.loads(metrics_file.read_text())
    actual = test_pdf.raw_risk_score
    predicted = test_pdf.predicted_risk_score
    cv_metrics = model.cross_validate(spark, awkward_dir, SMALL_FOREST_SETTINGS).first()
    assert metrics == {
        "model": "RandomForestRegressor",
        "n_estimators": SMALL_FOREST_SETTINGS.trees,
        "test_mae": pytest.approx((actual - predicted).abs().mean(), abs=0.006),
        "test_r2": pytest.approx(r_squared(actual, predicted), abs=0.001),
        "cv_r2_mean": cv_metrics.cv_r2_mean,
        "cv_r2_std": cv_metrics.cv_r2_std,
        "feature_importances": dict(
            collect_tuples(
                model.feature_importances(spark, awkward_dir, SMALL_FOREST_SETTINGS)
            )
        ),
        "training_samples": has_features.sum() - len(test_pdf),
        "test_samples": len(test_pdf),
    }
    report = model.metrics_report(
        spark, awkward_dir, str(tmp_path), SMALL_FOREST_SETTINGS
    ).first()
    assert report.asDict() == metrics
    holdout_metrics = model.regression_metrics(
        spark, awkward_dir, SMALL_FOREST_SETTINGS
    ).first()
    assert holdout_metrics.asDict().items() < metrics.items()

    exported_pdf = model.export_predictions(
        spark, awkward_dir, str(tmp_path), SMALL_FOREST_SETTINGS
    ).toPandas()
    assert exported_pdf.predicted_risk_score.sum() == pytest.approx(
        scored_pdf.predicted_risk_score.sum()
    )
    for folder in ("model", "extracts"):
        zip_codes = []
        for part_path in (tmp_path / folder / "zip_predictions").glob("*.csv"):
            with part_path.open(newline="", encoding="utf-8") as csv_file:
                zip_codes += [record["zip_code"] for record in csv.DictReader(csv_file)]
        assert sorted(zip_codes) == sorted(scored_pdf.zip_code)


def test_errors_by_county_match_direct_computation(spark, awkward_dir):
    rows = forest.predict(
        *model.fit_forest(spark, awkward_dir, SMALL_FOREST_SETTINGS)
    ).collect()
    expected = {}
    for county in {row.county for row in rows}:
        county_rows = [row for row in rows if row.county == county]
        errors = np.array(
            [row.prediction - row.risk_score for row in county_rows if row.is_test]
        )
        holdout_metrics = (
            (np.abs(errors).mean(), errors.mean()) if len(errors) else (None, None)
        )
        mean_label = np.mean([row.risk_score for row in county_rows])
        expected[county] = pytest.approx(
            [len(county_rows), mean_label, len(errors), *holdout_metrics]
        )
    actual = collect_tuples(
        model.model_error_by_county(spark, awkward_dir, SMALL_FOREST_SETTINGS)
    )
    assert {county: metrics for county, *metrics in actual} == expected


def test_saved_forest_overwrites_previous_model_and_preserves_predictions(
    spark, awkward_dir, tmp_path
):
    model_store = ModelStore(spark, model.model_dir(str(tmp_path)))
    assert model_store.load() is None
    model.train_risk_model(spark, awkward_dir, str(tmp_path), ForestSettings(trees=2))
    scored_pdf = model.score_with_saved_model(
        spark, awkward_dir, str(tmp_path), SMALL_FOREST_SETTINGS
    ).toPandas()
    assert model_store.load().getNumTrees == SMALL_FOREST_SETTINGS.trees
    assert scored_pdf.score_before_saving.equals(scored_pdf.predicted_risk_score)
    labels = scored_pdf.raw_risk_score
    assert (
        scored_pdf.predicted_risk_score.dropna()
        .between(labels.min(), labels.max())
        .all()
    )


@pytest.fixture(scope="module")
def trained(spark, awkward_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("trained"))
    model.train_risk_model(spark, awkward_dir, output_dir, SMALL_FOREST_SETTINGS)
    return output_dir


@pytest.mark.filterwarnings("error::pantrylens.model.saved.ModelMismatchWarning")
@pytest.mark.parametrize(
    "query",
    [model.regression_metrics, model.feature_importances, model.model_error_by_county],
)
def test_saved_forest_is_evaluated_without_retraining(
    spark, awkward_dir, trained, query
):
    with inject_failure(evaluation, "train_risk_model"):
        result = query(spark, awkward_dir, SMALL_FOREST_SETTINGS, trained)
    assert_same_rows(result, query(spark, awkward_dir, SMALL_FOREST_SETTINGS))


def test_warns_on_mismatched_settings_or_zip_data(
    spark, awkward_dir, sample_dir, trained
):
    with pytest.warns(ModelMismatchWarning, match="trees=5.*not.*trees=7"):
        model.score_zips(spark, awkward_dir, trained, ForestSettings(trees=7))
    with pytest.warns(ModelMismatchWarning, match="these ZIP figures"):
        model.audit_saved_model(spark, sample_dir, trained, SMALL_FOREST_SETTINGS)
    assert (
        len(spark.read.json(f"{trained}/model/audit/metrics").first().mismatches) == 1
    )


def test_audit_matches_direct_computation(spark, awkward_dir, trained):
    saved_model = ModelStore(spark, model.model_dir(trained)).load()
    scored_pdf = forest.predict(
        saved_model, model.holdout_split(spark, awkward_dir)
    ).toPandas()
    risk_labels = np.array(
        ["Unlabelled", "Low", "Moderate", "High", "Critical", "Unlabelled"]
    )
    actual, predicted = (
        risk_labels[np.searchsorted([0, 30, 50, 70, 100], scores)]
        for scores in (scored_pdf.risk_score, scored_pdf.prediction.round(2))
    )
    audit = collect_tuples(
        model.audit_saved_model(spark, awkward_dir, trained, SMALL_FOREST_SETTINGS)
    )
    assert {label for label, *_ in audit} == set(actual)
    for label, *metrics in audit:
        label_pdf = scored_pdf[actual == label]
        test_mask = scored_pdf.is_test & (actual == label)
        mae = (scored_pdf.prediction - scored_pdf.risk_score)[test_mask].abs().mean()
        holdout_metrics = (
            [mae, (predicted[test_mask] == label).mean()]
            if test_mask.any()
            else [None, None]
        )
        assert metrics == pytest.approx(
            [
                len(label_pdf),
                label_pdf.risk_score.mean(),
                test_mask.sum(),
                *holdout_metrics,
            ]
        )


def test_weighted_mean_of_zip_estimates_matches_county_rate(
    spark, awkward_dir, tmp_path
):
    catalog = Catalog(spark, awkward_dir)
    split_df = insecurity.build_county_examples(
        catalog.census, catalog.food_access, catalog.insecurity
    )
    county_assignments = set(collect_tuples(split_df, "county_name", "is_test"))
    assert len(county_assignments) == len(dict(county_assignments))
    assert sum(dict(county_assignments).values()) == math.ceil(
        len(county_assignments) / 5
    )

    estimates = model.estimate_zip_insecurity(
        spark, awkward_dir, str(tmp_path), SMALL_FOREST_SETTINGS
    )
    joined_pdf = estimates.join(catalog.zips.drop("county"), "zip_code").toPandas()
    assert len(joined_pdf) == catalog.zips.count()
    assert (
        joined_pdf.model_rate.notna()
        == joined_pdf[list(FEATURES[:5])].notna().all(axis=1)
    ).all()
    valid_pdf = joined_pdf[
        (joined_pdf.total_pop > 0) & joined_pdf.estimated_rate.notna()
    ]
    assert valid_pdf.county.nunique() > 10
    for _, county_pdf in valid_pdf.groupby("county"):
        weighted_mean = np.average(
            county_pdf.estimated_rate, weights=county_pdf.total_pop
        )
        assert weighted_mean == pytest.approx(county_pdf.county_rate.iloc[0])
    metrics = spark.read.json(f"{tmp_path}/model/insecurity_metrics").first()
    assert metrics.test_r2 == pytest.approx(joined_pdf.test_r2[0], abs=1e-4)
    assert not ModelStore(spark, model.model_dir(str(tmp_path))).has_model()


def test_model_job_raises_on_missing_table_or_empty_training_set(
    spark, empty_dir, tmp_path
):
    with pytest.raises(MissingTableError, match="no table zip_areas"):
        model.train_and_score_zips(
            spark, Catalog(spark, store=Store(spark, str(tmp_path)))
        )
    with pytest.raises(ValueError, match="no ZIP with all six features"):
        model.train_and_score_zips(spark, empty_dir)
