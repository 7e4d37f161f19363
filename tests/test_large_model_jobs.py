"""Tests that model jobs fit and score large tables in blocks rather than row by row."""

from __future__ import annotations

from unittest.mock import patch

import pytest
from pyspark.ml.regression import RandomForestRegressor

from pantrylens.model import evaluation, forest, scoring, sizing
from pantrylens.model.forest import Forest, ForestSettings
from pantrylens.plans import model, streams
from pantrylens.plans.registry import all_queries
from pantrylens.sources import readers
from tests.comparison import assert_same_rows
from tests.failures import Stopped, inject_failure

PREDICTION_CHECK = "count(predicted_risk_score) > 0 AND corr(predicted_risk_score, raw_risk_score) > 0.5"
JOB_CHECKS = {
    "cross_validate": "count(r2) = 5",
    "full_refresh": "count_if(row_count > 0) = 6",
    "metrics_report": "every(n_estimators = 2) AND count(test_r2 + cv_r2_mean) = 1",
    "train_and_score_zips": PREDICTION_CHECK,
    "regression_metrics": "count(test_mae + test_r2) = 1",
    "train_risk_model": "count_if(depth = 2) = 2",
    "audit_saved_model": "sum(test_rows) = ceil(sum(zip_count) / 5) AND max(hit_rate) > 0",
    "model_error_by_county": "every(isnull(test_mae) = (test_rows = 0))",
    "score_with_saved_model": f"{PREDICTION_CHECK} AND every(score_before_saving <=> predicted_risk_score)",
    "stream_zip_predictions": f"{PREDICTION_CHECK} AND count(DISTINCT zip_code) = count(*)",
    "feature_importances": "count(*) = 6 AND abs(sum(importance) - 1) < 0.001",
}


@pytest.fixture
def in_blocks(monkeypatch) -> ForestSettings:
    """Force block-based training on small tables and return settings for a tiny forest."""
    monkeypatch.setattr(sizing, "_MIN_ROWS_PER_BLOCK_TASK", 10)
    monkeypatch.setattr(sizing, "_MIN_BLOCK_TASKS", 2)
    return ForestSettings(2, max_depth=2)


@pytest.mark.parametrize("name", JOB_CHECKS)
def test_job_uses_block_based_training_and_scoring(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(sizing, "_MIN_ROWS_PER_BLOCK_TASK", 10)
    monkeypatch.setattr(sizing, "_MIN_BLOCK_TASKS", 2)
    with (
        patch.object(RandomForestRegressor, "fit", side_effect=Stopped),
        patch.object(Forest, "transform", side_effect=Stopped),
    ):
        result = all_queries()[name](
            spark, awkward_dir, settings=ForestSettings(2, max_depth=2)
        )
    assert result.selectExpr(JOB_CHECKS[name]).first()[0]


def test_holdout_and_fold_fits_do_not_cache_stored_zips(spark, awkward_dir, in_blocks):
    with inject_failure(forest, "cached"):
        result = model.train_and_score_zips(spark, awkward_dir, settings=in_blocks)
    assert result.selectExpr(PREDICTION_CHECK).first()[0]


def spy_on(target: object, name: str):
    return patch.object(target, name, wraps=getattr(target, name))


def test_audit_reads_and_scores_zips_once(spark, awkward_dir, in_blocks):
    with spy_on(readers, "load_table") as load_spy, spy_on(
        evaluation, "predict"
    ) as predict_spy:
        result = model.audit_saved_model(spark, awkward_dir, settings=in_blocks)
    assert (load_spy.call_count, predict_spy.call_count) == (1, 1)
    assert result.selectExpr(JOB_CHECKS["audit_saved_model"]).first()[0]


def test_stream_scoring_combines_arrow_batches(
    spark, awkward_dir, tmp_path, configure, in_blocks
):
    def require_all_zips(split_masks, levels, count):
        if count != zip_count:
            raise ValueError("Only a part of the ZIPs.")
        return original_func(split_masks, levels, count)

    expected = model.score_zips(spark, awkward_dir, str(tmp_path), in_blocks)
    original_func = scoring.reached_nodes
    zip_count = expected.count()
    configure({"spark.sql.shuffle.partitions": 1})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": zip_count // 3 + 1})
    with patch.object(scoring, "reached_nodes", require_all_zips):
        result = streams.stream_zip_predictions(
            spark, awkward_dir, str(tmp_path), settings=in_blocks
        )
    assert_same_rows(result, expected.select(result.columns))


def test_training_and_scoring_share_one_zip_table_read(spark, awkward_dir, in_blocks):
    with spy_on(readers, "load_table") as load_spy:
        result = model.score_with_saved_model(spark, awkward_dir, settings=in_blocks)
    assert load_spy.call_count == 1
    assert result.selectExpr(JOB_CHECKS["score_with_saved_model"]).first()[0]
