"""Tests for training, saving, evaluating and predicting with the three candidate models."""

from __future__ import annotations

import json
import shutil
from pathlib import Path

import pandas as pd
import pytest
from pytest import approx

from daytally import DataError
from daytally.measures import SCORE
from daytally.models import (
    BASELINE,
    CANDIDATES,
    LINEAR,
    PLANNING,
    features,
    registry,
    trees,
)
from daytally.models.training import LabelledDays, fit_each, fit_each_mode
from daytally.plans.preparing import prepare_training_set
from daytally.queries import models
from daytally.sources.export import Export
from tests.support.least_squares import (
    compute_metrics,
    fit,
    compute_fold_metrics,
    folds,
    predict,
    split,
    training_set,
)
from tests.support.rows import (
    assert_same_rows,
    run_reference_sql,
    days_ago,
    records,
    write_export,
)


def check_linear_and_baseline(comparison, training_pdf, mode):
    train, test = split(training_pdf)
    fold_metrics = compute_fold_metrics(train, mode)
    test_predictions = {
        LINEAR: predict(train, test, mode),
        BASELINE: train[SCORE].mean(),
    }
    for name, predicted in test_predictions.items():
        row = comparison[name]
        assert (row["n_train"], row["n_test"]) == (len(train), len(test))
        assert row["split_date"] == test.log_date.min()
        for metric in ("mae", "rmse", "r2"):
            assert row[f"test_{metric}"] == approx(
                compute_metrics(test, predicted)[metric]
            )
            expected_cv = fold_metrics[metric].mean() if name == LINEAR else None
            assert row[f"cv_{metric}"] == approx(expected_cv)
    assert comparison[LINEAR]["cv_rmse_std"] == approx(fold_metrics.rmse.std(ddof=0))


def test_combined_source_computes_lags_across_uploaded_and_logged_days(
    spark, small_sample
):
    result = records(models.train_combined_source(spark, small_sample))
    training_pdf = training_set(small_sample, "dataset_combine_sources")
    comparison = {row["model_name"]: row for row in result}

    check_linear_and_baseline(comparison, training_pdf, PLANNING)
    assert max(comparison, key=lambda name: comparison[name]["test_rmse"]) == BASELINE


@pytest.mark.parametrize(
    ("query", "share_of_baseline", "is_one_tree"),
    [
        (models.tree_test_predictions, 0.9, True),
        (models.forest_test_predictions, 0.85, False),
    ],
)
def test_tree_models_are_accurate_and_deterministic(
    spark, sample, query, share_of_baseline, is_one_tree
):
    [baseline] = run_reference_sql(sample, "baseline_metrics")
    result = records(query(spark, sample))
    predictions_pdf = pd.DataFrame(result)
    rmse = ((predictions_pdf.actual - predictions_pdf.predicted) ** 2).mean() ** 0.5

    assert len(predictions_pdf) == baseline["n_test"]
    assert rmse < share_of_baseline * baseline["rmse"]
    assert (predictions_pdf.predicted.nunique() <= 2**6) == is_one_tree
    assert_same_rows(query(spark, sample), result, tolerance=0)


def test_all_candidates_beat_the_baseline_on_changed_data(spark, sample, tmp_path):
    # The new days have no time blocks yet. With only ten users, they would dominate the retrospective tree's error.
    prepared = prepare_training_set(Export(spark, sample))
    data = LabelledDays.of(prepared.rows)
    for mode, fitted_models in fit_each_mode(data, CANDIDATES).items():
        registry.save_models(
            spark,
            str(tmp_path),
            mode,
            fitted_models,
            LINEAR,
            data.split,
            **prepared.notes,
        )

    metrics_pdf = pd.DataFrame(
        records(models.evaluate_saved_models(spark, sample, str(tmp_path)))
    )

    worst_by_mode = metrics_pdf.sort_values("rmse").groupby("model_mode").last()
    assert len(metrics_pdf) == 8 and list(worst_by_mode.model_name) == [BASELINE] * 2


def test_training_rejects_too_few_scored_days(spark, tmp_path):
    days = [{"log_date": days_ago(n), "productivity_score": 50.0} for n in range(59)]
    with pytest.raises(DataError, match="59 scored days"):
        models.train_planning_models(spark, write_export(tmp_path, daily_records=days))


@pytest.mark.parametrize("leak", [SCORE, "mood_score"])
def test_training_rejects_target_leakage_in_planning_features(
    spark, small_sample, monkeypatch, leak
):
    monkeypatch.setattr(features, "PLANNING_INPUTS", [*features.PLANNING_INPUTS, leak])
    with pytest.raises(DataError, match=leak):
        models.train_planning_models(spark, small_sample)


def test_feature_importance_ranks_energy_first_in_planning_mode(spark, sample):
    importance_pdf = pd.DataFrame(records(models.feature_importance(spark, sample)))

    assert len(importance_pdf) == 3 * (17 + 26)
    for (mode, name), ranked_pdf in importance_pdf.groupby(
        ["model_mode", "model_name"]
    ):
        ranked_pdf = ranked_pdf.sort_values("importance_rank")
        assert ranked_pdf.importance.is_monotonic_decreasing
        if name == LINEAR:
            coefficients, _ = fit(split(training_set(sample))[0], mode)
            actual = ranked_pdf.set_index("feature_name").importance[list(coefficients)]
            assert list(actual) == approx([abs(coef) for coef in coefficients.values()])
        else:
            assert ranked_pdf.importance.sum() == approx(1)
        assert mode != PLANNING or ranked_pdf.feature_name.iloc[0] == "energy_level"


def test_candidates_have_no_predictive_power_on_shuffled_target(spark, sample):
    rows = records(models.shuffled_target_check(spark, sample))

    assert sorted(row["model_name"] for row in rows) == sorted(CANDIDATES)
    assert all(row["test_r2"] < 0.02 for row in rows)
    assert rows[0]["score_sum"] == approx(training_set(sample)[SCORE].sum())
