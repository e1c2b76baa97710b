"""Check the distributed linear model against a local least-squares fit on the full matrix."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from daytally.measures import SCORE
from daytally.models import MODES, PLANNING
from daytally.models.features import WEEKDAY_ONE_HOT_COLUMNS, get_numeric_features
from daytally.queries import features, models, streams
from tests.support.least_squares import compute_metrics, predict, split, training_set
from tests.support.rows import assert_same_rows, run_reference_sql


def expected_predictions(folder: str) -> pd.DataFrame:
    train, test = split(training_set(folder))
    actuals = test[["user_id", "log_date"]].assign(actual=test[SCORE])
    return pd.concat(
        actuals.assign(model_mode=m, predicted=predict(train, test, m)) for m in MODES
    )


def test_holdout_predictions(spark, export):
    expected = expected_predictions(export).to_dict("records")
    assert_same_rows(models.linear_test_predictions(spark, export), expected)


def test_error_summary(spark, sample):
    train, test = split(training_set(sample))
    expected = [
        {"model_mode": mode, "n_test": len(test)}
        | compute_metrics(test, predict(train, test, mode))
        for mode in MODES
    ]
    assert_same_rows(models.error_summary(spark, sample), expected)


def test_largest_errors(spark, sample):
    errors = expected_predictions(sample).eval("miss = -abs(actual - predicted)")
    top_errors = (
        errors.sort_values(["miss", "log_date"])
        .groupby(["model_mode", "user_id"])
        .head(5)
    )
    top_errors = top_errors.assign(
        error_rank=top_errors.groupby(["model_mode", "user_id"]).cumcount() + 1
    )
    expected = top_errors.drop(columns="miss").to_dict("records")
    assert_same_rows(models.largest_errors(spark, sample), expected)


def test_residual_histogram(spark, sample):
    expected = []
    for mode, predictions in expected_predictions(sample).groupby("model_mode"):
        counts, edges = np.histogram(
            predictions.actual - predictions.predicted, bins=25
        )
        bins = {"lower_edge": edges[:-1], "upper_edge": edges[1:], "day_count": counts}
        histogram = pd.DataFrame(bins).assign(model_mode=mode, bin_number=range(1, 26))
        expected += histogram.to_dict("records")
    assert_same_rows(models.residual_histogram(spark, sample), expected)


def test_model_matrix_uses_train_statistics_for_both_splits(spark, export):
    pdf = training_set(export)
    train_stats = pd.DataFrame(
        run_reference_sql(export, "preprocessing_statistics")
    ).set_index("feature_name")
    train_stats = train_stats.loc[get_numeric_features(PLANNING)].astype(float)
    imputed = pdf[train_stats.index].astype(float).fillna(train_stats.median_value)
    expected = pdf[["user_id", "log_date", SCORE]].assign(
        split_name=np.where(pdf.index.isin(split(pdf)[0].index), "train", "test"),
        **((imputed - train_stats.mean_value) / train_stats.scale_value),
        **dict(zip(WEEKDAY_ONE_HOT_COLUMNS, np.eye(7, dtype=int)[pdf.day_of_week].T)),
    )
    expected = expected.replace({np.nan: None}).to_dict("records")
    assert_same_rows(features.model_matrix(spark, export), expected)


def test_cold_start_model_is_fitted_on_imported_data_only(spark, export):
    imported_train, _ = split(training_set(export, "dataset_import_clean"))
    expected = []
    for user, user_days in training_set(export).groupby("user_id"):
        metrics = compute_metrics(
            user_days, predict(imported_train, user_days, PLANNING)
        )
        expected.append(
            {
                "user_id": user,
                "scored_days": len(user_days),
                "mae": metrics["mae"],
                "rmse": metrics["rmse"],
                "baseline_mae": compute_metrics(
                    user_days, imported_train[SCORE].mean()
                )["mae"],
            }
        )
    assert_same_rows(models.cold_start_transfer(spark, export), expected)


def test_personal_versus_pooled(spark, export):
    train, test = split(training_set(export))
    expected = [
        {
            "user_id": user,
            "n_train": len(user_train),
            "n_test": len(user_test),
            "personal_rmse": compute_metrics(
                user_test, predict(user_train, user_test, PLANNING)
            )["rmse"],
            "pooled_rmse": compute_metrics(
                user_test, predict(train, user_test, PLANNING)
            )["rmse"],
            "baseline_rmse": compute_metrics(user_test, user_train[SCORE].mean())[
                "rmse"
            ],
        }
        for user, user_test in test.groupby("user_id")
        if len(user_train := train[train.user_id == user]) >= 60
    ]
    assert expected
    assert_same_rows(models.personal_versus_pooled(spark, export), expected, 1e-7)


def test_streaming_forecasts(spark, export):
    train, _ = split(training_set(export))
    inputs = pd.DataFrame(run_reference_sql(export, "prediction_inputs"))
    scores = {}
    for mode, requests in inputs.groupby("model_mode"):
        scores |= dict(zip(requests.request_id, predict(train, requests, mode)))
    expected = [
        {name: request[name] for name in ("request_id", "model_mode", "status")}
        | {"raw_score": scores.get(request["request_id"])}
        for request in run_reference_sql(export, "prediction_request_check")
    ]

    forecasts_df = streams.stream_forecasts(spark, export)

    assert_same_rows(forecasts_df.drop("predicted_score"), expected)
    for raw, rounded in forecasts_df.select("raw_score", "predicted_score").collect():
        assert rounded == (None if raw is None else pytest.approx(round(raw, 1)))
