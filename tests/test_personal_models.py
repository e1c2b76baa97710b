"""Tests for per-user models."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from pytest import approx
from daytally.models import LINEAR
from daytally.operators.daily import SOURCE_TABLES
from daytally.queries import TODAY, forecasts
from tests.support.least_squares import predict, split
from tests.support.rows import days_ago, to_sorted_tuples, write_export


def test_forecast_uses_saved_model_for_each_user(spark, tmp_path):
    def make_daily_record(user, age, slope):
        energy = 1 + age * 7 % 10
        score = 50.0 + slope * (energy - 5) if age else None
        measures = {
            "sleep_hours": 7.0,
            "energy_level": energy,
            "productivity_score": score,
        }
        return {"user_id": user, "log_date": days_ago(age), **measures}

    slopes = {1: 4, 2: -3, 3: 1}
    folder = write_export(
        tmp_path,
        app_users=[{}, {}, {}, {}],
        habits=[{"user_id": user} for user in slopes],
        time_blocks=[
            {"user_id": u, "start_time": "09:00", "end_time": "10:00"} for u in (1, 2)
        ],
        daily_records=[
            make_daily_record(u, age, slope)
            for u, slope in slopes.items()
            for age in range(150)
        ],
    )
    forecast_df = forecasts.personal_forecast(spark, folder)
    assert to_sorted_tuples(
        forecast_df, "user_id", "log_date", "status", "model_name", "predicted_score"
    ) == [
        (1, TODAY, "ok", LINEAR, 34.0),
        (2, TODAY, "ok", LINEAR, 62.0),
        (3, TODAY, "missing_input", None, None),
        (4, TODAY, "no_model", None, None),
    ]
    assert dict(to_sorted_tuples(forecast_df, "user_id", "missing_inputs"))[3] == [
        "planned_task_hours"
    ]


def greedy_tree_predictions(matrix, scores, depth):
    """Return in-sample predictions from a tree fitted by exhaustive split search."""
    left_masks = [
        column <= threshold for column in matrix.T for threshold in np.unique(column)
    ]
    left_masks = [
        left for left in left_masks if depth and min(left.sum(), (~left).sum()) >= 10
    ]
    predictions = np.full(len(scores), scores.mean())
    if left_masks:
        best_mask = min(
            left_masks,
            key=lambda left: sum(scores[m].var() * m.sum() for m in (left, ~left)),
        )
        for mask in (best_mask, ~best_mask):
            predictions[mask] = greedy_tree_predictions(
                matrix[mask], scores[mask], depth - 1
            )
    return predictions
