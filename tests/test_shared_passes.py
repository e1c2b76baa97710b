"""Tests that fitting folds and modes in shared data passes matches fitting each separately."""

from __future__ import annotations

from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest

from daytally.measures import SCORE
from daytally.models import MODES, TREE, preprocessing, trees
from daytally.models.features import PLANNING_INPUTS
from daytally.models.linear import LinearModel
from daytally.models.training import fit_each, fit_each_mode, predict_with_models
from daytally.queries._shared import load_labelled_days
from tests.support.rows import days_ago, to_sorted_tuples, write_export


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    days = [
        {
            "log_date": days_ago(n),
            "energy_level": 1 + n % 9,
            "sleep_hours": 4 + n / 40 if n % 5 else None,
            "mood_score": 1 + n % 4 if n < 70 else None,
            "productivity_score": 8.0 * (n % 9) + 5 * (n % 4),
        }
        for n in range(120)
    ]
    return load_labelled_days(
        spark, write_export(tmp_path_factory.mktemp("days"), daily_records=days)
    )


def test_training_data_is_materialized_once_for_both_modes(data, monkeypatch):
    monkeypatch.setattr(
        trees, "materialize", materialize_spy := Mock(wraps=trees.materialize)
    )

    models_by_mode = fit_each_mode(data, [TREE])

    assert materialize_spy.call_count == 1
    for mode in MODES:
        [single_mode_models] = fit_each([data], mode, [TREE])
        expected = to_sorted_tuples(
            predict_with_models(data.held_out, single_mode_models)
        )
        assert (
            to_sorted_tuples(predict_with_models(data.held_out, models_by_mode[mode]))
            == expected
        )


def test_feature_value_counts_use_only_train_periods(data, monkeypatch):
    splits = [data, *data.folds()]
    feature_cols = ["sleep_hours", "mood_score", "interruptions"]
    monkeypatch.setattr(
        preprocessing,
        "materialize",
        materialize_spy := Mock(wraps=preprocessing.materialize),
    )

    preprocessing.compute_feature_statistics(
        data.rows, feature_cols, [fold.split.train for fold in splits]
    )

    fold_counters = [
        Counter(
            key
            for row in to_sorted_tuples(fold.train, *feature_cols)
            for key in zip(feature_cols, row)
        )
        for fold in splits
    ]
    actual = {
        (name, value): counts
        for name, value, counts in to_sorted_tuples(materialize_spy.call_args.args[0])
    }
    assert actual == {
        key: [counter[key] for counter in fold_counters] for key in fold_counters[0]
    }


def test_single_pass_fit_matches_least_squares_for_every_fold(data):
    splits = [data, *data.folds()]
    feature_cols = ["sleep_hours", "energy_level", "mood_score"]
    train_periods = [fold.split.train for fold in splits]
    preprocessors = preprocessing.fit_preprocessing(
        data.rows, feature_cols, train_periods
    )

    models = LinearModel.fit_each(
        data.rows.repartition(9, "log_date"), [*zip(train_periods, preprocessors)]
    )

    assert len({len(model.coefficients) for model in models}) == 2
    for fold, model in zip(splits, models, strict=True):
        scored_df = model.with_prediction(fold.train, "predicted")
        matrix = model.preprocessing.matrix(scored_df, scaled=False)
        *columns, actual, predicted = np.array(
            to_sorted_tuples(scored_df.select(*matrix, SCORE, "predicted"))
        ).T
        design = np.column_stack([np.ones(len(actual)), *columns])
        assert predicted == pytest.approx(
            design @ np.linalg.lstsq(design, actual)[0], abs=1e-8
        )
