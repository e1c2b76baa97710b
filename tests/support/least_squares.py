"""Single-machine, in-memory reference implementation of the linear model and its metrics."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import cache

import numpy as np
import pandas as pd

from daytally.measures import SCORE
from daytally.models.features import get_numeric_features
from tests.support.rows import run_reference_sql


@cache
def training_set(folder: str, source: str = "daily_frame_extract") -> pd.DataFrame:
    """Return the labelled feature rows that the reference SQL derives from the source query."""
    statement = f"""
        WITH raw_days AS (SELECT COLUMNS(lambda name: name <> 'origin') FROM @{source})
        SELECT * FROM @_inputs_of_raw_days WHERE productivity_score IS NOT NULL
    """
    return pd.DataFrame(run_reference_sql(folder, statement))


def split(
    df: pd.DataFrame, split_date: date | None = None
) -> tuple[pd.DataFrame, pd.DataFrame]:
    dates = sorted(set(df.log_date))
    split_date = split_date or dates[-max(1, round(len(dates) * 0.2))]
    return df[df.log_date < split_date], df[df.log_date >= split_date]


def folds(train: pd.DataFrame) -> list[tuple[pd.DataFrame, pd.DataFrame]]:
    dates = sorted(set(train.log_date))
    date_blocks = np.array(dates[-5 * (len(dates) // 6) :]).reshape(5, -1)
    return [
        (train[train.log_date < b[0]], train[train.log_date.isin(b)])
        for b in date_blocks
    ]


def fit(train: pd.DataFrame, mode: str) -> tuple[dict[str, float], Callable]:
    """Return the coefficients of the standardised numeric features and a prediction function."""
    features = train[get_numeric_features(mode)].astype(float).dropna(axis=1, how="all")
    imputed = features.fillna(features.median())
    scale = imputed.std(ddof=0).where(imputed.nunique() > 1, 1.0)

    def build_design_matrix(df: pd.DataFrame) -> np.ndarray:
        values = df[features.columns].astype(float).fillna(features.median())
        return np.hstack([(values - imputed.mean()) / scale, np.eye(7)[df.day_of_week]])

    x_mean = build_design_matrix(train).mean(axis=0)
    y_mean = train[SCORE].mean()
    coefs = np.linalg.pinv(build_design_matrix(train) - x_mean, 1e-10) @ (
        train[SCORE] - y_mean
    )
    return (
        dict(zip(features.columns, coefs)),
        lambda df: (build_design_matrix(df) - x_mean) @ coefs + y_mean,
    )


def predict(
    train: pd.DataFrame, df: pd.DataFrame, mode: str, clip: bool = True
) -> np.ndarray:
    predicted = fit(train, mode)[1](df)
    return predicted.clip(0, 100) if clip else predicted


def compute_metrics(
    df: pd.DataFrame, predicted: np.ndarray | float
) -> dict[str, float]:
    residual = df[SCORE] - predicted
    return {
        "mae": residual.abs().mean(),
        "rmse": (residual**2).mean() ** 0.5,
        "r2": 1 - (residual**2).mean() / df[SCORE].var(ddof=0) if len(df) > 1 else None,
        "residual_mean": residual.mean(),
        "residual_std": residual.std(ddof=0),
        "within_5_points": (residual.abs() <= 5).mean(),
        "within_10_points": (residual.abs() <= 10).mean(),
    }


def compute_fold_metrics(train: pd.DataFrame, mode: str) -> pd.DataFrame:
    return pd.DataFrame(
        compute_metrics(validation, predict(fold_train, validation, mode, clip=False))
        for fold_train, validation in folds(train)
    )
