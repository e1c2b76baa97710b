"""Training, cross-validation and selection of candidate models on all users' daily data."""

from __future__ import annotations

import statistics
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, lit

from daytally.functions.numeric import clip_score
from daytally.measures import DAY_KEY, SCORE
from daytally.models import BASELINE, CANDIDATES, LINEAR, MODES, metrics
from daytally.models.features import build_labelled_rows, get_numeric_features
from daytally.models.linear import LinearModel
from daytally.models.preprocessing import Preprocessing, fit_preprocessing
from daytally.models.splits import TEST_FRACTION, Split, Timeline
from daytally.models.trees import (
    TREE_SETTINGS,
    ForestModel,
    TreeModel,
    TreeSettingsByModel,
    partition_training_rows,
)
from daytally.operators.ordering import union_all
from daytally.session import collect_all, run_jobs_concurrently
from daytally.sources.scratch import write_scratch_table

Metrics = dict[str, float | None]


@dataclass(frozen=True)
class MeanBaselineModel:
    """The baseline that every model should beat. It always predicts the mean training score."""

    mean: float

    @classmethod
    def fit(cls, train_df: DataFrame) -> MeanBaselineModel:
        return cls(train_df.agg(avg(SCORE)).first()[0])

    def with_prediction(self, df: DataFrame, column: str) -> DataFrame:
        return df.withColumn(column, lit(self.mean))


Model = LinearModel | TreeModel | ForestModel | MeanBaselineModel


@dataclass(frozen=True)
class LabelledDays:
    """Labelled rows with a time-based split. The rows are read many times, so keep them materialised."""

    rows: DataFrame
    split: Split

    @classmethod
    def of(
        cls,
        df: DataFrame,
        test_fraction: float = TEST_FRACTION,
        split_date: date | None = None,
    ) -> LabelledDays:
        return cls(df, Timeline.of(df).split(test_fraction, split_date))

    @classmethod
    def from_daily_table(cls, daily_df: DataFrame) -> LabelledDays:
        return cls.of(write_scratch_table(build_labelled_rows(daily_df)))

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(self.split.train.covers())

    @property
    def held_out(self) -> DataFrame:
        return self.rows.filter(self.split.held_out.covers())

    def folds(self) -> list[LabelledDays]:
        return [LabelledDays(self.rows, fold) for fold in self.split.folds()]


@dataclass(frozen=True)
class TrainingResult:
    """One mode's candidates fitted on the full training set, with their CV and test metrics."""

    mode: str
    split: Split
    models: dict[str, Model]
    cv: dict[str, Metrics]
    test: dict[str, Metrics]

    @property
    def selected(self) -> str:
        """The candidate with the lowest cross-validated RMSE. The test set does not affect selection."""
        return min(CANDIDATES, key=lambda name: self.cv[name]["rmse_mean"])


def train(
    data: LabelledDays, mode: str, tree_settings: TreeSettingsByModel = TREE_SETTINGS
) -> TrainingResult:
    """Cross-validate each candidate, fit it on the full training set and evaluate it on the test set."""
    return train_modes(data, [mode], tree_settings)[0]


def train_modes(
    data: LabelledDays,
    modes: Sequence[str],
    tree_settings: TreeSettingsByModel = TREE_SETTINGS,
) -> list[TrainingResult]:
    """Train several modes as in :func:`train`, sharing passes over the training data."""
    folds = data.folds()
    models_by_split = _fit_candidates([data, *folds], modes, CANDIDATES, tree_settings)
    baseline = MeanBaselineModel.fit(data.train)

    def evaluate_mode(mode: str) -> TrainingResult:
        final_models, *fold_models = (
            models_by_mode[mode] for models_by_mode in models_by_split
        )
        all_models = {**final_models, BASELINE: baseline}
        test_metrics_df = metrics.error_summary(
            predict_with_models(data.held_out, all_models), ["model_name"]
        )
        fold_rows, test_rows = collect_all(
            [_evaluate_folds(folds, fold_models), test_metrics_df]
        )
        cv = {
            name: _aggregate_fold_metrics(
                [r for r in fold_rows if r.model_name == name]
            )
            for name in final_models
        }
        test = {
            r.model_name: {name: r[name] for name in metrics.FIT_METRICS}
            for r in test_rows
        }
        return TrainingResult(mode, data.split, final_models, cv, test)

    return run_jobs_concurrently(data.rows.sparkSession, evaluate_mode, modes)


def cross_validate(data: LabelledDays, mode: str) -> DataFrame:
    """Return validation metrics for each candidate and fold."""
    folds = data.folds()
    return _evaluate_folds(folds, fit_each(folds, mode))


def fit_each(
    splits: Sequence[LabelledDays],
    mode: str,
    model_names: Sequence[str] = CANDIDATES,
    tree_settings: TreeSettingsByModel = TREE_SETTINGS,
) -> list[dict[str, Model]]:
    """Fit candidates concurrently on the training sets of several splits of the same DataFrame."""
    return [
        by_mode[mode]
        for by_mode in _fit_candidates(splits, [mode], model_names, tree_settings)
    ]


def fit_each_mode(
    data: LabelledDays, model_names: Sequence[str]
) -> dict[str, dict[str, Model]]:
    """Fit candidates on the training set for both modes."""
    return _fit_candidates([data], MODES, model_names, TREE_SETTINGS)[0]


def predict_with_models(
    df: DataFrame, models: Mapping[str, Model], clipped: bool = True
) -> DataFrame:
    """Return one row per labelled row and model, with ``model_name``, ``actual`` and ``predicted``."""
    for name, model in models.items():
        df = model.with_prediction(df, name)
    long_df = df.withColumnRenamed(SCORE, "actual").unpivot(
        [*DAY_KEY, "actual"], list(models), "model_name", "predicted"
    )
    return (
        long_df.withColumn("predicted", clip_score("predicted")) if clipped else long_df
    )


def _fit_candidates(
    splits: Sequence[LabelledDays],
    modes: Sequence[str],
    model_names: Sequence[str],
    tree_settings: TreeSettingsByModel,
) -> list[dict[str, dict[str, Model]]]:
    """Fit the candidates and return them indexed by split, mode and name.

    One pass computes the feature statistics for all models, and another computes the moments for all
    linear models. The tree models of a split share one repartitioned copy of its rows.
    """
    df = splits[0].rows
    periods = [data.split.train for data in splits]
    features = list(
        dict.fromkeys(name for mode in modes for name in get_numeric_features(mode))
    )
    preprocessings = [
        {
            mode: preprocessing.restricted_to(get_numeric_features(mode))
            for mode in modes
        }
        for preprocessing in fit_preprocessing(df, features, periods)
    ]

    def fit_split_trees(i: int) -> dict[tuple[str, str], Model]:
        return _fit_trees(splits[i], preprocessings[i], model_names, tree_settings)

    fitted = run_jobs_concurrently(df.sparkSession, fit_split_trees, range(len(splits)))
    if LINEAR in model_names:
        split_modes = [(i, mode) for i in range(len(splits)) for mode in modes]
        fit_specs = [(periods[i], preprocessings[i][mode]) for i, mode in split_modes]
        for (i, mode), model in zip(split_modes, LinearModel.fit_each(df, fit_specs)):
            fitted[i][mode, LINEAR] = model
    return [
        {mode: {name: models[mode, name] for name in model_names} for mode in modes}
        for models in fitted
    ]


def _fit_trees(
    data: LabelledDays,
    preprocessings: Mapping[str, Preprocessing],
    model_names: Sequence[str],
    tree_settings: TreeSettingsByModel,
) -> dict[tuple[str, str], Model]:
    """Fit the tree-based candidates in ``model_names`` and return them keyed by (mode, name)."""
    jobs = [
        (mode, name)
        for mode in preprocessings
        for name in model_names
        if name != LINEAR
    ]
    if not jobs:
        return {}
    train_dfs = dict(
        zip(
            preprocessings,
            partition_training_rows(
                data.train, data.split.train.rows, [*preprocessings.values()]
            ),
        )
    )

    def fit_model(job: tuple[str, str]) -> Model:
        mode, name = job
        return TreeModel.fit(train_dfs[mode], tree_settings[name], preprocessings[mode])

    return dict(
        zip(jobs, run_jobs_concurrently(data.rows.sparkSession, fit_model, jobs))
    )


def _evaluate_folds(
    folds: Sequence[LabelledDays], models: Sequence[Mapping[str, Model]]
) -> DataFrame:
    """Compute validation metrics on unclipped predictions, so out-of-range ones are fully penalised."""
    predictions_df = union_all(
        predict_with_models(fold.held_out, fold_models, clipped=False).withColumns(
            {
                "fold_number": lit(fold_number),
                "train_rows": lit(fold.split.train.rows).cast("bigint"),
            }
        )
        for fold_number, (fold, fold_models) in enumerate(zip(folds, models), start=1)
    )
    return predictions_df.groupBy("model_name", "fold_number", "train_rows").agg(
        count("*").alias("validation_rows"), *metrics.fit_metric_aggregates()
    )


def _aggregate_fold_metrics(folds: Sequence[Mapping[str, float | None]]) -> Metrics:
    def mean(metric: str) -> float | None:
        values = [fold[metric] for fold in folds]
        return None if None in values else statistics.fmean(values)

    return {
        **{f"{metric}_mean": mean(metric) for metric in metrics.FIT_METRICS},
        "rmse_std": statistics.pstdev(fold["rmse"] for fold in folds),
        "folds": len(folds),
    }
