"""Queries for model training, evaluation and diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from daytally.measures import DAY_KEY
from daytally.models import (
    BASELINE,
    FOREST,
    LINEAR,
    MODES,
    PLANNING,
    RETROSPECTIVE,
    TREE,
    diagnostics,
    metrics,
    personal,
)
from daytally.models.training import (
    MeanBaselineModel,
    cross_validate,
    fit_each,
    fit_each_mode,
    predict_with_models,
)
from daytally.operators.ordering import union_all
from daytally.period import date_literal
from daytally.plans import evaluating, training
from daytally.plans.preparing import COMBINED, LOGGED
from daytally.queries._shared import (
    train_scratch_models,
    load_labelled_days,
    load_scored_records,
    merge_day_commands,
)
from daytally.sources.export import open_tables
from daytally.sources.scratch import new_scratch_path


def train_planning_models(spark: SparkSession, folder: str) -> DataFrame:
    """Train and compare the planning (start-of-day) models on all logged days.

    Returns one row per candidate and one for the baseline. The candidate with the lowest
    cross-validation error is selected; test metrics are only reported.
    """
    return _train(spark, folder, PLANNING, LOGGED)


def train_retrospective_models(spark: SparkSession, folder: str) -> DataFrame:
    """Train and compare the retrospective models, which explain a completed day's score.

    Their features include same-day outcomes, so they fit better but must never be used to forecast.
    """
    return _train(spark, folder, RETROSPECTIVE, LOGGED)


def train_combined_source(spark: SparkSession, folder: str) -> DataFrame:
    """Train and compare the planning models on uploaded and logged days combined.

    Each user's lag features are computed across both sources.
    """
    return _train(spark, folder, PLANNING, COMBINED)


def train_personal_models(spark: SparkSession, folder: str) -> DataFrame:
    """Train and select a planning model for each user with enough history.

    Users rate their days differently, which a per-user model can capture. The split, folds and
    imputation medians are computed from that user's data only.
    """
    model_folder = new_scratch_path(spark, "models")
    return training.train_personal_models(
        spark, open_tables(spark, folder), model_folder
    )


def retrain_stale_models(
    spark: SparkSession, folder: str, model_folder: str | None = None
) -> DataFrame:
    """Apply the pending day commands and report the retraining outcome of each personal model.

    Only models whose user's data changed are retrained. The old and new models' errors on the
    current data are both reported. Models are trained first if no model folder is given.
    """
    tables = open_tables(spark, folder)
    if not model_folder:
        model_folder = new_scratch_path(spark, "models")
        training.train_personal_models(spark, tables, model_folder)
    return training.retrain_stale_models(
        spark, merge_day_commands(tables), model_folder
    )


def cold_start_transfer(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate a model trained only on uploads against each user's logged days.

    Estimates the accuracy to expect before anything is logged, compared with the mean baseline.
    """
    model_folder = new_scratch_path(spark, "models")
    return training.train_cold_start(spark, open_tables(spark, folder), model_folder)


def evaluate_saved_models(
    spark: SparkSession, folder: str, model_folder: str | None = None
) -> DataFrame:
    """Evaluate saved models on the data after applying the pending day commands.

    Reuses the saved split date and reports whether the data has changed since training. Models are
    trained first if no model folder is given.
    """
    model_folder = model_folder or train_scratch_models(spark, folder, *MODES)
    updated_tables = merge_day_commands(open_tables(spark, folder))
    report_folder = new_scratch_path(spark, "evaluation")
    return evaluating.evaluate_models(
        spark, updated_tables, model_folder, report_folder
    )


def baseline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the test metrics of a baseline that always predicts the mean training score.

    A model must beat this baseline to be useful.
    """
    data = load_scored_records(spark, folder)
    baseline = MeanBaselineModel.fit(data.train)
    return predict_with_models(data.held_out, {BASELINE: baseline}).agg(
        date_literal(data.split.held_out.first).alias("split_date"),
        lit(data.split.train.rows).cast("bigint").alias("n_train"),
        count("*").alias("n_test"),
        lit(baseline.mean).alias("train_mean"),
        *metrics.fit_metric_aggregates(),
    )


def linear_test_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the linear model's test set predictions in both modes.

    The model is a least-squares fit on standardised features, pooled across all users. Predictions
    are clipped to [0, 100].
    """
    data = load_labelled_days(spark, folder)
    return union_all(
        predict_with_models(data.held_out, models).select(
            lit(mode).alias("model_mode"), *DAY_KEY, "actual", "predicted"
        )
        for mode, models in fit_each_mode(data, [LINEAR]).items()
    )


def tree_test_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the planning decision tree's test set predictions.

    The tree has a maximum depth of six and at least ten rows per leaf, to keep it interpretable.
    """
    return _planning_predictions(spark, folder, TREE)


def forest_test_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the planning random forest's test set predictions.

    The forest averages 300 trees, each fitted on a bootstrap sample of the full training set.
    """
    return _planning_predictions(spark, folder, FOREST)


def cross_validation_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cross-validation errors of each planning candidate per fold.

    The spread across folds shows whether a difference between candidates is more than noise.
    Predictions are not clipped here.
    """
    return cross_validate(load_labelled_days(spark, folder), PLANNING)


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank features by importance for each candidate in both modes.

    Importance is the absolute standardised coefficient for the linear model, and the share of the
    total error reduction for the tree-based models.
    """
    output_path = new_scratch_path(spark, "importances")
    return training.write_importances(spark, open_tables(spark, folder), output_path)


def error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the magnitude, bias and spread of the linear model's test errors.

    Returns one row per mode, with the fractions of days predicted within 5 and within 10 points.
    """
    return metrics.error_summary(linear_test_predictions(spark, folder), ["model_mode"])


def largest_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the linear model's five largest test errors for each user.

    These days can point to missing features. Errors are ranked per mode and user.
    """
    return metrics.largest_errors(
        linear_test_predictions(spark, folder), ["model_mode", "user_id"]
    )


def residual_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return a histogram of the linear model's test residuals.

    Uses 25 equal-width bins per mode, ready for plotting to check for skew or long tails.
    """
    return metrics.residual_histogram(
        linear_test_predictions(spark, folder), "model_mode"
    )


def shuffled_target_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the planning candidates' errors with the target randomly permuted.

    A permuted target cannot be predicted, so any remaining accuracy indicates data leakage.
    """
    return diagnostics.shuffled_target_check(load_labelled_days(spark, folder))


def personal_versus_pooled(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the errors of the personal and pooled linear models for each user.

    Shows which users benefit from a personal model. Both are evaluated on the same test days.
    """
    data = load_labelled_days(spark, folder)
    [pooled_models] = fit_each([data], PLANNING, [LINEAR])
    return personal.versus_pooled(data, pooled_models[LINEAR])


def _train(spark: SparkSession, folder: str, mode: str, source: str) -> DataFrame:
    tables = open_tables(spark, folder)
    model_folder = new_scratch_path(spark, "models")
    return training.train_models(spark, tables, model_folder, [mode], source).drop(
        "model_mode"
    )


def _planning_predictions(
    spark: SparkSession, folder: str, model_name: str
) -> DataFrame:
    data = load_labelled_days(spark, folder)
    [models] = fit_each([data], PLANNING, [model_name])
    return predict_with_models(data.held_out, models).drop("model_name")
