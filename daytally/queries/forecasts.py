"""Prediction request and forecast queries. Models are trained first if no model folder is given."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daytally.commands.checks import deduplicate_feed
from daytally.models import MODES, PLANNING, requests
from daytally.models.features import ALL_FEATURES
from daytally.plans import forecasting, training
from daytally.queries import TODAY
from daytally.queries._shared import train_scratch_models
from daytally.sources.export import open_tables
from daytally.sources.scratch import new_scratch_path, write_scratch_table


def prediction_request_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation status and missing inputs of each prediction request.

    A request is rejected if it has an invalid date or override, asks for a retrospective prediction
    of a future day, or needs an input that is neither stored nor overridden.
    """
    return _assemble_requests(spark, folder).select(
        "request_id", "user_id", "model_mode", "log_date", "status", "missing_inputs"
    )


def prediction_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the model features of each valid request.

    Overrides replace stored values, and lag features come from the preceding week. Planning
    requests never use same-day outcomes.
    """
    valid_requests = _assemble_requests(spark, folder).filter(
        col("status") == requests.OK
    )
    return valid_requests.select(
        "request_id", "model_mode", *ALL_FEATURES, "imputed_lags"
    )


def predict_requests_batch(
    spark: SparkSession, folder: str, model_folder: str | None = None
) -> DataFrame:
    """Run batch inference on all requests, using the selected model for each mode.

    Each prediction includes the model's typical error and the lag features that were imputed.
    Rejected requests have only a status.
    """
    tables = open_tables(spark, folder)
    output_path = new_scratch_path(spark, "answers")
    model_folder = model_folder or train_scratch_models(spark, folder, *MODES)
    predictions = forecasting.answer_requests(
        tables, tables["predict_requests"], model_folder, output_path
    )
    return predictions.select(
        "request_id",
        "model_mode",
        "status",
        "predicted_score",
        "model_name",
        "typical_error",
        "imputed_lags",
    )


def cold_start_serving(spark: SparkSession, folder: str) -> DataFrame:
    """Serve all requests using planning models trained only on uploads.

    This lets a new deployment forecast before it has logged days to train on. Retrospective
    requests are rejected because no model exists for that mode.
    """
    tables = open_tables(spark, folder)
    model_folder = new_scratch_path(spark, "models")
    predictions = forecasting.start_serving(
        tables,
        tables["predict_requests"],
        model_folder,
        new_scratch_path(spark, "answers"),
    )
    return predictions.select(
        *("request_id", "user_id", "model_mode", "status", "imputed_lags"),
        *("predicted_score", "model_name", "typical_error"),
    )


def morning_forecast(
    spark: SparkSession, folder: str, day: date = TODAY, model_folder: str | None = None
) -> DataFrame:
    """Forecast each user's score for a day from the data available that morning.

    Missing required inputs are listed per user, so that users can be reminded to log them.
    """
    tables = open_tables(spark, folder)
    output_path = new_scratch_path(spark, "forecasts")
    model_folder = model_folder or train_scratch_models(spark, folder, PLANNING)
    return forecasting.write_morning_forecast(
        spark, tables, day, model_folder, output_path
    ).select(
        "user_id",
        "status",
        "missing_inputs",
        "imputed_lags",
        "predicted_score",
        "model_name",
    )


def personal_forecast(
    spark: SparkSession, folder: str, day: date = TODAY, model_folder: str | None = None
) -> DataFrame:
    """Forecast each user's score for a day with their personal model.

    The status identifies users who have no personal model or are missing a required input.
    """
    tables = open_tables(spark, folder)
    output_path = new_scratch_path(spark, "forecasts")
    if not model_folder:
        model_folder = new_scratch_path(spark, "models")
        training.train_personal_models(spark, tables, model_folder)
    return forecasting.write_personal_forecast(
        spark, tables, day, model_folder, output_path
    )


def _assemble_requests(spark: SparkSession, folder: str) -> DataFrame:
    tables = open_tables(spark, folder)
    validated_df = write_scratch_table(
        requests.check_requests(deduplicate_feed(tables["predict_requests"]))
    )
    return requests.with_model_inputs(
        validated_df, forecasting.requested_parts(tables, validated_df)
    )
