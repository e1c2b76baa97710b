"""Queries that run each streaming job on a replay of the export until all input is processed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daytally.plans.daily_table import DAILY_TABLE
from daytally.plans.training import train_linear_models
from daytally.queries import TODAY
from daytally.queries.changes import MARK_COLUMNS, RECORD_COLUMNS
from daytally.sources.export import Export
from daytally.sources.scratch import new_scratch_path
from daytally.sources.store import Store
from daytally.streaming import commands, forecasts, totals, uploads
from daytally.streaming.replay import replay_tables, replay_uploads


def stream_habit_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all mark commands in arrival order and return the resulting habit records.

    Conflicts are resolved by event time (when the command was issued), so the result matches the
    batch job regardless of how late a command arrives.
    """
    export, inbox, store_path = _folders(spark, folder)
    stream = commands.habit_record_stream(inbox, export, store_path)
    replay_tables(stream, export, inbox, ["habit_commands"])
    return Store(spark, store_path)["habit_records"].select(*MARK_COLUMNS)


def stream_day_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all updates and deletes in arrival order and return the resulting daily records.

    A late-arriving command still updates the fields that no newer command has written.
    """
    export, inbox, store_path = _folders(spark, folder)
    stream = commands.daily_record_stream(inbox, export, store_path)
    replay_tables(stream, export, inbox, ["day_commands"])
    return Store(spark, store_path)["daily_records"].select(*RECORD_COLUMNS)


def stream_block_admission(spark: SparkSession, folder: str) -> DataFrame:
    """Stream block commands and return the admission decision made for each new block on arrival.

    A confirmed booking must not be revoked, so conflicts are resolved by arrival order rather than
    event time.
    """
    export, inbox, store_path = _folders(spark, folder)
    stream = commands.block_admission_stream(inbox, export, store_path)
    replay_tables(stream, export, inbox, ["block_commands"])
    return Store(spark, store_path)[commands.BLOCK_DECISIONS_TABLE].select(
        "command_id", "user_id", "outcome"
    )


def stream_block_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all blocks and return each user's daily block totals.

    Blocks are planned weeks ahead and backfilled months later, so daily totals are never finalised.
    """
    export, inbox, store_path = _folders(spark, folder)
    replay_tables(
        totals.block_total_stream(inbox, store_path), export, inbox, ["time_blocks"]
    )
    return Store(spark, store_path)[totals.BLOCK_TOTALS_TABLE]


def stream_habit_streaks(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Stream all habit records and return each habit's streaks.

    A backfilled record that fills the gap between two streaks merges them on arrival.
    """
    export, inbox, store_path = _folders(spark, folder)
    stream = totals.streak_stream(inbox, export["habits"], today, store_path)
    replay_tables(stream, export, inbox, ["habit_records"])
    return Store(spark, store_path)[totals.STREAKS_TABLE]


def stream_daily_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the three source tables and return the resulting daily table.

    A day's source rows may arrive in any order. The result matches the batch job.
    """
    export, inbox, store_path = _folders(spark, folder)
    stream = totals.daily_table_stream(inbox, export["habits"], store_path)
    replay_tables(stream, export, inbox, totals.LOGGED_TABLES)
    return Store(spark, store_path)[DAILY_TABLE]


def stream_dataset_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all uploads and report what was ingested or quarantined from each user's file.

    Each file is validated once, on arrival, and is either ingested or quarantined in full.
    """
    export, inbox, store_path = _folders(spark, folder)
    stream = uploads.upload_stream(spark, inbox.folder, store_path)
    replay_uploads(stream, export["daily_imports"], inbox.folder)
    return uploads.build_ingest_report(Store(spark, store_path))


def stream_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all prediction requests and return the linear models' predictions.

    The models are trained and saved before the stream starts. Redelivered requests are
    deduplicated.
    """
    export, inbox, store_path = _folders(spark, folder)
    model_folder = new_scratch_path(spark, "models")
    train_linear_models(spark, export, model_folder)
    stream = forecasts.forecast_stream(inbox, export, model_folder, store_path)
    replay_tables(stream, export, inbox, ["predict_requests"])
    return Store(spark, store_path)[forecasts.ANSWERS_TABLE].select(
        "request_id", "model_mode", "status", "raw_score", "predicted_score"
    )


def _folders(spark: SparkSession, folder: str) -> tuple[Export, Export, str]:
    """Return the source export, an empty inbox to replay it into, and the output store path."""
    workspace = new_scratch_path(spark, "stream")
    return (
        Export(spark, folder),
        Export(spark, f"{workspace}/inbox"),
        f"{workspace}/store",
    )
