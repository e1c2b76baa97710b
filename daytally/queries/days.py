"""Queries for daily records and the daily table."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from daytally.operators import journal, reports, scoring
from daytally.operators.daily import daily_table
from daytally.period import ALL_TIME, Period
from daytally.plans.daily_table import (
    refresh_daily_table,
    write_daily_table,
    write_daily_table_before,
)
from daytally.queries import TODAY, UP_TO_TODAY
from daytally.sources.export import open_tables
from daytally.sources.scratch import new_scratch_path

START_OF_LAST_7_DAYS = datetime.combine(TODAY - timedelta(days=6), time.min)


def daily_frame_extract(
    spark: SparkSession, folder: str, period: Period = ALL_TIME
) -> DataFrame:
    """Build the daily table, with one row per user and active day.

    A day is active if it has a daily record or a block. All reports and models derive from these 14
    measures. Hours are 0 on days without blocks; completed habits are null if none was recorded.
    """
    output_path = new_scratch_path(spark, "daily")
    return write_daily_table(spark, open_tables(spark, folder), output_path, period)


def daily_frame_refresh(
    spark: SparkSession, folder: str, cut_off: datetime = START_OF_LAST_7_DAYS
) -> DataFrame:
    """Incrementally refresh a daily table written at the cut-off and return the changed days.

    Late-arriving rows can affect any past day, and a new habit affects every day since its start
    date. Only days whose measures changed are upserted and returned, marked as inserted or updated.
    """
    tables = open_tables(spark, folder)
    output_path = new_scratch_path(spark, "daily")
    write_daily_table_before(spark, tables, output_path, cut_off)
    return refresh_daily_table(spark, tables, output_path)


def day_show(spark: SparkSession, folder: str, period: Period = ALL_TIME) -> DataFrame:
    """Return each day's record, journal entry, photos, block totals and habit totals.

    Unlike the daily table, this includes days that only have habit records.
    """
    return journal.build_day_views(open_tables(spark, folder), period)


def day_list(
    spark: SparkSession, folder: str, period: Period = UP_TO_TODAY
) -> DataFrame:
    """Return each user's daily records with a preview of the journal entry.

    Records are numbered per user in date order for pagination.
    """
    return journal.record_list(open_tables(spark, folder)["daily_records"], period)


def score_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each score with its trailing seven-day moving average.

    The window spans calendar days, so a logging gap leaves fewer rows in the window instead of
    pulling in older scores.
    """
    return reports.score_trend(open_tables(spark, folder)["daily_records"])


def formula_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score every active day with the fixed formula.

    The formula needs no training, so it serves as a benchmark for the models and for users' own
    ratings. The score is null if any self-reported input is null.
    """
    return scoring.formula_scores(daily_table(open_tables(spark, folder)))
