"""Analytics reports and approximate aggregates across all users."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daytally.operators import sketches
from daytally.period import Period
from daytally.plans import reporting
from daytally.queries import LAST_30_DAYS, TODAY, UP_TO_TODAY
from daytally.sources.export import TableSource, open_tables
from daytally.sources.scratch import new_scratch_path


def analytics_summary(
    spark: SparkSession, folder: str, period: Period = LAST_30_DAYS
) -> DataFrame:
    """Return summary metrics for each user.

    Includes means, totals, completion ratios and the best day of the period. Users who logged
    nothing still have a row.
    """
    return reporting.write_summary_report(
        *_open_tables_and_output_folder(spark, folder), period
    )


def analytics_daily(
    spark: SparkSession, folder: str, period: Period = LAST_30_DAYS
) -> DataFrame:
    """Return task and habit completion for each logged day.

    A ratio is null if nothing was planned. The habit rate is also null if no habit was recorded.
    """
    return reporting.write_daily_report(
        *_open_tables_and_output_folder(spark, folder), period
    )


def analytics_weekly(
    spark: SparkSession, folder: str, period: Period = UP_TO_TODAY
) -> DataFrame:
    """Return plan completion per user and week.

    Weeks start on Monday. Ratios are computed from weekly sums, so busy days carry more weight.
    """
    return reporting.write_weekly_report(
        *_open_tables_and_output_folder(spark, folder), period
    )


def analytics_habits(
    spark: SparkSession, folder: str, period: Period = LAST_30_DAYS
) -> DataFrame:
    """Return each active habit's completion rate, streaks and rank.

    The rate covers the period, while streaks cover all history up to the end of the period. Rank 1
    is the user's weakest habit, which needs the most attention.
    """
    return reporting.write_habit_report(
        *_open_tables_and_output_folder(spark, folder), period
    )


def analytics_tasks(
    spark: SparkSession, folder: str, period: Period = LAST_30_DAYS
) -> DataFrame:
    """Return planned and completed hours per user and category.

    Study and deep work are always included, so that a lack of hours in either is visible.
    """
    return reporting.write_task_report(
        *_open_tables_and_output_folder(spark, folder), period
    )


def analytics_focus(
    spark: SparkSession, folder: str, period: Period = UP_TO_TODAY
) -> DataFrame:
    """Return study and deep work metrics for each user.

    Includes totals, daily means and the best day. The correlation between deep work and the score
    requires at least five scored days.
    """
    return reporting.write_focus_report(
        *_open_tables_and_output_folder(spark, folder), period
    )


def analytics_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the metrics of every model saved by a device.

    Returns one row per readable file and candidate. Metrics that are missing or have the wrong type
    are null, and unreadable files are quarantined.
    """
    return reporting.write_model_report(*_open_tables_and_output_folder(spark, folder))


def approx_weekly_population(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return approximate active user counts and score quantiles per week.

    Uses sketches because exact distinct counts would shuffle every user for every week. Active
    users are also counted over a trailing four-week window.
    """
    tables = open_tables(spark, folder)
    return sketches.weekly_population(
        tables["daily_records"], tables["time_blocks"], today
    )


def _open_tables_and_output_folder(
    spark: SparkSession, folder: str
) -> tuple[TableSource, str]:
    return open_tables(spark, folder), new_scratch_path(spark, "reports")
