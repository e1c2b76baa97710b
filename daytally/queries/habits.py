"""Queries for habits, habit history and streaks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daytally.commands import checks
from daytally.commands.marks import MARK_VERBS
from daytally.operators import habits, streaks
from daytally.period import ALL_TIME, Period
from daytally.plans import lookups
from daytally.queries import TODAY
from daytally.sources.export import open_tables
from daytally.sources.scratch import new_scratch_path


def habit_list(
    spark: SparkSession,
    folder: str,
    today: date = TODAY,
    include_archived: bool = False,
) -> DataFrame:
    """List habits and whether each is due today and still pending.

    Used for the morning checklist. Also includes each habit's next due date.
    """
    return habits.due_list(
        *_read_habits_and_records(spark, folder), today, include_archived
    )


def habit_record_list(
    spark: SparkSession, folder: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return each user's habit records across all habits."""
    return habits.record_list(*_read_habits_and_records(spark, folder), period)


def habit_history(
    spark: SparkSession, folder: str, today: date = TODAY, start: date | None = None
) -> DataFrame:
    """Return each habit's daily history, labelled as done, missed or not due.

    Days without a record are gap-filled, so that an unrecorded day can be distinguished from one
    explicitly marked as missed.
    """
    return habits.history(*_read_habits_and_records(spark, folder), today, start)


def habit_day_summary(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Count planned and completed habits per user and calendar day.

    The completed count is null, not 0, on days without any habit record, because the user may
    simply not have logged them.
    """
    return habits.day_summary(*_read_habits_and_records(spark, folder), today)


def habit_stats(
    spark: SparkSession,
    folder: str,
    today: date = TODAY,
    start: date | None = None,
    include_archived: bool = False,
) -> DataFrame:
    """Return each active habit's streaks and its completion rate, all-time or from a start date.

    Only scheduled days count. Today is still in progress, so it does not break the current streak.
    """
    tables = _read_habits_and_records(spark, folder)
    return streaks.habit_statistics(*tables, today, start, include_archived).drop(
        "habit_name"
    )


def habit_lookup_report(
    spark: SparkSession, folder: str, start: date | None = None
) -> DataFrame:
    """Return the habit's completion rate and streaks as of each done, missed or undo command's date.

    Apps display these next to a mark. Archived habits are included, and no command is applied. A
    command with no matching habit, or no date within the habit's lifetime, has only a status.
    """
    tables = open_tables(spark, folder)
    mark_commands = checks.deduplicate_feed(
        tables["habit_commands"].filter(checks.has_verb(*MARK_VERBS))
    )
    report_date = checks.parse_date_or_issue_day("log_date").alias("report_date")
    requests_df = mark_commands.select(
        "command_id", "user_id", "habit_id", "habit_ref", report_date
    )
    return lookups.write_habit_reports(
        tables, requests_df, new_scratch_path(spark, "lookups"), start
    )


def habit_streak_runs(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return all streaks of each habit.

    A streak is a run of consecutive scheduled days that were all completed. For a weekdays habit,
    Friday and Monday are consecutive.
    """
    return streaks.streak_runs(*_read_habits_and_records(spark, folder), today)


def habit_weekly_progress(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return each active habit's completion rate and streaks as of the end of each week.

    Weeks without records are included, so that lapses are visible in the time series.
    """
    return streaks.weekly_progress(*_read_habits_and_records(spark, folder), today)


def _read_habits_and_records(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    tables = open_tables(spark, folder)
    return tables["habits"], tables["habit_records"]
