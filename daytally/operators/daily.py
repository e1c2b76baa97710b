"""Build the daily table: one row per user and active day, with the 14 measures.

Each source row is mapped to a *contribution*: a partial aggregate for one user and day.
Contributions from all sources are unioned and summed in a single aggregation, which avoids a join
per source and lets map-side aggregation reduce skewed days. Summed contributions can be aggregated
again, so refreshes and streaming queries reuse this logic.

Habits are not joined to days. Each habit emits one contribution on its start date, and a running
total over the user's days gives the number of habits due on each day.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from daytally.functions.clock import minutes_to_hours
from daytally.functions.numeric import zero_if_null
from daytally.functions.schedule import is_scheduled, is_weekend
from daytally.measures import DAY_KEY, MEASURES, RECORD_MEASURE_TYPES
from daytally.operators.blocks import MINUTE_TO_HOUR_COLUMNS, with_minutes
from daytally.operators.ordering import union_all
from daytally.period import ALL_TIME, Period
from daytally.sources.export import TableSource

SOURCE_TABLES = ["daily_records", "time_blocks", "habits", "habit_records"]


def daily_table(tables: TableSource, period: Period = ALL_TIME) -> DataFrame:
    """Return the uncleaned measures of every day that has a daily record or a time block."""
    return build_active_days(logged_contributions(tables, period), tables["habits"])


def build_active_days(contributions: DataFrame, habits: DataFrame) -> DataFrame:
    """Aggregate logged contributions into daily table rows, keeping only active days."""
    daily_df = with_measures(
        sum_contributions([contributions, habit_contributions(habits)])
    )
    return daily_df.filter(is_active()).select(*DAY_KEY, *MEASURES)


def logged_contributions(tables: TableSource, period: Period = ALL_TIME) -> DataFrame:
    """Union the contributions of daily records, time blocks and habit records in the period."""
    contributions = [
        record_contributions(tables["daily_records"]),
        block_contributions(tables["time_blocks"]),
        mark_contributions(tables["habits"], tables["habit_records"]),
    ]
    return union_all(contributions).filter(period.covers())


def record_contributions(daily_records: DataFrame) -> DataFrame:
    """Map each daily record to a contribution with its six measures."""
    measure_columns = (col(name).cast("double") for name in RECORD_MEASURE_TYPES)
    return daily_records.select(
        *DAY_KEY, lit(1).alias("record_count"), *measure_columns
    )


def block_contributions(time_blocks: DataFrame) -> DataFrame:
    """Map each time block to a contribution with its planned and completed minutes."""
    return with_minutes(time_blocks).select(
        *DAY_KEY, lit(1).alias("block_count"), *MINUTE_TO_HOUR_COLUMNS
    )


def mark_contributions(habits: DataFrame, habit_records: DataFrame) -> DataFrame:
    """Map each habit record to a contribution that counts as done if scheduled and completed.

    Any habit record makes the completion count of its day non-null.
    """
    habit_lookup_df = habits.select(
        "habit_id", "user_id", "schedule", "start_date", "archived"
    )
    completed_flag = ((col("completed") == 1) & is_scheduled("log_date")).cast("int")
    return habit_records.join(habit_lookup_df, "habit_id").select(
        *DAY_KEY,
        lit(1).alias("mark_count"),
        completed_flag.alias("marks_done"),
        (completed_flag * col("archived")).alias("archived_marks_done"),
    )


def habit_contributions(habits: DataFrame) -> DataFrame:
    """Map each habit to a contribution on its start date.

    An active habit increments the number of habits due on weekdays, weekends or both.
    """
    is_active_habit = col("archived") == 0
    return habits.select(
        "user_id",
        col("start_date").alias("log_date"),
        lit(1).alias("habit_count"),
        (is_active_habit & (col("schedule") != "weekends"))
        .cast("int")
        .alias("weekday_starts"),
        (is_active_habit & (col("schedule") != "weekdays"))
        .cast("int")
        .alias("weekend_starts"),
    )


def sum_contributions(contributions: Iterable[DataFrame]) -> DataFrame:
    """Aggregate contributions per user and day. A column is null if no contribution sets it."""
    unioned_df = union_all(contributions)
    aggregates = (
        (F.max(name) if name in RECORD_MEASURE_TYPES else F.sum(name)).alias(name)
        for name in unioned_df.columns
        if name not in DAY_KEY
    )
    return unioned_df.groupBy(*DAY_KEY).agg(*aggregates)


def is_active() -> Column:
    """Check whether a day has a daily record or a time block. Habit records alone do not count."""
    return coalesce("record_count", "block_count").isNotNull()


def with_measures(totals_df: DataFrame) -> DataFrame:
    """Add the hour and habit measures to daily totals, so that all 14 measures are present."""
    habit_counts = {
        name: col(name).cast("double")
        for name in ("habits_planned", "habits_completed")
    }
    return with_hours(with_habit_counts(totals_df)).withColumns(habit_counts)


def with_hours(totals_df: DataFrame) -> DataFrame:
    """Add the six hour measures to daily totals; a day without blocks has 0 hours."""
    return totals_df.withColumns(
        {
            hours: minutes_to_hours(minutes)
            for minutes, hours in MINUTE_TO_HOUR_COLUMNS.items()
        }
    )


def with_habit_counts(totals_df: DataFrame) -> DataFrame:
    """Add planned and completed habit counts to daily totals that include habit contributions.

    An archived habit counts only on days when it was completed. ``habits_completed`` is null, not
    zero, on a day without any habit record.
    """
    running_window = Window.partitionBy("user_id").orderBy("log_date")
    due_count = when(
        is_weekend("log_date"), F.sum("weekend_starts").over(running_window)
    ).otherwise(F.sum("weekday_starts").over(running_window))
    return totals_df.withColumns(
        {
            "habits_planned": zero_if_null(due_count)
            + zero_if_null("archived_marks_done"),
            "habits_completed": col("marks_done"),
        }
    )
