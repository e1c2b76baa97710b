"""Build agendas and aggregate planned and completed time from time blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from daytally.functions.clock import minutes_to_hours, minute_of_day
from daytally.functions.numeric import zero_if_null
from daytally.measures import DAY_KEY, FOCUS_CATEGORIES, PRIORITY_LABELS
from daytally.operators.ordering import union_all, with_group_row_number
from daytally.period import ALL_TIME, Period

# Maps each minute total to the daily measure that reports it in hours.
MINUTE_TO_HOUR_COLUMNS = {
    "planned_minutes": "planned_task_hours",
    "completed_minutes": "completed_task_hours",
    "planned_study_minutes": "planned_study_hours",
    "study_minutes": "study_hours",
    "planned_deep_work_minutes": "planned_deep_work_hours",
    "deep_work_minutes": "deep_work_hours",
}
FOCUS_MINUTE_COLUMNS = list(MINUTE_TO_HOUR_COLUMNS)[2:]


def with_interval(time_blocks: DataFrame) -> DataFrame:
    """Add each block's ``start_minute`` and ``end_minute``."""
    return time_blocks.withColumns(
        {
            "start_minute": minute_of_day("start_time"),
            "end_minute": minute_of_day("end_time"),
        }
    )


def with_minutes(time_blocks: DataFrame) -> DataFrame:
    """Add the minute columns of ``MINUTE_TO_HOUR_COLUMNS`` to each block.

    Totals are summed in whole minutes and converted to hours last, so they do not depend on
    summation order.
    """
    duration = col("end_minute") - col("start_minute")
    planned_df = with_interval(time_blocks).withColumn("planned_minutes", duration)
    completed_minutes = when(col("completed") == 1, col("planned_minutes")).otherwise(0)
    return _with_focus_minutes(
        planned_df.withColumn("completed_minutes", completed_minutes)
    )


def build_agenda(time_blocks: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Number each user's blocks by date and start time, and add duration and priority label."""
    filtered_df = time_blocks.filter(period.covers()).drop("created_at")
    numbered_df = with_group_row_number(
        filtered_df,
        ["user_id"],
        ["log_date", "start_time", "block_id"],
        "list_position",
    )
    label = coalesce(
        *(when(col("priority") == p, n) for p, n in PRIORITY_LABELS.items())
    )
    return with_minutes(numbered_df).select(
        "block_id",
        "user_id",
        "list_position",
        "log_date",
        "start_time",
        "end_time",
        (col("planned_minutes") / 60.0).alias("duration_hours"),
        "task_name",
        "category",
        label.alias("priority_label"),
        (col("completed") == 1).alias("completed"),
    )


def category_hours(
    app_users: DataFrame, time_blocks: DataFrame, period: Period
) -> DataFrame:
    """Sum planned and completed hours per user and category; study and deep work always appear."""
    planned = minutes_to_hours("planned_minutes")
    completed = minutes_to_hours("completed_minutes")
    return _category_totals(app_users, time_blocks.filter(period.covers())).select(
        "user_id",
        "category",
        planned.alias("planned_hours"),
        completed.alias("completed_hours"),
        try_divide(completed, planned).alias("completion_ratio"),
    )


def user_totals(
    app_users: DataFrame, time_blocks: DataFrame, period: Period = ALL_TIME
) -> DataFrame:
    """Return every user's block counts and hours, with a breakdown of hours by category."""
    category_struct = struct(
        "category",
        minutes_to_hours("planned_minutes").alias("planned_hours"),
        minutes_to_hours("completed_minutes").alias("completed_hours"),
    )
    return (
        _with_focus_minutes(
            _category_totals(app_users, time_blocks.filter(period.covers()))
        )
        .groupBy("user_id")
        .agg(
            *_sum_aggregates("block_count", "completed_count", *MINUTE_TO_HOUR_COLUMNS),
            sort_array(collect_list(category_struct)).alias("hours_by_category"),
        )
        .select(
            "user_id",
            "block_count",
            "completed_count",
            *_overall_hours(),
            _completion_ratio(),
            *focus_hours(),
            "hours_by_category",
        )
    )


def day_totals(time_blocks: DataFrame) -> DataFrame:
    """Aggregate block counts and hours per user and day. Supports batch and streaming input."""
    is_backfilled = col("created_at").cast("date") > col("log_date")
    return (
        with_minutes(time_blocks)
        .groupBy(*DAY_KEY)
        .agg(
            *_count_aggregates(),
            count_if(is_backfilled).alias("backfilled_count"),
            *_sum_aggregates(*MINUTE_TO_HOUR_COLUMNS),
        )
        .select(
            *DAY_KEY,
            "block_count",
            "completed_count",
            "backfilled_count",
            *_overall_hours(),
            *focus_hours(),
            _completion_ratio(),
        )
    )


def focus_hours() -> list[Column]:
    """Convert the planned and completed study and deep work totals from minutes to hours."""
    return [
        minutes_to_hours(name).alias(MINUTE_TO_HOUR_COLUMNS[name])
        for name in FOCUS_MINUTE_COLUMNS
    ]


def _with_focus_minutes(df: DataFrame) -> DataFrame:
    focus_columns = {}
    for category in FOCUS_CATEGORIES:
        in_category = col("category") == category
        focus_columns[f"planned_{category}_minutes"] = when(
            in_category, col("planned_minutes")
        )
        focus_columns[f"{category}_minutes"] = when(
            in_category, col("completed_minutes")
        )
    return df.withColumns(focus_columns)


def _category_totals(app_users: DataFrame, time_blocks: DataFrame) -> DataFrame:
    """Aggregate blocks per known user and category, always including the focus categories."""
    blocks_df = with_minutes(time_blocks).select(
        "user_id", "category", "completed", "planned_minutes", "completed_minutes"
    )
    defaults_df = app_users.select(
        "user_id", explode(lit(FOCUS_CATEGORIES)).alias("category")
    )
    return (
        union_all([blocks_df, defaults_df])
        .groupBy("user_id", "category")
        .agg(
            *_count_aggregates(),
            *_sum_aggregates("planned_minutes", "completed_minutes"),
        )
        .join(app_users, "user_id", "left_semi")
    )


def _count_aggregates() -> list[Column]:
    return [
        count("completed").alias("block_count"),
        count_if(col("completed") == 1).alias("completed_count"),
    ]


def _sum_aggregates(*names: str) -> list[Column]:
    return [zero_if_null(F.sum(name)).alias(name) for name in names]


def _overall_hours() -> list[Column]:
    return [
        minutes_to_hours("planned_minutes").alias("planned_hours"),
        minutes_to_hours("completed_minutes").alias("completed_hours"),
    ]


def _completion_ratio() -> Column:
    return try_divide("completed_minutes", "planned_minutes").alias("completion_ratio")
