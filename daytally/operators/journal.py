"""User-facing views of daily records: a list view, and a detail view with photos and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    isnotnull,
    lit,
    row_number,
    sort_array,
    struct,
    substring,
)

from daytally.functions.numeric import zero_if_null
from daytally.measures import DAY_KEY, RECORD_MEASURE_TYPES
from daytally.operators import daily
from daytally.period import ALL_TIME, Period
from daytally.sources.export import TableSource

PREVIEW_LENGTH = 30


def record_list(daily_records: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Return each user's records numbered by date, with a preview of the journal entry."""
    position = row_number().over(Window.partitionBy("user_id").orderBy("log_date"))
    preview = substring(coalesce("journal", lit("")), 1, PREVIEW_LENGTH)
    return (
        daily_records.filter(period.covers())
        .withColumn("journal_start", preview)
        .select(
            *DAY_KEY,
            position.cast("bigint").alias("list_position"),
            *RECORD_MEASURE_TYPES,
            "journal_start",
        )
    )


def build_day_views(tables: TableSource, period: Period = ALL_TIME) -> DataFrame:
    """Return one row per user and day with logged activity, with its record, photos and totals."""
    contributions = [
        daily.logged_contributions(tables, period),
        daily.habit_contributions(tables["habits"]),
    ]
    daily_df = daily.with_habit_counts(
        daily.sum_contributions(contributions).drop(*RECORD_MEASURE_TYPES)
    )
    totals_df = daily.with_hours(
        daily_df.filter(daily.is_active() | isnotnull("mark_count"))
    )

    sorted_photos = sort_array(collect_list(struct("photo_id", "file_path", "caption")))
    photos_df = (
        tables["day_photos"]
        .groupBy("daily_record_id")
        .agg(sorted_photos.alias("photos"))
    )
    records_df = (
        tables["daily_records"]
        .filter(period.covers())
        .join(photos_df, "daily_record_id", "left")
    )
    return totals_df.join(records_df, DAY_KEY, "left").select(
        *DAY_KEY,
        "daily_record_id",
        *RECORD_MEASURE_TYPES,
        "journal",
        coalesce("photos", array()).alias("photos"),
        zero_if_null("block_count").alias("block_count"),
        "planned_task_hours",
        "completed_task_hours",
        "habits_planned",
        "habits_completed",
    )
