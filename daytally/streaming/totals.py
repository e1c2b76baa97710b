"""Streaming queries that incrementally update derived tables as new records arrive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from daytally.measures import DAY_KEY
from daytally.operators import blocks, daily, streaks
from daytally.plans.daily_table import DAILY_TABLE
from daytally.sources.export import Export
from daytally.sources.scratch import materialize
from daytally.sources.store import TableChange, Store, Upsert
from daytally.streaming.sink import create_store_writer

BLOCK_TOTALS_TABLE = "block_totals"
STREAKS_TABLE = "habit_streaks"
LOGGED_TABLES = ["daily_records", "time_blocks", "habit_records"]


def block_total_stream(source: Export, store_path: str) -> DataStreamWriter:
    """Build a stream writer that upserts each user's daily block counts and hours into ``block_totals``."""
    totals_df = blocks.day_totals(source.stream("time_blocks"))
    return create_store_writer(
        totals_df,
        store_path,
        lambda batch_df, _: {BLOCK_TOTALS_TABLE: Upsert(batch_df, DAY_KEY)},
    )


def streak_stream(
    source: Export, habits_df: DataFrame, as_of_date: date, store_path: str
) -> DataStreamWriter:
    """Build a stream writer that upserts each active habit's streaks as of a date into ``habit_streaks``."""
    streaks_df = streaks.running_streaks(
        habits_df, source.stream("habit_records"), as_of_date
    )
    return create_store_writer(
        streaks_df,
        store_path,
        lambda batch_df, _: {STREAKS_TABLE: Upsert(batch_df, ["habit_id"])},
    )


def daily_table_stream(
    source: Export, habits_df: DataFrame, store_path: str
) -> DataStreamWriter:
    """Build a stream writer that upserts ``daily_table`` from daily records, time blocks and habit records.

    The three streams are aggregated together rather than joined, so none has to wait for another.
    """
    streams = {name: source.stream(name) for name in LOGGED_TABLES}
    totals_df = daily.sum_contributions(
        [daily.logged_contributions({**streams, "habits": habits_df})]
    )

    def build_changes(batch_df: DataFrame, _: Store) -> dict[str, TableChange]:
        days_df = materialize(batch_df)
        user_habits_df = habits_df.join(
            days_df.select("user_id").distinct(), "user_id", "left_semi"
        )
        return {
            DAILY_TABLE: Upsert(
                daily.build_active_days(days_df, user_habits_df), DAY_KEY
            )
        }

    return create_store_writer(totals_df, store_path, build_changes)
