"""Write the daily table and refresh it incrementally."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, equal_null, isnotnull, lit, struct, when

from daytally.commands.history import build_date_filter
from daytally.errors import StoreError
from daytally.functions.rules import change_kind
from daytally.measures import DAY_KEY, MEASURES
from daytally.operators import daily
from daytally.operators.ordering import union_all
from daytally.period import ALL_TIME, Period
from daytally.sources import files
from daytally.sources.export import TableSource
from daytally.sources.scratch import write_scratch_table
from daytally.sources.store import DELETED_COLUMN, OverwritePartitioned, Store, Upsert

DAILY_TABLE = "daily_table"

# The column that holds each source table's write timestamp.
WATERMARK_COLUMNS = {
    "daily_records": "updated_at",
    "time_blocks": "created_at",
    "habits": "created_at",
    "habit_records": "updated_at",
}

_HABIT_MEASURES = ["habits_planned", "habits_completed"]


def logged_days(tables: TableSource, period: Period = ALL_TIME) -> DataFrame:
    """Return the daily table for a period, reading it if persisted and computing it otherwise."""
    if DAILY_TABLE in tables:
        return tables[DAILY_TABLE].filter(period.covers())
    return daily.daily_table(tables, period)


def write_daily_table(
    spark: SparkSession, tables: TableSource, folder: str, period: Period = ALL_TIME
) -> DataFrame:
    """Write the daily table for a period, overwriting any existing one.

    A table built from an entire store records the source version, enabling incremental refresh.
    """
    store = Store(spark, folder)
    days_df = daily.daily_table(tables, period)
    source_metadata = (
        _source_version_metadata(tables)
        if isinstance(tables, Store) and period == ALL_TIME
        else None
    )
    store.publish(
        {DAILY_TABLE: OverwritePartitioned(days_df) if source_metadata else days_df},
        cut_off=None,
        shows=source_metadata,
    )
    return store[DAILY_TABLE]


def write_daily_table_before(
    spark: SparkSession, tables: TableSource, folder: str, watermark: datetime
) -> DataFrame:
    """Write the daily table from rows before a watermark, which is saved for later refreshes."""
    store = Store(spark, folder)
    days_df = daily.daily_table(_filter_by_timestamp(tables, "<", watermark))
    store.publish(
        {DAILY_TABLE: OverwritePartitioned(days_df)},
        cut_off=watermark.isoformat(),
        shows=None,
    )
    return store[DAILY_TABLE]


def tracks_store(source: Store, folder: str) -> bool:
    """Return whether ``folder`` holds a daily table built from some version of ``source``."""
    source_metadata = Store(source.spark, folder).properties.get("shows")
    return (
        bool(source_metadata)
        and source_metadata["store"] == _source_version_metadata(source)["store"]
    )


def refresh_daily_table(
    spark: SparkSession, tables: TableSource, folder: str
) -> DataFrame:
    """Incrementally refresh a persisted daily table and return the days that changed.

    A table that tracks a store picks up all inserts, updates and deletes from later versions. A
    table written up to a watermark picks up rows timestamped at or after it; timestamps cannot
    capture deletes, or updates to habits and blocks. In both cases only the affected days are
    recomputed, regardless of age, and only those that changed are written.
    """
    store = Store(spark, folder)
    if isinstance(tables, Store) and tracks_store(tables, folder):
        changes = tables.changes_since(
            store.properties["shows"]["version"], daily.SOURCE_TABLES
        )
        refresh_state = {"shows": _source_version_metadata(tables)}
    elif watermark := store.properties.get("cut_off"):
        changes = _filter_by_timestamp(tables, ">=", datetime.fromisoformat(watermark))
        refresh_state = {"cut_off": _next_watermark(changes) or watermark}
    else:
        raise StoreError(
            f"{folder} holds no daily table of this store, and none up to a cut-off"
        )

    affected_df = write_scratch_table(
        _find_affected_days(tables, changes, store[DAILY_TABLE])
    )
    changed_df = write_scratch_table(
        find_changed_days(tables, affected_df, store[DAILY_TABLE])
    )
    if any(store.properties[name] != value for name, value in refresh_state.items()):
        upserts_df = changed_df.withColumn(
            DELETED_COLUMN, col("change_kind") == "deleted"
        )
        store.publish({DAILY_TABLE: Upsert(upserts_df, DAY_KEY)}, **refresh_state)
    return changed_df


def find_changed_days(
    tables: TableSource, affected_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return the affected days whose recomputed measures differ from the existing ones.

    Each source is filtered to these days before aggregation. Records and blocks are read only for
    days flagged ``relogged``; on the other days, only the habit counts can have changed.
    """

    def filter_to_days(days_df: DataFrame, df: DataFrame) -> DataFrame:
        return df.filter(build_date_filter(days_df)).join(
            days_df.select(*DAY_KEY), DAY_KEY, "left_semi"
        )

    habits_df = tables["habits"].join(
        affected_df.select("user_id").distinct(), "user_id", "left_semi"
    )
    entry_dfs = daily.record_contributions(
        tables["daily_records"]
    ), daily.block_contributions(tables["time_blocks"])
    contributions = [
        affected_df.select(*DAY_KEY),
        filter_to_days(affected_df.filter("relogged"), union_all(entry_dfs)),
        filter_to_days(
            affected_df, daily.mark_contributions(habits_df, tables["habit_records"])
        ),
        daily.habit_contributions(habits_df),
    ]
    before_df = filter_to_days(affected_df, existing_df).select(
        *DAY_KEY, struct(*MEASURES).alias("before")
    )
    habit_update_cols = (
        name if name in _HABIT_MEASURES else f"before.{name}" for name in MEASURES
    )
    after = when(col("relogged"), when(daily.is_active(), struct(*MEASURES))).when(
        isnotnull("before"), struct(*habit_update_cols)
    )
    return (
        daily.with_measures(daily.sum_contributions(contributions))
        .join(affected_df, DAY_KEY)
        .join(before_df, DAY_KEY, "left")
        .withColumn("after", after)
        .filter(~equal_null("before", "after"))
        .select(*DAY_KEY, change_kind("before", "after"), "after.*")
    )


def _find_affected_days(
    tables: TableSource, changes: TableSource | None, existing_df: DataFrame
) -> DataFrame:
    """Return the days that the changed rows can affect, or all days if the changes are unknown."""
    if changes is None:
        changes = {name: tables[name] for name in daily.SOURCE_TABLES}
        changes["daily_records"] = union_all(
            [changes["daily_records"], existing_df.select(*DAY_KEY)]
        )
    logged_day_dfs = (
        changes[name].select(*DAY_KEY) for name in ("daily_records", "time_blocks")
    )
    habit_days_df = (
        changes["habit_records"].join(tables["habits"], "habit_id").select(*DAY_KEY)
    )
    habit_users_df = changes["habits"].select("user_id").distinct()
    user_days_df = existing_df.join(habit_users_df, "user_id", "left_semi").select(
        *DAY_KEY
    )
    return (
        union_all(
            [
                union_all(logged_day_dfs).withColumn("relogged", lit(True)),
                habit_days_df,
                user_days_df,
            ]
        )
        .groupBy(*DAY_KEY)
        .agg((count("relogged") > 0).alias("relogged"))
    )


def _source_version_metadata(source: Store) -> dict[str, object]:
    return {
        "store": files.qualify_path(source.spark, source.folder),
        "version": source.version,
    }


def _next_watermark(changes: TableSource) -> str | None:
    timestamps_df = union_all(
        changes[table].select(col(c).alias("at"))
        for table, c in WATERMARK_COLUMNS.items()
    )
    max_timestamp = timestamps_df.agg(F.max("at")).first()[0]
    return max_timestamp and (max_timestamp + timedelta(microseconds=1)).isoformat()


def _filter_by_timestamp(
    tables: TableSource, comparison: str, timestamp: datetime
) -> dict[str, DataFrame]:
    bound = f"timestamp_ntz '{timestamp.isoformat()}'"
    return {
        name: tables[name].filter(f"{c} {comparison} {bound}")
        for name, c in WATERMARK_COLUMNS.items()
    }
