"""Compute the net effect of a command history without sorting it in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    date_from_unix_date,
    equal_null,
    hour,
    isnotnull,
    isnull,
    last,
    lit,
    minute,
    struct,
    trunc,
    unix_date,
    when,
)

from daytally.commands.checks import LOG_COLUMNS, is_accepted, has_verb
from daytally.functions import ColumnOrName, as_column
from daytally.functions.clock import MINUTES_PER_DAY
from daytally.functions.numeric import any_of
from daytally.operators.ordering import union_all
from daytally.sources.store import DELETED_COLUMN

_MAX_DATE_RANGES = 16


def last_write(condition: Column, value: ColumnOrName = "verb") -> Column:
    """Aggregate: return ``command_order`` and ``value`` of the last command matching ``condition``.

    Using ``max`` allows map-side aggregation and is unaffected by late or duplicate delivery.
    """
    return F.max(
        when(condition, struct("command_order", as_column(value).alias("value")))
    )


def last_given(field: str) -> Column:
    """Aggregate: return the last non-null value of ``field`` in command order."""
    return last_write(isnotnull(field), field)["value"].alias(field)


def is_written_after(write: str, other: str) -> Column:
    """Compare :func:`last_write` columns: ``write`` is set and ``other`` is null or earlier."""
    is_later = col(f"{write}.command_order") > col(f"{other}.command_order")
    return isnotnull(write) & (isnull(other) | is_later)


def summarise(resolved_df: DataFrame, key: Sequence[str], *writes: Column) -> DataFrame:
    """Aggregate the accepted commands for each key to their last writes.

    Each rejected command keeps its own row, identified by a non-null ``rejection``, so a single
    streaming aggregation yields both the changes and the rejections, deduplicated.
    """
    rejection = when(~is_accepted(), struct(*LOG_COLUMNS)).alias("rejection")
    return resolved_df.groupBy(*key, rejection).agg(*writes)


def merge_earlier_writes(
    summary: DataFrame, earlier_writes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Merge a summary with earlier summaries for the same keys, keeping the latest writes."""
    matched_df = earlier_writes.join(
        summary.filter(isnull("rejection")), list(key), "left_semi"
    )
    group_columns = [*key, "rejection"]
    latest_writes = (
        F.max(name).alias(name) for name in summary.columns if name not in group_columns
    )
    return union_all([summary, matched_df]).groupBy(*group_columns).agg(*latest_writes)


def reconcile_with_applied_writes(
    summary: DataFrame,
    applied_writes: DataFrame,
    key: Sequence[str],
    delete_column: str,
) -> DataFrame:
    """Reconcile a summary of new commands with already applied writes, in event-time order.

    A late-arriving write is superseded by one issued after it. An already applied delete in
    ``delete_column`` discards late writes issued before it, but does not delete the row again.
    """
    write_columns = [
        name for name in summary.columns if name not in (*key, "rejection")
    ]
    merged_df = merge_earlier_writes(
        summary.withColumn("_new", col(delete_column)), applied_writes, key
    )
    is_new_delete = equal_null("_new", delete_column)
    effective_writes = {
        name: when(is_new_delete | is_written_after(name, delete_column), col(name))
        for name in write_columns
    }
    return (
        merged_df.withColumns(effective_writes)
        .drop("_new")
        .filter(any_of(map(isnotnull, write_columns)))
    )


def rejections(summary: DataFrame) -> DataFrame:
    """Return the rejected commands in a summary."""
    return summary.filter(isnotnull("rejection")).select("rejection.*")


def collapse_edits(
    resolved_df: DataFrame, id_column: str, fields: Sequence[str]
) -> DataFrame:
    """Collapse accepted commands to one row per id, with the last non-null value of each field."""
    add_order = F.max(when(has_verb("add"), col("command_order")))
    return (
        resolved_df.filter(is_accepted())
        .groupBy(id_column, "user_id")
        .agg(
            *map(last_given, fields),
            add_order["issued_at"].alias("created_at"),
            add_order["command_id"].alias("add_command_id"),
            bool_or(has_verb("delete")).alias(DELETED_COLUMN),
        )
    )


def fill_unchanged_fields(
    edits: DataFrame, table: DataFrame, id_column: str
) -> DataFrame:
    """Expand partial updates to full rows by filling null fields with their stored values."""
    stored_df = table.select(id_column, struct(*table.columns).alias("_stored"))
    common_columns = [name for name in edits.columns if name in table.columns]
    filled_columns = {
        name: coalesce(name, f"_stored.{name}") for name in common_columns
    }
    return (
        edits.join(stored_df, id_column, "left")
        .withColumns(filled_columns)
        .drop("_stored")
    )


def build_date_filter(commands: DataFrame, days_before: int = 0) -> Column:
    """Build a pushdown filter that prunes most stored rows whose date matches no command.

    Collects the min and max date of each month and splits at the widest gaps into a few literal
    ranges, which let a scan skip files and row groups. An outlier date costs one extra range.
    """
    epoch_day = unix_date("log_date")
    by_month = commands.dropna(subset="log_date").groupBy(
        unix_date(trunc("log_date", "month"))
    )
    month_ranges = sorted(
        row[1:]
        for row in by_month.agg(
            F.min(epoch_day) - days_before, F.max(epoch_day)
        ).collect()
    )
    if not month_ranges:
        return lit(False)
    gaps = [
        (prev_end, next_start)
        for (_, prev_end), (next_start, _) in pairwise(month_ranges)
        if next_start > prev_end + 1
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_DATE_RANGES - 1]
    bounds = [month_ranges[0][0], *chain(*sorted(widest_gaps)), month_ranges[-1][1]]
    dates = [date_from_unix_date(lit(bound)) for bound in bounds]
    return any_of(
        col("log_date").between(*date_range)
        for date_range in zip(dates[::2], dates[1::2])
    )


def apply_changes(
    table: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the table with upserts and deletes applied, without writing anything."""
    upserts = changes.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN)
    return union_all([upserts, table.join(changes, list(key), "left_anti")])


def join_previous_change(
    commands: DataFrame, changes: DataFrame, key: Sequence[str], value_column: str
) -> DataFrame:
    """As-of join each command to ``value_column`` of its key's latest earlier change, or null.

    Events are bucketed by minute to spread a skewed key over many tasks. A command takes the last
    preceding change in its bucket, falling back to the value at the start of the bucket.
    """
    issued_at = col("command_order.issued_at")
    epoch_day = unix_date(issued_at.cast("date")).cast("bigint")
    events = union_all(
        [commands, changes.select(*key, "command_order", value_column)]
    ).withColumn(
        "_minute",
        epoch_day * MINUTES_PER_DAY + hour(issued_at) * 60 + minute(issued_at),
    )

    def get_previous_value(
        partition_columns: Sequence[str], order_column: str
    ) -> Column:
        window = Window.partitionBy(*partition_columns).orderBy(order_column)
        return last(value_column, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    bucket_start_values = (
        events.groupBy(*key, "_minute")
        .agg(last_given(value_column))
        .select(*key, "_minute", get_previous_value(key, "_minute").alias("_opening"))
        .filter(isnotnull("_opening"))
    )
    return (
        events.withColumn(
            "_recent", get_previous_value([*key, "_minute"], "command_order")
        )
        .filter(isnull(value_column))
        .join(bucket_start_values, [*key, "_minute"], "left")
        .select(*commands.columns, coalesce("_recent", "_opening").alias(value_column))
    )
