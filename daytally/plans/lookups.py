"""Point-in-time reports for individual habits, looked up by id or name."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from daytally.commands.catalog import with_matches
from daytally.functions.rules import first_matching_name
from daytally.functions.text import lower_ascii, trimmed
from daytally.operators.joins import join_skewed
from daytally.operators.streaks import statistics_as_of
from daytally.period import Period
from daytally.session import create_small_df
from daytally.sources.export import TableSource
from daytally.sources.scratch import write_scratch_table
from daytally.sources.store import publish_table

HABIT_REPORTS = "habit_reports"

_LOOKUP_KEY = ["habit_id", "report_date"]


def build_single_lookup(
    spark: SparkSession, user_id: int, habit_ref: str, report_date: date
) -> DataFrame:
    """Build a one-row lookup for a user's habit. A number is matched by id first, then by name."""
    lookup = {"user_id": user_id, "habit_ref": habit_ref, "report_date": report_date}
    lookup_df = create_small_df(
        spark, [lookup], "user_id bigint, habit_ref string, report_date date"
    )
    return lookup_df.withColumn("habit_id", col("habit_ref").try_cast("bigint"))


def write_habit_reports(
    tables: TableSource, lookups_df: DataFrame, folder: str, start: date | None = None
) -> DataFrame:
    """Write a report per lookup of ``user_id``, ``habit_id`` or ``habit_ref``, and ``report_date``.

    Other columns, such as a lookup id, are passed through. If ``start`` is given, the completion
    rate is computed from that date and lookups for earlier dates are rejected. Statistics are
    computed only for the requested habits, once per distinct habit and date.
    """
    habits_df = tables["habits"]
    passthrough_cols = lookups_df.drop("habit_ref", *_LOOKUP_KEY).columns
    matched_habit = coalesce("by_id", "by_name")
    report_date = col("report_date")
    rejection_rules = {
        "not_found": matched_habit.isNull(),
        "bad_date": report_date.isNull(),
        "before_start": report_date < matched_habit["start_date"],
        "start_after_end": ~Period(start).covers("report_date"),
    }
    is_ok = col("status") == "ok"
    resolved_df = write_scratch_table(
        with_matches(
            lookups_df.withColumn("ref_key", lower_ascii(trimmed("habit_ref"))),
            habits_df,
        )
        .withColumn("status", first_matching_name(rejection_rules, "ok"))
        .withColumn("habit_id", matched_habit["habit_id"])
        .withColumns({name: when(is_ok, col(name)) for name in _LOOKUP_KEY})
        .select(*passthrough_cols, "status", *_LOOKUP_KEY)
    )
    details_df = habits_df.select(
        "habit_id", "user_id", "schedule", "start_date", "habit_name", "archived"
    )
    requested_df = write_scratch_table(
        resolved_df.select(*_LOOKUP_KEY).distinct().join(details_df, "habit_id")
    )
    stats_df = statistics_as_of(requested_df, tables["habit_records"], start)
    metric_cols = stats_df.drop(*requested_df.columns).columns
    reports_df = join_skewed(
        resolved_df, stats_df.drop("user_id"), _LOOKUP_KEY, "left"
    ).select(
        *passthrough_cols,
        "status",
        "habit_id",
        "habit_name",
        "archived",
        "report_date",
        *metric_cols,
    )
    return publish_table(reports_df, folder, HABIT_REPORTS)
