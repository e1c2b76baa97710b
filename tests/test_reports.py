"""Tests for reports and listings, using cases small enough to verify by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from daytally import DataError, Period, StoreError
from daytally.plans import daily_table, preparing
from daytally.queries import TODAY, blocks, days, features, habits, reports
from daytally.sources.export import Export
from daytally.sources.store import Store
from tests.support.rows import (
    assert_same_rows,
    run_reference_sql,
    days_ago,
    records,
    to_sorted_tuples,
    write_export,
)


def block(start, end, category="work", completed=1):
    return {
        "start_time": start,
        "end_time": end,
        "category": category,
        "completed": completed,
    }


def records_for_days_ago(*offsets):
    return [{"log_date": days_ago(offset)} for offset in offsets]


def test_report_period_defaults_to_thirty_days():
    assert Period.for_report(TODAY) == Period(date(2026, 9, 1), TODAY)
    assert Period.for_report(TODAY, end=date(2026, 1, 30)).start == date(2026, 1, 1)
    with pytest.raises(DataError, match="after its end"):
        Period.for_report(TODAY, start=days_ago(-1))


@pytest.mark.parametrize(
    ("habit", "marks", "expected"),
    [
        (
            {"start_date": days_ago(9)},
            records_for_days_ago(9, 8, 7, 5, 4, 3, 2, 1),
            (10, 8, 0.8, 5, 5),
        ),
        ({"start_date": days_ago(4)}, records_for_days_ago(4, 3, 2), (5, 3, 0.6, 0, 3)),
        (
            {"start_date": days_ago(1)},
            [*records_for_days_ago(1), {"completed": 0}],
            (2, 1, 0.5, 1, 1),
        ),
        (
            {"start_date": days_ago(6), "schedule": "weekdays"},
            records_for_days_ago(5, 4, 2, 1),
            (5, 3, 0.6, 3, 3),
        ),
        (
            {"start_date": days_ago(4), "schedule": "weekends"},
            records_for_days_ago(4),
            (2, 1, 0.5, 0, 1),
        ),
        ({"start_date": days_ago(-1)}, records_for_days_ago(0, -1), (0, 0, None, 0, 0)),
    ],
    ids=[
        "today open",
        "broken",
        "today missed",
        "over a weekend",
        "sunday missed",
        "not begun",
    ],
)
def test_habit_completion_rates_and_streaks(spark, tmp_path, habit, marks, expected):
    folder = write_export(tmp_path, habits=[habit], habit_records=marks)
    assert to_sorted_tuples(habits.habit_stats(spark, folder)) == [(1, 1, *expected)]


def test_archived_habits_are_excluded_by_default(spark, tmp_path):
    folder = write_export(tmp_path, habits=[{"archived": 1, "schedule": "weekends"}])

    assert habits.habit_list(spark, folder).isEmpty()
    habits_df = habits.habit_list(spark, folder, include_archived=True)
    assert to_sorted_tuples(habits_df, "due_today", "next_due") == [
        (False, date(2026, 10, 3))
    ]


def test_habit_rate_is_null_for_days_without_habit_records(spark, tmp_path):
    folder = write_export(
        tmp_path,
        habits=[{}, {"habit_name": "Run"}],
        habit_records=[
            {"log_date": days_ago(1), "completed": 0},
            *records_for_days_ago(2, 3),
        ],
        daily_records=records_for_days_ago(0, 1, 2),
    )
    result = to_sorted_tuples(
        reports.analytics_daily(spark, folder), "log_date", "habit_rate"
    )
    assert result == [(days_ago(2), 0.5), (days_ago(1), 0.0), (TODAY, None)]


def test_block_totals(spark, tmp_path):
    planned_blocks = [
        block("08:00", "10:00", "study"),
        block("10:00", "11:30", "deep_work"),
        block("13:00", "13:30", "admin", completed=0),
    ]
    folder = write_export(tmp_path, app_users=[{}, {}], time_blocks=planned_blocks)

    active_user, inactive_user = to_sorted_tuples(blocks.block_stats(spark, folder))

    assert active_user[:6] == (1, 3, 2, 4.0, 3.5, 0.875)
    assert inactive_user[:6] == (2, 0, 0, 0.0, 0.0, None)
    assert [entry["category"] for entry in inactive_user[-1]] == ["deep_work", "study"]
    assert blocks.block_overlaps(spark, folder).isEmpty()


def test_transitive_overlaps_form_one_conflict_group(spark, tmp_path):
    overlapping = [
        block("09:00", "10:00"),
        block("09:30", "11:00"),
        block("10:30", "12:00"),
    ]
    folder = write_export(tmp_path, time_blocks=[*overlapping, block("12:00", "13:00")])

    overlaps = to_sorted_tuples(
        blocks.block_overlaps(spark, folder).drop("user_id", "log_date")
    )
    assert overlaps == [(1, 1, 2, False), (2, 2, 1, True), (3, 1, 2, True)]
    groups = to_sorted_tuples(blocks.block_conflict_groups(spark, folder))
    assert groups == [(1, 1, TODAY, 3, "09:00", "12:00", 240, 60)]


@pytest.mark.parametrize("query", [days.daily_frame_extract, days.day_show])
def test_period_filters_rows_without_changing_values(spark, messy, query):
    period = Period(days_ago(10), days_ago(3))
    all_rows = run_reference_sql(messy, query.__name__)
    expected = [
        row for row in all_rows if period.start <= row["log_date"] <= period.end
    ]
    assert_same_rows(query(spark, messy, period), expected)


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, messy, tmp_path
):
    export = Export(spark, messy)
    folder = str(tmp_path)
    with pytest.raises(StoreError, match="no daily table"):
        daily_table.refresh_daily_table(spark, export, folder)
    daily_table.write_daily_table_before(spark, export, folder, datetime(2026, 9, 1))

    assert not daily_table.refresh_daily_table(spark, export, folder).isEmpty()
    assert daily_table.refresh_daily_table(spark, export, folder).isEmpty()

    store = Store(spark, folder)
    assert store.version == 2
    assert_same_rows(
        store[daily_table.DAILY_TABLE], run_reference_sql(messy, "daily_frame_extract")
    )


def test_training_set_is_written_with_cleaning_metadata(spark, tmp_path):
    scored = [
        day | {"productivity_score": 50.0, "interruptions": 1}
        for day in records_for_days_ago(*range(60))
    ]
    unscored = {"log_date": days_ago(60), "interruptions": 501}
    export = Export(
        spark, write_export(tmp_path / "in", daily_records=[*scored, unscored])
    )

    preparing.write_training_set(export, str(tmp_path / "out"))

    metadata = Store(spark, str(tmp_path / "out")).properties["training_set"]
    assert list(metadata["cleaning"].values()) == [61, 60, 1, 1, 0]
    assert "interruptions: 1 out of range" in metadata["validation_warnings"]
    assert len(metadata["dataset_fingerprint"]) == 64


def test_split_requires_six_train_dates_and_one_test_date(spark, tmp_path):
    scored = [
        day | {"productivity_score": 50.0} for day in records_for_days_ago(*range(10))
    ]
    folder = write_export(tmp_path, daily_records=scored)

    split_rows = records(features.chronological_split(spark, folder, at=days_ago(3)))
    assert (
        sorted(row["split_name"] for row in split_rows) == ["test"] * 4 + ["train"] * 6
    )
    with pytest.raises(DataError, match="5 train dates"):
        features.chronological_split(spark, folder, test_fraction=0.5)
    with pytest.raises(DataError, match="left to test"):
        features.chronological_split(spark, folder, at=days_ago(-1))
