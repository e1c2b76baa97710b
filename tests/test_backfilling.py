"""Tests for backfilling imported days without modifying logged records."""

from __future__ import annotations

import pytest

from daytally.measures import SCORE
from daytally.operators.audits import find_rule_violations, find_orphans
from daytally.operators.daily import daily_table
from daytally.operators.datasets import imported_days
from daytally.plans.backfilling import backfill_days
from daytally.queries import TODAY
from daytally.queries.datasets import plan_allocate_marks
from tests.support.rows import (
    to_sorted_tuples,
    write_export,
)

NEW_DAYS_SQL = """
    FROM @dataset_import_clean
    SEMI JOIN app_users USING (user_id)
    ANTI JOIN @day_show USING (user_id, log_date)
    WHERE log_date <= @today
"""


def test_allocates_marks_to_imported_dates_without_expanding_date_range(
    spark, tmp_path
):
    measures = {"habits_planned": "4", "habits_completed": "1", SCORE: "50"}
    folder = write_export(
        tmp_path,
        habits=[{"habit_name": f"Habit {i}"} for i in range(2_000)],
        daily_imports=[
            measures | {"log_date": day} for day in (str(TODAY), "9999-12-31")
        ],
    )
    marks_df = plan_allocate_marks(spark, folder)
    assert to_sorted_tuples(marks_df.groupBy("completed").count()) == [
        (0, 3_000),
        (1, 1_000),
    ]
