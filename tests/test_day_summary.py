"""Check that the habit summary fills in missing dates only after the last shuffle."""

from __future__ import annotations

from daytally.queries import habits
from tests.support.rows import days_ago, to_sorted_tuples, write_export


def test_unlogged_days_are_neither_grouped_nor_shuffled(spark, tmp_path, capsys):
    habit_records = [
        {"habit_id": 1, "log_date": days_ago(age), "completed": 1} for age in (6, 3, -2)
    ]
    habit_rows = [{"start_date": days_ago(age), "schedule": "daily"} for age in (4, 1)]
    folder = write_export(tmp_path, habits=habit_rows, habit_records=habit_records)

    summary_df = habits.habit_day_summary(spark, folder)

    summary_df.explain()
    plan = capsys.readouterr().out
    assert plan.rindex("Generate") < plan.index("Exchange")
    assert to_sorted_tuples(summary_df.drop("user_id")) == [
        (days_ago(4), 1, None, 0),
        (days_ago(3), 1, 1, 1),
        (days_ago(2), 1, None, 0),
        (days_ago(1), 2, None, 0),
        (days_ago(0), 2, None, 0),
    ]
