"""End-to-end CLI tests, from individual jobs to the nightly pipeline."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from daytally.cli import main
from daytally.queries import TODAY
from daytally.sources.store import Store
from tests.support.rows import (
    assert_same_rows,
    run_reference_sql,
    days_ago,
    to_sorted_tuples,
    write_export,
)

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    return main([str(arg) for arg in args])


def test_report_defaults_to_last_thirty_days(spark, messy, tmp_path, capsys):
    assert run("report", "summary", messy, tmp_path, "--today", TODAY) == 0

    assert "days_logged" in capsys.readouterr().out
    report_df = Store(spark, str(tmp_path))["summary_report"]
    assert_same_rows(report_df, run_reference_sql(messy, "analytics_summary"))


def test_invalid_input_prints_error_and_exits_nonzero(messy, tmp_path, capsys):
    assert run("daily", messy, tmp_path, "--start", TODAY, "--end", days_ago(1)) == 1
    assert "error: the period starts on 2026-09-30" in capsys.readouterr().err

    assert run("daily", tmp_path / "nowhere", tmp_path) == 1
    assert "has no table daily_records" in capsys.readouterr().err

    assert run("forecast", messy, tmp_path / "models", tmp_path) == 1
    assert "no planning model has been trained" in capsys.readouterr().err


def test_imports_all_rows_of_generated_dataset(spark, messy, tmp_path):
    assert run("generate", messy, tmp_path / "dataset", "--today", TODAY) == 0
    assert run("import", tmp_path / "dataset", tmp_path / "imports") == 0

    assert Store(spark, str(tmp_path / "imports"))["imported_days"].count() == 6 * 30


def test_backfills_demo_store_from_generated_dataset(spark, tmp_path):
    export = write_export(tmp_path / "export", app_users=[{}, {}], habits=[{}])
    store, dataset, imports, out = (
        tmp_path / n for n in ("store", "dataset", "imports", "out")
    )
    yesterday = date.today() - timedelta(days=1)

    assert run("load", export, store) == 0
    assert run("generate", store, dataset, "--today", yesterday) == 0
    assert run("import", dataset, imports) == 0
    assert run("backfill", store, imports) == 0
    assert run("query", "day_list", store, "--user", 2, "--output", out) == 0

    actual = to_sorted_tuples(
        Store(spark, str(out))["day_list"], "user_id", "list_position"
    )
    assert actual == [(2, position) for position in range(1, 31)]


@pytest.mark.parametrize(
    "query", ["habit_history", "analytics_daily", "habit_record_list"]
)
def test_query_filters_by_start_and_end_options(spark, messy, tmp_path, query):
    start, end = days_ago(3), days_ago(1)
    assert (
        run("query", query, messy, "--start", start, "--end", end, "--output", tmp_path)
        == 0
    )

    expected = [
        row
        for row in run_reference_sql(messy, query)
        if start <= row["log_date"] <= end
    ]
    assert expected
    assert_same_rows(Store(spark, str(tmp_path))[query], expected)


def test_query_rejects_unsupported_options(messy, capsys):
    assert run("query", "orphan_rows", messy, "--start", TODAY) == 1
    assert run("query", "orphan_rows", messy, "--user", 1) == 1
    assert capsys.readouterr().err.count("error: orphan_rows") == 2


def test_selects_archived_habit_by_id_or_name(spark, tmp_path):
    export = write_export(
        tmp_path / "export",
        habits=[{}, {"habit_name": "Run", "archived": 1}, {"user_id": 2}],
        habit_records=[{"habit_id": 2, "log_date": days_ago(age)} for age in (1, 2, 9)],
    )
    out = tmp_path / "out"
    period_args = ["--start", days_ago(3), "--today", TODAY]

    query_args = ["--habit", 2, "--archived", "--output", out]
    assert run("query", "habit_stats", export, *query_args, *period_args) == 0
    assert run("habit", export, 1, " RUN", out, *period_args) == 0
    assert run("habit", export, 1, 2, out, "--start", TODAY, "--end", days_ago(1)) == 1

    for table in ("habit_stats", "habit_reports"):
        output_df = Store(spark, str(out))[table]
        stats = to_sorted_tuples(
            output_df, "habit_id", "completion_rate", "current_streak"
        )
        assert stats == [(2, 0.5, 2)]


def test_stream_processes_all_available_input(spark, messy, tmp_path):
    blocks_df = spark.read.parquet(f"{messy}/time_blocks.parquet")
    blocks_df.write.parquet(str(tmp_path / "inbox" / "time_blocks.parquet"))

    assert (
        run("stream", "block-totals", tmp_path / "inbox", messy, tmp_path / "out") == 0
    )

    totals_df = Store(spark, str(tmp_path / "out"))["block_totals"]
    assert_same_rows(totals_df, run_reference_sql(messy, "stream_block_hours"))
