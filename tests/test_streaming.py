"""Tests that streams match the batch result regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from daytally.plans.daily_table import DAILY_TABLE
from daytally.plans.importing import IMPORTED_DAYS
from daytally.queries import TODAY, streams
from daytally.sources.export import Export
from daytally.sources.store import Store
from daytally.streaming import commands, replay, sink, totals, uploads
from tests.support.rows import (
    assert_same_rows,
    run_reference_sql,
    days_ago,
    to_sorted_tuples,
    write_export,
)


@pytest.fixture
def folders(spark, messy, tmp_path):
    return (
        Export(spark, messy),
        Export(spark, str(tmp_path / "inbox")),
        str(tmp_path / "store"),
    )


@pytest.fixture
def stops_around_publishing(monkeypatch):
    """Fail the second micro-batch just before and then just after it publishes, restarting each time."""
    original_publish = Store.publish
    pending_failures = ["before", "after"]

    def publish_with_failures(store, changes, **properties):
        failure_point = (
            pending_failures.pop(0) if properties.get("last_batch") == 1 else None
        )
        if failure_point != "before":
            original_publish(store, changes, **properties)
        if failure_point:
            raise RuntimeError("planned stop")

    def restart_until_caught_up(writer):
        try:
            sink.catch_up(writer)
        except StreamingQueryException as error:
            assert "planned stop" in str(error)
            restart_until_caught_up(writer)

    monkeypatch.setattr(Store, "publish", publish_with_failures)
    monkeypatch.setattr(replay, "catch_up", restart_until_caught_up)
    yield
    assert not pending_failures


def assert_table_matches(export, store_folder, table, query):
    expected = run_reference_sql(export.folder, query)
    assert_same_rows(
        Store(export.spark, store_folder)[table].select(*expected[0]), expected
    )


@pytest.mark.usefixtures("stops_around_publishing")
class TestRestarts:
    def test_block_totals(self, folders):
        export, inbox, store_folder = folders
        stream = totals.block_total_stream(inbox, store_folder)
        replay.replay_tables(stream, export, inbox, ["time_blocks"], batches=4)
        assert_table_matches(
            export, store_folder, totals.BLOCK_TOTALS_TABLE, "stream_block_hours"
        )

    def test_uploads(self, spark, folders):
        export, inbox, store_folder = folders
        stream = uploads.upload_stream(spark, inbox.folder, store_folder)
        replay.replay_uploads(stream, export["daily_imports"], inbox.folder, batches=4)
        assert_table_matches(
            export, store_folder, IMPORTED_DAYS, "dataset_import_clean"
        )


def test_redelivered_commands_are_deduplicated_across_batches(spark, folders):
    export, inbox, store_folder = folders
    stream = commands.block_admission_stream(inbox, export, store_folder)
    for _ in range(2):
        replay.replay_tables(stream, export, inbox, ["block_commands"], batches=1)

    expected_df = streams.stream_block_admission(spark, export.folder)
    decisions_df = Store(spark, store_folder)[commands.BLOCK_DECISIONS_TABLE]
    assert to_sorted_tuples(decisions_df, *expected_df.columns) == to_sorted_tuples(
        expected_df
    )


def test_daily_table_stream_handles_lagging_sources(folders):
    export, inbox, store_folder = folders
    stream = totals.daily_table_stream(inbox, export["habits"], store_folder)
    for table in ("habit_records", "time_blocks", "daily_records"):
        replay.replay_tables(stream, export, inbox, [table], batches=1)
    assert_table_matches(export, store_folder, DAILY_TABLE, "daily_frame_extract")


def test_backfilled_day_merges_two_streaks(spark, folders, tmp_path):
    _, inbox, store_folder = folders
    habit_records = [{"log_date": days_ago(offset)} for offset in range(1, 7)]
    export = Export(
        spark,
        write_export(tmp_path / "export", habits=[{}], habit_records=habit_records),
    )
    stream = totals.streak_stream(inbox, export["habits"], TODAY, store_folder)
    is_late = col("log_date") == days_ago(3)

    streaks = []
    for batch_filter in (~is_late, is_late):
        batch_tables = {"habit_records": export["habit_records"].filter(batch_filter)}
        replay.replay_tables(stream, batch_tables, inbox, ["habit_records"], batches=1)
        streaks += to_sorted_tuples(
            Store(spark, store_folder)[totals.STREAKS_TABLE],
            "current_streak",
            "longest_streak",
        )

    assert streaks == [(2, 3), (6, 6)]
