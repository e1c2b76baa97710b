"""Tests that jobs clean up their scratch tables and leave the rest of the shared folder intact."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest

from daytally.cli import main
from daytally.session import run_jobs_concurrently
from daytally.sources import scratch
from daytally.sources.scratch import scratch_scope, write_scratch_table
from daytally.sources.store import Store


def get_table_folder(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_scratch_scope_removes_only_its_own_tables(spark):
    def write_table(num_rows):
        return get_table_folder(
            write_scratch_table(spark.range(num_rows, numPartitions=1))
        )

    unscoped_folder = write_table(1)
    with scratch_scope(spark):
        outer_folders = run_jobs_concurrently(spark, write_table, [1, 2])
        with pytest.raises(InterruptedError), scratch_scope(spark):
            inner_folder = write_table(1)
            raise InterruptedError
        assert not inner_folder.exists() and all(
            folder.exists() for folder in outer_folders
        )

    assert unscoped_folder.exists() and not any(
        folder.exists() for folder in outer_folders
    )
    assert write_table(1).parent == unscoped_folder.parent


def test_job_keeps_output_and_removes_scratch_tables(
    spark, messy, tmp_path, monkeypatch
):
    # Use an isolated folder, since other sessions may write to this session's shared folder.
    shared_folder = tmp_path / "shared"
    output_folder = str(tmp_path / "output")
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(shared_folder))

    assert main(["query", "daily_frame_extract", messy, "--output", output_folder]) == 0

    assert shared_folder.is_dir() and not any(shared_folder.glob("daytally-*"))
    assert Store(spark, output_folder)["daily_frame_extract"].count() > 0
