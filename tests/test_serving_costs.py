"""Tests that serving from uploads skips unnecessary computation without changing the results."""

from __future__ import annotations

import math
from itertools import product

import pytest
from pyspark.sql.functions import array, col

from daytally.functions import text
from daytally.measures import SCORE
from daytally.operators import daily, datasets
from daytally.sources.export import Export
from tests.support.rows import days_ago, write_export


@pytest.fixture
def history(spark, tmp_path):
    """Return an export of two users, each with a daily score and one-hour block for the last 100 days."""
    user_days = [
        ({"user_id": u, "log_date": days_ago(n)}, n) for u in (1, 2) for n in range(100)
    ]
    folder = write_export(
        tmp_path,
        daily_records=[
            day | {SCORE: float(n), "sleep_hours": 7.0} for day, n in user_days
        ],
        time_blocks=[
            day | {"start_time": "09:00", "end_time": "10:00"} for day, _ in user_days
        ],
        habits=[
            {
                "habit_id": 1,
                "user_id": 1,
                "schedule": "daily",
                "start_date": days_ago(200),
            }
        ],
        habit_records=[
            {"habit_id": 1, "log_date": days_ago(n), "completed": 1} for n in range(50)
        ],
    )
    return Export(spark, folder)


def test_file_validation_does_not_aggregate_repairable_issues(
    spark, tmp_path, capsys, setting
):
    setting("spark.sql.debug.maxToStringFields", "100")
    lines_df = Export(spark, write_export(tmp_path))["daily_imports"]

    datasets.accepted_days(datasets.file_days(lines_df)).explain()

    plan = capsys.readouterr().out
    assert "non_numeric_cells" in plan and "missing_cells" not in plan


def test_parse_cells_matches_per_cell_parsing(spark):
    # Synthetic data: valid numbers, plus malformed values that a plain cast would accept as numeric.
    prefixes = ["", " ", "+", "-", ".", "7", "7.", "0x1", "1e", "NA", "nan", "inf", "٧"]
    suffixes = [
        "",
        "5",
        ".5",
        ",5",
        "e999",
        "p3",
        "d",
        "D",
        "f",
        "F",
        " ",
        "\x00",
        "\x1f",
        "\u3000",
    ]
    cells = [None, *(prefix + suffix for prefix, suffix in product(prefixes, suffixes))]
    lines_df = spark.createDataFrame(
        list(product(cells, ["1", "1 ", None])), "a string, b string"
    )

    expected_cells = array(text.parse_cell("a"), text.parse_cell("b"))
    parsed_df = lines_df.withColumn("cells", text.parse_cells(["a", "b"]))

    assert parsed_df.filter(~col("cells").eqNullSafe(expected_cells)).collect() == []
    assert math.isnan(parsed_df.filter("a = '7d'").first().cells[0])
