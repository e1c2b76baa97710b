"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from daytally.commands import checks
from daytally.commands.history import build_date_filter
from daytally.measures import MEASURES
from daytally.operators import spreading
from daytally.operators.daily import daily_table
from daytally.operators.datasets import column_quality, file_days
from daytally.operators.joins import join_skewed
from daytally.plans.daily_table import find_changed_days
from daytally.queries import LAST_30_DAYS, blocks, datasets, habits
from daytally.sources.export import Export, ScopedTables
from tests.support.rows import to_sorted_tuples, write_export


@pytest.fixture
def plan_of(capsys, setting):
    """Disable auto-broadcast joins and return a function that captures a physical plan."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.maxMetadataStringLength", "1000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def shuffle_keys(plan):
    keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    return sorted(re.sub(r"#\w+", "", key) for key in keys)


def test_daily_table_pushes_down_date_filter_and_prunes_text_columns(
    spark, sample, plan_of
):
    plan = plan_of(daily_table(Export(spark, sample), LAST_30_DAYS))

    assert plan.count("GreaterThanOrEqual(log_date,2026-09-01)") == 3
    assert not re.search("journal|task_name|note|description", plan)


def test_streaks_reuse_join_partitioning(spark, sample, plan_of):
    assert (
        shuffle_keys(plan_of(habits.habit_streak_runs(spark, sample)))
        == ["habit_id"] * 2
    )


def test_imports_are_scanned_once_and_aggregated_by_day_then_user(
    spark, sample, plan_of
):
    plan = plan_of(datasets.dataset_info(spark, sample))

    assert plan.count("FileScan") == 1
    assert shuffle_keys(plan) == ["user_id", "user_id, log_date"]


def test_skew_join_splits_hot_key_when_lookup_is_grouped_by_join_key(
    spark, plan_of, setting
):
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = spark.range(40_000, numPartitions=8).selectExpr(
        "id", "if(id % 9 > 0, 0, id) as key"
    )

    joined_df = join_skewed(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
    )

    assert len(joined_df.collect()) == 40_000
    assert "skew=true" in plan_of(joined_df)


def test_command_date_filter_is_pushed_down_to_scan(spark, sample, plan_of):
    commands_df = spark.sql(
        "values (date '2026-09-30'), (date '2026-01-02'), (null) as t(log_date)"
    )
    plan = plan_of(
        Export(spark, sample)["time_blocks"].filter(build_date_filter(commands_df))
    )
    for day in ("2026-01-02", "2026-09-30"):
        assert (
            f"And(GreaterThanOrEqual(log_date,{day}),LessThanOrEqual(log_date,{day}))"
            in plan
        )


def test_date_filter_stays_selective_with_thousands_of_outlier_dates(spark):
    outliers_df = spark.range(3_000).selectExpr(
        "date '0001-01-01' + int(id * 97) as log_date"
    )
    commands_df = outliers_df.union(
        spark.sql("values (date '2026-09-30'), (date '9999-12-31')")
    )
    history_df = spark.range(200).selectExpr("date '2026-09-30' - int(id) as log_date")

    date_filter = build_date_filter(commands_df)

    assert (
        commands_df.filter(~date_filter).isEmpty()
        and history_df.filter(date_filter).count() == 1
    )


def test_refresh_filters_sources_before_aggregating(spark, sample, plan_of):
    days_df = spark.sql(
        "values (1L, date '2026-09-29', true) as t(user_id, log_date, relogged)"
    )
    existing_df = spark.range(1, 9).selectExpr(
        "id as user_id",
        "date '2026-09-29' as log_date",
        *(f"0d as {name}" for name in MEASURES),
    )

    plan = plan_of(find_changed_days(Export(spark, sample), days_df, existing_df))

    assert plan.count("GreaterThanOrEqual(log_date,2026-09-29)") == 3
    assert plan.partition("partial_sum")[2].count("LeftSemi") >= 3


def test_scope_filters_are_pushed_down_to_scans(spark, sample, plan_of):
    plan = plan_of(
        habits.habit_stats(
            spark, ScopedTables(Export(spark, sample), user_id=7, habit_id=9)
        )
    )
    assert "EqualTo(user_id,7)" in plan and "EqualTo(habit_id,9)" in plan


@pytest.mark.parametrize(
    ("table", "step"),
    [
        ("habit_commands", checks.check_habit_commands),
        ("block_commands", checks.check_block_commands),
        ("daily_imports", file_days),
        ("daily_imports", column_quality),
    ],
)
def test_codegen_methods_stay_within_jit_size_limit(
    spark, sample, setting, capsys, table, step
):
    setting("spark.sql.adaptive.enabled", "false")
    step(Export(spark, sample)[table]).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= 8_000


def test_conflict_group_partitions_scale_with_block_count(
    spark, tmp_path, plan_of, monkeypatch
):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 2)
    folder = write_export(
        tmp_path, time_blocks=[{"start_time": "09:00", "end_time": "10:00"}] * 40
    )

    groups_df = blocks.block_conflict_groups(spark, folder)

    plan = plan_of(groups_df)
    assert re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan) == ["20", "20"]
    assert plan.rindex("HashAggregate") < plan.rindex("Exchange")
    assert to_sorted_tuples(groups_df, "group_id", "block_count", "excess_minutes") == [
        (1, 40, 39 * 60)
    ]
