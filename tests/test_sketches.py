"""Tests that approximate aggregates stay within their stated error bounds."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd

from daytally.measures import MEASURES, SCORE
from daytally.queries import datasets, features, reports
from tests.support.least_squares import split, training_set
from tests.support.rows import (
    run_reference_sql,
    records,
    to_sorted_tuples,
    write_export,
)


def assert_approx_quantile(estimate, values, quantile, rank_error):
    values = np.asarray(values, float)
    if not values.size:
        assert estimate is None
        return
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + rank_error) * values.size + 1
    assert (values > estimate).sum() <= (1 - quantile + rank_error) * values.size + 1


def assert_approx_distinct_count(estimate, values):
    assert abs(estimate - len(set(values))) <= max(2, 0.05 * len(set(values)))


def test_approx_weekly_population_is_within_error_bounds(spark, export):
    sql = """
        SELECT *, date_trunc('week', log_date)::DATE AS week
        FROM @daily_frame_extract WHERE log_date <= @today
    """
    daily_pdf = pd.DataFrame(run_reference_sql(export, sql))
    weekly_rows = records(reports.approx_weekly_population(spark, export))

    assert sorted(row["week_start"] for row in weekly_rows) == sorted(
        set(daily_pdf.week)
    )
    for row in weekly_rows:
        week_start = row["week_start"]
        week_pdf = daily_pdf[daily_pdf.week == week_start]
        four_week_pdf = daily_pdf[
            daily_pdf.week.between(week_start - timedelta(weeks=3), week_start)
        ]
        assert_approx_distinct_count(row["active_users"], week_pdf.user_id)
        assert_approx_distinct_count(row["active_users_4w"], four_week_pdf.user_id)
        assert row["scored_days"] == week_pdf[SCORE].count()
        for percentile in (10, 50, 90):
            assert_approx_quantile(
                row[f"score_p{percentile}"],
                week_pdf[SCORE].dropna(),
                percentile / 100,
                0.01,
            )


def test_approx_dataset_profile_is_within_error_bounds(spark, export):
    cells_pdf = pd.DataFrame(
        run_reference_sql(export, "FROM @_cells WHERE number IS NOT NULL")
    )
    profile = records(datasets.approx_dataset_profile(spark, export))

    assert sorted(row["measure_name"] for row in profile) == sorted(MEASURES)
    for row in profile:
        values = cells_pdf.number[cells_pdf.measure_name == row["measure_name"]]
        assert row["number_count"] == len(values)
        assert (row["min_value"], row["max_value"]) == (values.min(), values.max())
        assert_approx_distinct_count(row["distinct_values"], values)
        for percentile in (25, 50, 75):
            assert_approx_quantile(
                row[f"p{percentile}"], values, percentile / 100, 0.01
            )


def test_profile_includes_every_measure_for_empty_input(spark, tmp_path):
    profile = to_sorted_tuples(
        datasets.approx_dataset_profile(spark, write_export(tmp_path))
    )
    assert profile == [(name, 0, 0, *[None] * 5) for name in sorted(MEASURES)]


def test_approx_feature_medians_are_within_error_bounds(spark, export):
    train, _ = split(training_set(export))
    medians = records(features.approx_feature_medians(spark, export))

    assert len(medians) == 19
    for row in medians:
        values = train[row["feature_name"]].dropna().astype(float).round(9)
        estimate = row["approx_median"] and np.round(row["approx_median"], 9)
        assert row["value_count"] == len(values)
        assert_approx_quantile(estimate, values, 0.5, 0.001)
