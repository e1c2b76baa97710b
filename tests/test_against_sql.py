"""Check each query that has reference SQL against its DuckDB result."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from daytally import DataError
from daytally.queries import by_name, sql
from tests.support.rows import assert_same_rows, run_reference_sql, write_export

QUERIES = by_name()

QUERIES_REQUIRING_SCORED_DAYS = [
    "baseline_metrics",
    "chronological_split",
    "preprocessing_statistics",
    "time_series_folds",
    "training_set_prepare",
]
QUERIES_REQUIRING_IMPORT_LINES = ["dataset_import_clean", "dataset_validate"]


@pytest.fixture(scope="module")
def empty(tmp_path_factory) -> str:
    """Write an export with a single user and all other tables empty."""
    return write_export(tmp_path_factory.mktemp("empty"), app_users=[{}])


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected case, run concurrently because small queries leave cores idle."""

    def run_query(folder, name):
        return QUERIES[name](spark, folder).toArrow()

    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        item.callspec.params
        for item in selected_items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["name"]): pool.submit(
            run_query, request.getfixturevalue(case["tables"]), case["name"]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sql.load_statements())
@pytest.mark.parametrize("tables", ["sample", "messy"])
def test_query_matches_reference_sql(request, results, tables, name):
    expected = run_reference_sql(request.getfixturevalue(tables), name)
    result = results[tables, name].result()

    assert expected
    assert result.column_names == list(expected[0])
    assert_same_rows(result.to_pylist(), expected)


@pytest.mark.parametrize("name", sql.load_statements())
@pytest.mark.parametrize("tables", ["empty"])
def test_query_handles_empty_tables(empty, results, tables, name):
    future = results[tables, name]
    if name in QUERIES_REQUIRING_SCORED_DAYS + QUERIES_REQUIRING_IMPORT_LINES:
        with pytest.raises(DataError):
            future.result()
    elif name == "leakage_audit":
        assert future.result()["days_checked"].to_pylist() == [0] * 20
    else:
        assert_same_rows(future.result().to_pylist(), run_reference_sql(empty, name))


@pytest.mark.parametrize(
    "name",
    [
        "analytics_weekly",
        "daily_frame_refresh",
        "dataset_export_csv",
        "habit_history",
        "prediction_inputs",
        "stream_block_hours",
    ],
)
def test_query_does_not_depend_on_session_settings(spark, messy, setting, name):
    setting("spark.sql.session.timeZone", "Pacific/Auckland")
    setting("spark.sql.ansi.enabled", "false")
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.shuffle.partitions", "3")
    assert_same_rows(QUERIES[name](spark, messy), run_reference_sql(messy, name))
