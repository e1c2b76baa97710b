"""Tests for reading, importing, exporting and generating CSV datasets."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import avg, isnull, size

from daytally import DataError, Period
from daytally.measures import MEASURES, SCORE
from daytally.models import LINEAR, PLANNING, RETROSPECTIVE, metrics
from daytally.models.training import LabelledDays, fit_each_mode, predict_with_models
from daytally.operators import cleaning, synthetic
from daytally.operators.daily import daily_table
from daytally.plans import importing, preparing
from daytally.queries import TODAY, datasets
from daytally.sources import dataset_csv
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

HEADER = ",".join(["user_id", "log_date", *MEASURES])
CELLS = ",".join(["5"] * len(MEASURES))


def dataset(folder: Path, **files: str) -> str:
    folder.mkdir(parents=True)
    for name, text in files.items():
        (folder / f"{name}.csv").write_bytes(text.encode())
    return str(folder)


@pytest.mark.parametrize(
    ("files", "complaint"),
    [
        ({}, "is empty"),
        ({"a": ""}, "is empty"),
        ({"a": f"{HEADER}\n"}, "is empty"),
        ({"a": HEADER.replace(",mood_score", "")}, "lacks the columns mood_score"),
        ({"a": f"{HEADER}\nme,2026-01-01,{CELLS}\n"}, "valid user_id"),
        # The second file contains arbitrary bytes to simulate a corrupt upload.
        (
            {"a": f"{HEADER}\n1,2026-01-01,{CELLS}\n", "b": "\0\1garbage\n\2"},
            "read|lacks",
        ),
    ],
)
def test_rejects_invalid_dataset(spark, tmp_path, files, complaint):
    with pytest.raises(DataError, match=complaint):
        importing.validate_dataset(
            spark, dataset(tmp_path / "in", **files), str(tmp_path / "out")
        )


def test_rejects_missing_dataset(spark, tmp_path):
    with pytest.raises(DataError, match="no dataset"):
        importing.validate_dataset(
            spark, str(tmp_path / "nowhere"), str(tmp_path / "out")
        )


def test_reads_user_id_from_partition_directory(spark, tmp_path):
    csv_text = f"{','.join(MEASURES[::-1])},date,comment\r\n{CELLS},2026-1-5,fine\r\n"
    for user in (7, 8):
        dataset(tmp_path / "in" / f"user_id={user}", days=csv_text)

    days_df = importing.import_dataset(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )

    assert [
        (user, str(day), *rest) for user, day, *rest in to_sorted_tuples(days_df)
    ] == [(user, "2026-01-05", *[5.0] * len(MEASURES)) for user in (7, 8)]


def test_import_is_idempotent_and_quarantines_raw_rows(spark, messy, tmp_path):
    raw_df = Export(spark, messy)["daily_imports"]
    source = tmp_path / "in"
    target = tmp_path / "out"
    dataset_csv.write_lines(raw_df, str(source))
    for _ in range(2):
        days_df = importing.import_dataset(spark, str(source), str(target))

    assert_same_rows(days_df, run_reference_sql(messy, "dataset_import_clean"))
    status_by_user = {
        row["user_id"]: row["status"]
        for row in run_reference_sql(messy, "dataset_validate")
    }
    rejected_rows = [
        row | {"status": status_by_user[row["user_id"]]}
        for row in records(raw_df.replace("", None))
        if status_by_user[row["user_id"]] not in ("ok", "warnings")
    ]
    assert_same_rows(
        Store(spark, str(target))[importing.QUARANTINED_LINES], rejected_rows
    )


def test_splittable_read_returns_same_rows_across_partitions(
    spark, sample, tmp_path, setting
):
    raw_df = Export(spark, sample)["daily_imports"]
    single_line_df = raw_df.filter("concat_ws('', *) not rlike '[\\r\\n]'")
    dataset_csv.write_lines(single_line_df.coalesce(1), str(tmp_path))
    setting("spark.sql.files.maxPartitionBytes", "50000")

    split_df = dataset_csv.read_lines(spark, str(tmp_path), splittable=True)

    assert split_df.selectExpr("spark_partition_id()").distinct().count() > 3
    assert to_sorted_tuples(split_df) == to_sorted_tuples(
        dataset_csv.read_lines(spark, str(tmp_path))
    )


def test_export_requires_overwrite_to_replace_existing_dataset(spark, messy, tmp_path):
    days_df = daily_table(Export(spark, messy))
    target = str(tmp_path / "dataset")
    importing.export_dataset(days_df, target)
    with pytest.raises(DataError, match="exists already"):
        importing.export_dataset(days_df, target)

    output_path = importing.export_dataset(
        days_df.filter("user_id = 2"), target, overwrite=True
    )

    assert set(
        to_sorted_tuples(dataset_csv.read_daily_table(spark, target), "user_id")
    ) == {(2,)}
    assert set(to_sorted_tuples(dataset_csv.read_lines(spark, target), "user_id")) == {
        (2,)
    }
    for file in Path(output_path).glob("*.csv"):
        assert file.read_bytes().startswith(f"{HEADER}\n".encode())
        assert not set(file.read_bytes()) & set(b'\r"')


def test_selects_source_by_name_and_quarantines_rejected_files(spark, messy, tmp_path):
    export = Export(spark, messy)
    with pytest.raises(DataError, match="unknown source"):
        preparing.write_source_days(export, "cloud", str(tmp_path))

    import_users = set(to_sorted_tuples(export["daily_imports"], "user_id"))
    for source in (preparing.FILE, preparing.COMBINED):
        days_df = preparing.write_source_days(export, source, str(tmp_path / source))
        accepted_users = set(
            to_sorted_tuples(days_df.filter("origin = 'file'"), "user_id")
        )
        quarantine_df = Store(spark, str(tmp_path / source))[
            importing.QUARANTINED_LINES
        ]
        rejected_users = set(to_sorted_tuples(quarantine_df, "user_id"))
        assert accepted_users and rejected_users and not accepted_users & rejected_users
        assert accepted_users | rejected_users <= import_users


def test_fingerprint_changes_if_and_only_if_cleaned_days_change(spark, export):
    expected = run_reference_sql(
        export,
        """
        WITH merged AS (FROM @day_record_merge),
        old AS (WITH raw_days AS (FROM @daily_frame_extract) FROM @_inputs_of_raw_days),
        new AS (
            WITH daily_records AS (FROM merged), raw_days AS (FROM @daily_frame_extract)
            FROM @_inputs_of_raw_days
        ),
        sides AS (
            SELECT * EXCLUDE (side, rolling_7d_productivity), sum(side) AS found_in
            FROM (SELECT *, 1 AS side FROM old UNION ALL SELECT *, 2 FROM new)
            GROUP BY ALL
        )
        SELECT user_id, count(*) FILTER (found_in <> 2) AS rows_before,
            count(*) FILTER (found_in <> 1) AS rows_after, bool_or(found_in <> 3) AS changed
        FROM sides GROUP BY ALL
        """,
    )
    assert_same_rows(
        datasets.dataset_fingerprint(spark, export).select(*expected[0]), expected
    )


def test_fingerprint_distinguishes_null_from_zero_and_detects_moved_values(
    spark, tmp_path
):
    versions = [
        [{"sleep_hours": 0.0}, {}],
        [{"sleep_hours": -0.0, "journal": "does not count"}, {}],
        [{}, {}],
        [{"exercise_minutes": 0.0}, {}],
        [{}, {"sleep_hours": 0.0}],
        [{"sleep_hours": 0.0}],
    ]
    days = [
        day | {"user_id": user, "log_date": days_ago(age)}
        for user, version in enumerate(versions)
        for age, day in enumerate(version)
    ]
    result_df = datasets.dataset_fingerprint(
        spark, write_export(tmp_path, daily_records=days)
    )
    fingerprints = [
        digest
        for _, digest in to_sorted_tuples(result_df, "user_id", "fingerprint_before")
    ]

    assert fingerprints[0] == fingerprints[1]
    assert len(set(fingerprints)) == len(versions) - 1


def test_allocated_marks_cover_scheduled_habits_and_match_imported_rate(spark, sample):
    expected = run_reference_sql(
        sample,
        """
        SELECT user_id, log_date, habit_id, habits_completed / habits_planned AS rate
        FROM @dataset_import_clean JOIN habits USING (user_id)
        WHERE archived = 0 AND @scheduled(log_date) AND habits_planned > 0 AND rate IS NOT NULL
        """,
    )
    scheduled_counts = Counter(
        (row["user_id"], row["log_date"], row.pop("rate")) for row in expected
    )

    marks_df = datasets.plan_allocate_marks(spark, sample)

    assert expected
    assert_same_rows(marks_df.drop("completed"), expected)
    completed_counts = to_sorted_tuples(
        marks_df.groupBy("user_id", "log_date").sum("completed")
    )
    assert completed_counts == sorted(
        (user, day, round(rate * n))
        for (user, day, rate), n in scheduled_counts.items()
    )


@pytest.fixture(scope="module")
def generated(spark):
    users_df = spark.range(20).toDF("user_id")
    return synthetic.generate_days(users_df, Period(days_ago(499), TODAY), seed=7)


def test_generated_days_are_complete_valid_and_deterministic(spark, generated):
    regenerated_df = synthetic.generate_days(
        spark.range(3, 4).toDF("user_id"), Period(TODAY, TODAY), seed=7
    )

    assert generated.count() == 20 * 500
    assert cleaning.with_faults(generated).filter(size("faults") > 0).isEmpty()
    assert to_sorted_tuples(regenerated_df) == to_sorted_tuples(
        generated.filter(f"user_id = 3 and log_date = '{TODAY}'")
    )


def test_injects_nulls_at_configured_rates_and_preserves_complete_rows(generated):
    with_nulls_df = synthetic.with_missing_values(generated)
    [null_rates] = records(
        with_nulls_df.agg(*(avg(isnull(m).cast("int")).alias(m) for m in MEASURES))
    )

    assert null_rates == pytest.approx(
        {m: synthetic.MISSING_RATES.get(m, 0) for m in MEASURES}, rel=0.35
    )
    assert with_nulls_df.dropna().exceptAll(generated).isEmpty()


def test_generated_scores_are_learnable_and_retrospective_outperforms_planning(
    generated,
):
    data = LabelledDays.from_daily_table(synthetic.with_missing_values(generated))
    r2 = {
        mode: predict_with_models(data.held_out, models)
        .agg(*metrics.fit_metric_aggregates())
        .first()
        .r2
        for mode, models in fit_each_mode(data, [LINEAR]).items()
    }
    assert 0.5 < r2[PLANNING] < r2[RETROSPECTIVE] < 0.97
    assert 40 < generated.agg(avg(SCORE)).first()[0] < 65
