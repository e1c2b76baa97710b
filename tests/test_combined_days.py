"""Tests for reading imported rows and merging them with logged days."""

from __future__ import annotations

from pyspark.sql.functions import lit

from daytally.measures import MEASURES, SCORE
from daytally.operators import datasets
from daytally.period import date_literal
from daytally.sources.export import Export
from tests.support.rows import days_ago, to_sorted_tuples, write_export


def create_imports_df(spark, folder, *age_score_pairs):
    rows = [
        {"log_date": str(days_ago(age)), SCORE: score} for age, score in age_score_pairs
    ]
    return Export(spark, write_export(folder, daily_imports=rows))["daily_imports"]


def test_logged_days_override_imported_days_with_single_shuffle(
    spark, tmp_path, capsys
):
    imports_df = create_imports_df(spark, tmp_path, (0, "10"), (1, "30"), (1, "20"))
    logged_columns = {
        "log_date": date_literal(days_ago(0)),
        **dict.fromkeys(MEASURES, lit(5.0)),
    }

    resolved_df = datasets.resolve_day_precedence(
        imports_df, spark.range(1, 2).toDF("user_id").withColumns(logged_columns)
    )

    resolved_df.explain()
    assert capsys.readouterr().out.partition("Union")[0].count("Exchange") == 1
    expected = [("file", 20, False), ("logged", 5, False)]
    assert to_sorted_tuples(resolved_df, "origin", SCORE, "left_out") == expected
