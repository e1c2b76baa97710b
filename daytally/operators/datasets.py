"""Validate, import and profile uploaded daily datasets, and merge them with logged days.

A *file* is the set of all lines uploaded by one user. A file with structural faults is rejected
entirely; faults in individual values are fixed by cleaning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    expr,
    inline,
    isnan,
    isnotnull,
    lit,
    max_by,
    when,
)

from daytally.functions.numeric import any_of, in_range, total, zero_if_null
from daytally.functions.rules import first_matching_name
from daytally.functions.text import parse_cells, parse_date, trim_to_null
from daytally.measures import DAY_KEY, MEASURES, PLANNED_MEASURE_BY_ACTUAL, SCORE
from daytally.operators.cleaning import (
    FAULT_COUNT_COLUMNS,
    cell_fault_conditions,
    clean,
    with_fault_counts,
)
from daytally.operators.joins import join_skewed
from daytally.operators.ordering import union_all
from daytally.session import create_names_df

ACCEPTED_STATUSES = ["ok", "warnings"]

VALIDATION_COLUMNS = [
    "user_id",
    "status",
    "line_count",
    "bad_date_lines",
    "duplicate_dates",
    "missing_cells",
    "non_numeric_cells",
    "out_of_range_cells",
    "inconsistent_pairs",
    "usable_lines",
]

_MAX_LINE_NUMBER = 2**63 - 1


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse raw lines: invalid dates and missing cells become null, non-numeric cells NaN."""
    parsed_df = lines.withColumns(
        {"log_date": parse_date("log_date"), "cells": parse_cells(MEASURES)}
    )
    measure_columns = (
        col("cells")[index].alias(name) for index, name in enumerate(MEASURES)
    )
    return parsed_df.select("line_id", *DAY_KEY, *measure_columns)


def file_days(lines: DataFrame) -> DataFrame:
    """Aggregate line and fault counts per file and date; invalid dates are grouped into one row.

    The output per file is bounded by the number of calendar dates, regardless of file size. The
    measures are only meaningful for dates with a single line, which holds for all accepted files.
    """
    return (
        with_fault_counts(parse_lines(lines))
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("lines"),
            count_if(in_range(SCORE)).alias("usable_lines"),
            *(F.sum(name).alias(name) for name in FAULT_COUNT_COLUMNS),
            *(F.max(name).alias(name) for name in MEASURES),
        )
    )


def file_verdicts(file_days_df: DataFrame) -> DataFrame:
    """Compute each file's validation status and fault and repair counts from :func:`file_days`."""
    totals = (aggregate.alias(name) for name, aggregate in _file_aggregates().items())
    return file_days_df.groupBy("user_id").agg(*totals).withColumn("status", _status())


def accepted_days(file_days_df: DataFrame) -> DataFrame:
    """Return the accepted files from :func:`file_days` as an uncleaned daily table."""
    file_window = Window.partitionBy("user_id")
    totals = {
        name: aggregate.over(file_window)
        for name, aggregate in _file_aggregates().items()
    }
    is_rejected = any_of(_rejection_conditions().values())
    return (
        file_days_df.withColumns(totals)
        .filter(~is_rejected)
        .select(*DAY_KEY, *MEASURES)
    )


def imported_days(lines: DataFrame) -> DataFrame:
    """Return the lines of accepted files as a cleaned daily table."""
    return clean(accepted_days(file_days(lines)))


def get_rejected_lines(lines: DataFrame, validation_df: DataFrame) -> DataFrame:
    """Return the raw lines of rejected files with their file's status."""
    rejected_df = validation_df.filter(~_is_accepted()).select("user_id", "status")
    return join_skewed(lines, rejected_df, ["user_id"]).select(*lines.columns, "status")


def cleaning_summary(validation_df: DataFrame) -> DataFrame:
    """Summarize the effect of cleaning and then dropping unscored days on each accepted file."""
    return validation_df.filter(_is_accepted()).select(
        "user_id",
        col("line_count").alias("rows_in"),
        col("usable_lines").alias("rows_out"),
        (col("line_count") - col("usable_lines")).alias("rows_dropped"),
        col("out_of_range_cells").alias("values_nulled"),
        "values_capped",
    )


def find_date_faults(lines: DataFrame) -> DataFrame:
    """Return lines whose date is missing, invalid, or a duplicate of an earlier one in the file."""
    parsed_df = lines.select(
        "line_id",
        "user_id",
        col("log_date").alias("date_text"),
        parse_date("log_date").alias("parsed_date"),
    )
    has_text = trim_to_null("date_text").isNotNull()
    bad_dates_df = parsed_df.filter(col("parsed_date").isNull()).withColumn(
        "fault", when(has_text, "invalid").otherwise("missing")
    )
    duplicate_dates_df = (
        parsed_df.groupBy("user_id", "parsed_date")
        .agg(F.min("line_id").alias("first_line_id"), F.count("*").alias("lines"))
        .filter(col("lines") > 1)
    )
    duplicate_lines_df = (
        join_skewed(parsed_df, duplicate_dates_df, ["user_id", "parsed_date"])
        .filter(col("line_id") > col("first_line_id"))
        .withColumn("fault", lit("duplicate"))
    )
    return union_all([bad_dates_df, duplicate_lines_df]).select(
        "line_id", "user_id", "date_text", "fault", "parsed_date", "first_line_id"
    )


def column_quality(lines: DataFrame) -> DataFrame:
    """Count the faulty cells and affected users for each measure across all files."""
    kinds = [
        "missing_cells",
        "non_numeric_cells",
        "out_of_range_cells",
        "inconsistent_pairs",
    ]

    def build_fault_flags(measure: str) -> Column:
        flag_exprs = (
            f"{cell_fault_conditions(measure).get(kind, 'false')} as {kind}"
            for kind in kinds
        )
        return expr(f"struct('{measure}' as measure_name, {', '.join(flag_exprs)})")

    user_counts_df = (
        parse_lines(lines)
        .select("user_id", inline(array(*map(build_fault_flags, MEASURES))))
        .groupBy("measure_name", "user_id")
        .agg(
            F.count("*").alias("cells"), *(count_if(kind).alias(kind) for kind in kinds)
        )
    )
    cell_count, *fault_counts, above_planned = (
        zero_if_null(F.sum(name)) for name in ("cells", *kinds)
    )
    return (
        union_all(
            [
                user_counts_df,
                create_names_df(lines.sparkSession, MEASURES, "measure_name"),
            ]
        )
        .groupBy("measure_name")
        .agg(
            *(count.alias(kind) for count, kind in zip(fault_counts, kinds)),
            (cell_count - total(fault_counts)).alias("valid_cells"),
            when(
                col("measure_name").isin(*PLANNED_MEASURE_BY_ACTUAL), above_planned
            ).alias("above_planned"),
            count_if(total(map(col, kinds[1:])) > 0).alias("users_affected"),
        )
    )


def profile_measures(daily_df: DataFrame) -> DataFrame:
    """Compute summary statistics per user and measure, along with the user's date range."""
    statistics = (expr(f"""struct(
                '{name}' as measure_name,
                count({name}) as value_count,
                count(*) - count({name}) as missing_count,
                avg({name}) as mean_value,
                stddev_samp({name}) * int(min({name}) < max({name})) as std_value,
                min({name}) as min_value,
                max({name}) as max_value
            )""") for name in MEASURES)
    return (
        daily_df.groupBy("user_id")
        .agg(
            array(*statistics).alias("measures"),
            F.min("log_date").alias("first_date"),
            F.max("log_date").alias("last_date"),
        )
        .select("user_id", inline("measures"), "first_date", "last_date")
    )


def resolve_day_precedence(lines: DataFrame, logged_days: DataFrame) -> DataFrame:
    """Deduplicate by user and day, preferring the logged row and then the file's last line.

    ``left_out`` flags all file rows of users whose retained lines have an invalid date or a
    non-numeric cell. Faults in superseded lines are ignored.
    """
    latest_values = [
        F.max("line_id").alias("line_id"),
        *(max_by(n, "line_id").alias(n) for n in MEASURES),
    ]
    uploaded_df = parse_lines(lines).groupBy(*DAY_KEY).agg(*latest_values)
    candidates_df = union_all(
        [uploaded_df, logged_days.withColumn("line_id", lit(_MAX_LINE_NUMBER))]
    )
    # Rows per user are now bounded by the number of dates, so one shuffle by user serves all
    # remaining steps.
    resolved_df = (
        candidates_df.repartition("user_id").groupBy(*DAY_KEY).agg(*latest_values)
    )
    origin = when(col("line_id") == _MAX_LINE_NUMBER, "logged").otherwise("file")
    resolved_df = resolved_df.select(*DAY_KEY, origin.alias("origin"), *MEASURES)
    is_malformed = col("log_date").isNull() | any_of(map(isnan, MEASURES))
    in_malformed_file = bool_or(is_malformed).over(Window.partitionBy("user_id"))
    return resolved_df.withColumn(
        "left_out", in_malformed_file & (col("origin") == "file")
    )


def combined_days(resolved_df: DataFrame) -> DataFrame:
    """Return the uncleaned daily table from :func:`resolve_day_precedence`, with row origins."""
    return resolved_df.filter(~col("left_out")).drop("left_out")


def get_excluded_lines(lines: DataFrame, resolved_df: DataFrame) -> DataFrame:
    """Return all raw lines of files excluded by :func:`resolve_day_precedence`, with the reason."""
    reason = when(bool_or(col("log_date").isNull()), "bad_dates").otherwise(
        "non_numeric"
    )
    excluded_files_df = (
        resolved_df.filter("left_out").groupBy("user_id").agg(reason.alias("status"))
    )
    return join_skewed(lines, excluded_files_df, ["user_id"]).select(
        *lines.columns, "status"
    )


def _file_aggregates() -> dict[str, Column]:
    has_date = isnotnull("log_date")
    return {
        "line_count": F.sum("lines"),
        "bad_date_lines": F.sum(when(has_date, 0).otherwise(col("lines"))),
        "duplicate_dates": count_if(has_date & (col("lines") > 1)),
        **{name: F.sum(name) for name in (*FAULT_COUNT_COLUMNS, "usable_lines")},
    }


def _rejection_conditions() -> dict[str, Column]:
    return {
        "bad_dates": col("bad_date_lines") > 0,
        "duplicate_dates": col("duplicate_dates") > 0,
        "non_numeric": col("non_numeric_cells") > 0,
        "no_scores": col("usable_lines") == 0,
    }


def _status() -> Column:
    warning_count = total(
        map(col, ["missing_cells", "out_of_range_cells", "inconsistent_pairs"])
    )
    return first_matching_name(
        {**_rejection_conditions(), "warnings": warning_count > 0}, "ok"
    )


def _is_accepted() -> Column:
    return col("status").isin(ACCEPTED_STATUSES)
