"""Clean the measures of a daily table, count data quality faults, and fingerprint the result."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    equal_null,
    expr,
    lit,
    sha2,
    xxhash64,
)

from daytally.measures import MEASURE_RANGES, MEASURES, PLANNED_MEASURE_BY_ACTUAL, SCORE

FAULT_COUNT_COLUMNS = [
    "missing_cells",
    "non_numeric_cells",
    "out_of_range_cells",
    "inconsistent_pairs",
    "values_capped",
]


def clean(daily_df: DataFrame) -> DataFrame:
    """Set out-of-range measures to null, then cap completed values at their planned values.

    The order matters: a completed value is not capped if its planned value was set to null.
    """
    valid_columns = {
        name: expr(f"if({_in_range(name)}, {name}, null)") for name in MEASURES
    }
    capped_columns = {
        actual: expr(f"if({actual} > {planned}, {planned}, {actual})")
        for actual, planned in PLANNED_MEASURE_BY_ACTUAL.items()
    }
    return daily_df.withColumns(valid_columns).withColumns(capped_columns)


def cell_fault_conditions(measure: str) -> dict[str, str]:
    """Return a SQL condition for each of the ``FAULT_COUNT_COLUMNS`` that applies to a measure.

    The conditions expect uncleaned values, where NaN represents a non-numeric cell.
    """
    conditions = {
        "missing_cells": f"{measure} is null",
        "non_numeric_cells": f"isnan({measure})",
        "out_of_range_cells": f"not ({_in_range(measure)} or isnan({measure}))",
    }
    if planned := PLANNED_MEASURE_BY_ACTUAL.get(measure):
        exceeds_planned = f"{measure} > {planned}"
        conditions["inconsistent_pairs"] = f"{exceeds_planned} and not isnan({measure})"
        conditions["values_capped"] = (
            f"{exceeds_planned} and {_in_range(measure)} and {_in_range(planned)}"
        )
    return conditions


def with_fault_counts(daily_df: DataFrame) -> DataFrame:
    """Add the ``FAULT_COUNT_COLUMNS`` to each uncleaned row."""
    terms = defaultdict(list)
    for measure in MEASURES:
        for kind, condition in cell_fault_conditions(measure).items():
            terms[kind].append(f"if({condition}, 1, 0)")
    return daily_df.withColumns(
        {kind: expr(" + ".join(terms[kind])) for kind in FAULT_COUNT_COLUMNS}
    )


def with_faults(daily_df: DataFrame) -> DataFrame:
    """Add ``faults``, an array with the ``measure`` and ``kind`` of each fault in an uncleaned row."""
    fault_exprs = (
        f"if({condition}, struct('{measure}' as measure, '{kind}' as kind), null)"
        for measure in MEASURES
        for kind, condition in cell_fault_conditions(measure).items()
    )
    # The array expression runs interpreted, so skip it for valid rows with a code-generated check.
    valid_conditions = [
        *map(_in_range, MEASURES),
        *(
            f"{actual} <= {planned}"
            for actual, planned in PLANNED_MEASURE_BY_ACTUAL.items()
        ),
    ]
    array_expr = f"array_compact(array({', '.join(fault_exprs)}))"
    return daily_df.withColumn(
        "faults", expr(f"if({' and '.join(valid_conditions)}, array(), {array_expr})")
    )


def with_row_hash(daily_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Add ``row_hash``, two independent 64-bit hashes of a cleaned row's key and measures.

    Spark's hash skips nulls, so they are replaced with NaN, which never occurs in cleaned data.
    """
    values = [coalesce(col(name) + 0.0, lit(math.nan)) for name in MEASURES]
    hashes = array(*(xxhash64(lit(salt), *key_columns, *values) for salt in (1, 2)))
    return daily_df.withColumn("row_hash", hashes)


def fingerprint() -> Column:
    """Aggregate row hashes into a digest that is independent of row order and partitioning.

    Hashes are combined with XOR. Keys are unique, so no duplicate rows can cancel each other out.
    """
    xor_hashes = (bit_xor(col("row_hash")[index]) for index in (0, 1))
    return sha2(concat_ws(":", count("*"), *xor_hashes), 256)


def user_fingerprints(daily_df: DataFrame) -> DataFrame:
    """Return each user's ``days``, ``scored_days`` and ``fingerprint`` after cleaning."""
    aggregates = {
        "days": count("*"),
        "scored_days": count(SCORE),
        "fingerprint": fingerprint(),
    }
    by_user = with_row_hash(clean(daily_df), ["log_date"]).groupBy("user_id")
    return by_user.agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )


def compare_fingerprints(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Report whether the cleaned rows changed for each user in either of two daily tables."""

    def get_fingerprints(daily_df: DataFrame, suffix: str) -> DataFrame:
        fingerprints_df = user_fingerprints(daily_df).drop("scored_days")
        return fingerprints_df.toDF(
            "user_id", f"rows_{suffix}", f"fingerprint_{suffix}"
        )

    return (
        get_fingerprints(before_df, "before")
        .join(get_fingerprints(after_df, "after"), "user_id", "full")
        .fillna(0, ["rows_before", "rows_after"])
        .select(
            "user_id",
            "rows_before",
            "rows_after",
            "fingerprint_before",
            "fingerprint_after",
            (~equal_null("fingerprint_before", "fingerprint_after")).alias("changed"),
        )
    )


def _in_range(measure: str) -> str:
    low, high = MEASURE_RANGES[measure]
    return f"({measure} >= {low} and {measure} <= {high})"
