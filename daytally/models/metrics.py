"""Regression metrics and error analysis based on the ``actual`` and ``predicted`` columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
    width_bucket,
)

from daytally.functions.rules import first_matching_name

FIT_METRICS = ["mae", "rmse", "r2"]
RESIDUAL_METRICS = [
    "residual_mean",
    "residual_std",
    "within_5_points",
    "within_10_points",
]

NUM_LARGEST_ERRORS = 5
HISTOGRAM_BINS = 25


def residual() -> Column:
    """Return the actual score minus the predicted score."""
    return col("actual") - col("predicted")


def fit_metric_aggregates() -> list[Column]:
    """Return aggregates for ``FIT_METRICS``. R squared is null if the actual score is constant."""
    mse = avg(residual() ** 2)
    has_variance = F.min("actual") < F.max("actual")
    return [
        avg(F.abs(residual())).alias("mae"),
        sqrt(mse).alias("rmse"),
        when(has_variance, 1 - try_divide(mse, var_pop("actual"))).alias("r2"),
    ]


def error_summary(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the row count, ``FIT_METRICS`` and ``RESIDUAL_METRICS`` for each group."""
    within_tolerance_rates = (
        avg((F.abs(residual()) <= tolerance).cast("int")).alias(
            f"within_{tolerance}_points"
        )
        for tolerance in (5, 10)
    )
    return predictions.groupBy(*group_cols).agg(
        count("*").alias("n_test"),
        *fit_metric_aggregates(),
        avg(residual()).alias("residual_mean"),
        stddev_pop(residual()).alias("residual_std"),
        *within_tolerance_rates,
    )


def largest_error_order() -> list[Column]:
    """Return sort keys for descending absolute error, breaking ties by date and then user."""
    return [F.abs(residual()).desc(), col("log_date"), col("user_id")]


def largest_errors(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the five days with the largest absolute error in each group."""
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(*largest_error_order())
    )
    ranked_df = predictions.select(
        *group_cols, rank.alias("error_rank"), "log_date", "actual", "predicted"
    )
    return ranked_df.filter(col("error_rank") <= NUM_LARGEST_ERRORS)


def residual_histogram(predictions: DataFrame, group_col: str) -> DataFrame:
    """Compute an equal-width histogram of the residuals for each mode or model.

    Empty bins are included, and the last bin includes its upper edge. The broadcast side of the
    join has only one row per mode or model.
    """
    padding = when(F.min(residual()) == F.max(residual()), 0.5).otherwise(0.0)
    bounds_df = predictions.groupBy(group_col).agg(
        (F.min(residual()) - padding).alias("low"),
        (F.max(residual()) + padding).alias("high"),
    )
    low = col("low")
    high = col("high")
    bin_number = col("bin_number")
    residual_bin = least(
        width_bucket(residual(), low, high, HISTOGRAM_BINS), lit(HISTOGRAM_BINS)
    )
    binned_df = predictions.join(broadcast(bounds_df), group_col).withColumn(
        "bin_number", residual_bin
    )
    counts_df = binned_df.groupBy(group_col, "bin_number").count()

    def bin_edge(index: Column) -> Column:
        interpolated = low + (high - low) / HISTOGRAM_BINS * index
        return when(index == HISTOGRAM_BINS, high).otherwise(interpolated)

    return (
        bounds_df.withColumn(
            "bin_number", explode(sequence(lit(1), lit(HISTOGRAM_BINS)))
        )
        .join(counts_df, [group_col, "bin_number"], "left")
        .select(
            group_col,
            bin_number,
            bin_edge(bin_number - 1).alias("lower_edge"),
            bin_edge(bin_number).alias("upper_edge"),
            coalesce("count", lit(0)).alias("day_count"),
        )
    )


def select_simplest_model(errors: Mapping[str, Column], margin: float = 0.0) -> Column:
    """Return the name of the first model whose error is within a relative margin of the lowest."""
    threshold = least(*errors.values()) * (1 + margin)
    return first_matching_name(
        {name: error <= threshold for name, error in errors.items()}
    )
