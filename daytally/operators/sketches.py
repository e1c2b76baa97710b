"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nanvl,
    percentile_approx,
    when,
    xxhash64,
)

from daytally.functions.schedule import week_start
from daytally.measures import DAY_KEY, MEASURES, SCORE
from daytally.operators.datasets import parse_lines
from daytally.operators.ordering import union_all
from daytally.period import Period
from daytally.session import create_names_df

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_PRECISION = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
QUANTILE_ACCURACY = 1_000
MEDIAN_ACCURACY = 2_500

TRAILING_WEEKS = 4


def weekly_population(
    daily_records: DataFrame, time_blocks: DataFrame, today: date
) -> DataFrame:
    """Estimate weekly and trailing four-week active users, along with weekly score percentiles.

    One HLL sketch is built per week, and the trailing count merges those sketches.
    """
    activity_df = union_all(
        [daily_records.select(*DAY_KEY, SCORE), time_blocks.select(*DAY_KEY)]
    )
    weekly_df = (
        activity_df.filter(Period(end=today).covers())
        .groupBy(week_start("log_date").alias("week"))
        .agg(
            hll_sketch_agg("user_id", DISTINCT_PRECISION).alias("users"),
            count(SCORE).alias("scored_days"),
            *_quantiles(SCORE, {"score_p10": 0.1, "score_p50": 0.5, "score_p90": 0.9}),
        )
    )

    def current_week_value(value: Column) -> Column:
        return F.max(when(col("weeks_later") == 0, value))

    metric_cols = ["scored_days", "score_p10", "score_p50", "score_p90"]
    return (
        weekly_df.withColumn("weeks_later", explode(lit(list(range(TRAILING_WEEKS)))))
        .groupBy(date_add("week", col("weeks_later") * 7).alias("week_start"))
        .agg(
            current_week_value(hll_sketch_estimate("users")).alias("active_users"),
            hll_sketch_estimate(hll_union_agg("users")).alias("active_users_4w"),
            *(current_week_value(col(name)).alias(name) for name in metric_cols),
        )
        .filter(col("active_users").isNotNull())
    )


def profile_raw_lines(lines_df: DataFrame) -> DataFrame:
    """Estimate each measure's quartiles and distinct count before cleaning, to spot wrong units."""
    value = col("value")
    value_hash = when(value.isNotNull(), xxhash64(value + 0.0))
    distinct_count = hll_sketch_estimate(hll_sketch_agg(value_hash, DISTINCT_PRECISION))
    return (
        _unpivot_columns(parse_lines(lines_df), MEASURES, "measure_name")
        .groupBy("measure_name")
        .agg(
            count(value).alias("number_count"),
            distinct_count.alias("distinct_values"),
            F.min(value).alias("min_value"),
            *_quantiles("value", {"p25": 0.25, "p50": 0.5, "p75": 0.75}),
            F.max(value).alias("max_value"),
        )
    )


def approximate_medians(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's approximate median and exact count, min and max in one pass."""
    return (
        _unpivot_columns(df, features, "feature_name")
        .groupBy("feature_name")
        .agg(
            count("value").alias("value_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            percentile_approx("value", 0.5, MEDIAN_ACCURACY).alias("approx_median"),
        )
    )


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], variable_col: str
) -> DataFrame:
    """Unpivot with NaN as null, adding a null row per column so every column is reported."""
    unpivoted_df = df.select(*(col(name).cast("double") for name in columns)).unpivot(
        [], list(columns), variable_col, "value"
    )
    names_df = create_names_df(df.sparkSession, columns, variable_col)
    return union_all(
        [unpivoted_df.withColumn("value", nanvl("value", lit(None))), names_df]
    )


def _quantiles(column: str, probabilities: dict[str, float]) -> list[Column]:
    estimates = percentile_approx(
        column, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]
