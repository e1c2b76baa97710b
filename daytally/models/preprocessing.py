"""Imputation and scaling of model features, using statistics from the training rows only."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, floor, posexplode, sqrt, when

from daytally.functions.numeric import any_of, zero_if_null
from daytally.models.features import WEEKDAY, WEEKDAY_ONE_HOT_COLUMNS, require_columns
from daytally.models.splits import Timeline
from daytally.session import register_pickle_by_value
from daytally.sources.scratch import materialize

# Cleaned feature values lie between 0 and 1440, which bounds the number of buckets per feature.
BUCKETS_PER_UNIT = 100


@dataclass(frozen=True)
class FeatureStatistics:
    """A feature's median, and its mean and scale after median imputation."""

    median: float
    mean: float
    scale: float


@dataclass(frozen=True)
class Preprocessing:
    """Fitted statistics for building a feature matrix. Excludes features with no training values."""

    statistics: dict[str, FeatureStatistics]

    @property
    def matrix_columns(self) -> list[str]:
        return [*self.statistics, *WEEKDAY_ONE_HOT_COLUMNS]

    def restricted_to(self, inputs: Sequence[str]) -> Preprocessing:
        stats = self.statistics
        return Preprocessing({name: stats[name] for name in inputs if name in stats})

    def matrix(self, rows: DataFrame, scaled: bool) -> list[Column]:
        """Return the imputed, optionally standardised features, then the one-hot weekday columns."""
        require_columns(rows, [*self.statistics, WEEKDAY])
        exprs = []
        for name, stats in self.statistics.items():
            imputed = f"coalesce({name}, {stats.median!r}D)"
            standardised = f"({imputed} - {stats.mean!r}D) / {stats.scale!r}D"
            exprs.append(f"{standardised if scaled else imputed} as {name}")
        exprs += [
            f"int({WEEKDAY} <=> {day}) as {n}"
            for day, n in enumerate(WEEKDAY_ONE_HOT_COLUMNS)
        ]
        return [F.expr(expr) for expr in exprs]

    def to_json(self) -> dict[str, Any]:
        return {name: asdict(stats) for name, stats in self.statistics.items()}

    @classmethod
    def from_json(cls, content: dict[str, Any]) -> Preprocessing:
        return cls(
            {name: FeatureStatistics(**stats) for name, stats in content.items()}
        )


def fit_preprocessing(
    rows: DataFrame, inputs: Sequence[str], periods: Sequence[Timeline]
) -> list[Preprocessing]:
    """Fit the preprocessing for every training period in a single pass over the rows."""
    stats_by_period = [{} for _ in periods]
    for row in compute_feature_statistics(rows, inputs, periods).dropna().collect():
        statistics = FeatureStatistics(
            row.median_value, row.mean_value, row.scale_value
        )
        stats_by_period[row.period][row.feature_name] = statistics
    return [
        Preprocessing(statistics).restricted_to(inputs)
        for statistics in stats_by_period
    ]


def compute_feature_statistics(
    rows: DataFrame, inputs: Sequence[str], periods: Sequence[Timeline]
) -> DataFrame:
    """Compute the missing count, exact median, mean and scale per ``period`` index and feature.

    Spark's built-in exact median collects all distinct values of a column in one task. Here the
    counting is distributed, and only the narrow buckets that contain the median are sorted.
    """
    require_columns(rows, inputs)
    group_keys = ["period", "feature_name"]
    value = F.col("value")
    count = F.col("count")
    non_null_count = F.col("present")

    value_counts_df = materialize(_value_counts(rows, inputs, periods))
    frequencies_df = (
        value_counts_df.select(
            "feature_name", "value", posexplode("counts").alias("period", "count")
        )
        .where(count > 0)
        .withColumn("bucket", floor(value * BUCKETS_PER_UNIT))
    )

    feature_window = Window.partitionBy(*group_keys)
    preceding_window = feature_window.orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_count = F.sum(when(value.isNotNull(), count).otherwise(0))
    feature_aggs = {
        "rows": F.sum(F.sum(count)).over(feature_window),
        "present": F.sum(bucket_count).over(feature_window),
        "sum": F.sum(F.sum(value * count)).over(feature_window),
        "sum_of_squares": F.sum(F.sum(value * value * count)).over(feature_window),
        "varies": F.min(F.min(value)).over(feature_window)
        < F.max(F.max(value)).over(feature_window),
    }
    median_buckets_df = (
        frequencies_df.groupBy(*group_keys, "bucket")
        .agg(
            bucket_count.alias("in_bucket"),
            zero_if_null(F.sum(bucket_count).over(preceding_window)).alias("below"),
            *(agg.alias(name) for name, agg in feature_aggs.items()),
        )
        .where(_contains_median(F.col("below"), F.col("in_bucket")))
    )

    cumulative_window = Window.partitionBy(*group_keys, "bucket").orderBy("value")
    medians_df = (
        median_buckets_df.join(frequencies_df, [*group_keys, "bucket"], "left")
        .withColumn(
            "below", F.col("below") + F.sum(count).over(cumulative_window) - count
        )
        .groupBy(*group_keys, *feature_aggs)
        .agg(
            avg(when(_contains_median(F.col("below"), count), value)).alias(
                "median_value"
            )
        )
    )

    median = F.col("median_value")
    missing = F.col("rows") - non_null_count
    mean = (F.col("sum") + missing * median) / F.col("rows")
    variance = (F.col("sum_of_squares") + missing * median * median) / F.col(
        "rows"
    ) - mean * mean
    has_variance = F.col("varies") & (variance > 0)
    return medians_df.select(
        *group_keys,
        missing.alias("missing_count"),
        median,
        when(has_variance, mean).otherwise(median).alias("mean_value"),
        when(has_variance, sqrt(variance))
        .when(non_null_count > 0, 1.0)
        .alias("scale_value"),
    )


def pack_period_rows(
    rows: DataFrame, columns: Sequence[str], periods: Sequence[Timeline]
) -> DataFrame:
    """Pack each row that falls in any period into an array: the columns, then a 0/1 flag per period.

    Tasks read one array column much faster than separate columns. Unpack with :func:`line_matrix`.
    """
    period_flags = [period.covers() for period in periods]
    elements = (col.cast("double") for col in (*map(F.col, columns), *period_flags))
    return rows.where(any_of(period_flags)).select(array(*elements).alias("line"))


def line_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Unpack a :func:`pack_period_rows` batch to shape (columns + periods, rows), with NaN for null."""
    return np.ascontiguousarray(
        np.asarray(batch["line"].flatten()).reshape(len(batch), -1).T
    )


def _value_counts(
    rows: DataFrame, inputs: Sequence[str], periods: Sequence[Timeline]
) -> DataFrame:
    """Return per-period ``counts`` for each feature value, pre-aggregating each batch by column."""
    names = list(inputs)
    count_cols = [f"in_{i}" for i in range(len(periods))]

    def count_values(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matrix in map(line_matrix, batches):
            period_indices, feature_batches = [
                np.flatnonzero(mask) for mask in matrix[len(names) :]
            ], []
            for name, values in zip(names, matrix):
                encoded = pa.array(values, from_pandas=True).dictionary_encode("encode")
                codes, cardinality = encoded.indices.to_numpy(), len(encoded.dictionary)
                counts = (
                    np.bincount(codes[indices], minlength=cardinality)
                    for indices in period_indices
                )
                key_cols = {
                    "feature_name": pa.repeat(name, cardinality),
                    "value": encoded.dictionary,
                }
                feature_batches.append(
                    pa.record_batch(key_cols | dict(zip(count_cols, counts)))
                )
            yield from pa.Table.from_batches(
                feature_batches
            ).combine_chunks().to_batches()

    register_pickle_by_value()
    fields = [
        "feature_name string",
        "value double",
        *(f"{name} bigint" for name in count_cols),
    ]
    return (
        pack_period_rows(rows, inputs, periods)
        .mapInArrow(count_values, ", ".join(fields))
        .groupBy("feature_name", "value")
        .agg(array(*map(F.sum, count_cols)).alias("counts"))
    )


def _contains_median(offset: Column, size: Column) -> Column:
    """Return whether the ``size`` sorted values starting at ``offset`` include a median position."""
    return (F.col("present") / 2).between(offset, offset + size)
