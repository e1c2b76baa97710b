"""Ordinary least squares, solved exactly from Gram matrices aggregated on the cluster.

The weekend flag, the one-hot weekday columns and the intercept are collinear. MLlib falls back to
an iterative solver for such singular systems; this module computes the exact minimum-norm solution.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.numeric import total
from daytally.measures import SCORE
from daytally.models.features import WEEKDAY, WEEKDAY_ONE_HOT_COLUMNS, require_columns
from daytally.models.preprocessing import Preprocessing, line_matrix, pack_period_rows
from daytally.models.splits import Timeline
from daytally.session import register_pickle_by_value
from daytally.sources import files

# Singular values below this fraction of the largest are rounding noise from collinear columns.
RANK_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LinearModel:
    """A linear model on standardised features. Prediction is a native column expression."""

    preprocessing: Preprocessing
    intercept: float
    coefficients: list[float]

    @classmethod
    def fit_each(
        cls, df: DataFrame, fit_specs: Sequence[tuple[Timeline, Preprocessing]]
    ) -> list[LinearModel]:
        """Fit one model per (training period, preprocessing) pair in one pass over the data."""
        gram_matrices = _compute_gram_matrices(df, fit_specs)
        return [
            cls._solve(gram, preprocessing)
            for gram, (_, preprocessing) in zip(gram_matrices, fit_specs)
        ]

    @classmethod
    def _solve(cls, gram: np.ndarray, preprocessing: Preprocessing) -> LinearModel:
        means = gram[0, 1:] / gram[0, 0]
        covariance = gram[1:, 1:] / gram[0, 0] - np.outer(means, means)
        weights = np.linalg.lstsq(
            covariance[:-1, :-1], covariance[:-1, -1], RANK_TOLERANCE
        )[0]
        return cls(
            preprocessing, float(means[-1] - means[:-1] @ weights), weights.tolist()
        )

    def with_prediction(self, df: DataFrame, output_col: str) -> DataFrame:
        feature_cols = self.preprocessing.matrix(df, scaled=True)
        terms = (
            col * weight
            for col, weight in zip(feature_cols, self.coefficients, strict=True)
        )
        return df.withColumn(output_col, total(terms) + self.intercept)

    def importances(self) -> dict[str, float]:
        """Return the absolute coefficient of each feature matrix column."""
        return dict(zip(self.preprocessing.matrix_columns, map(abs, self.coefficients)))

    def save(self, spark: SparkSession, folder: str) -> None:
        weights = dict(zip(self.preprocessing.matrix_columns, self.coefficients))
        content = {"intercept": self.intercept, "coefficients": weights}
        files.create_json(spark, f"{folder}/weights.json", content)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, preprocessing: Preprocessing
    ) -> LinearModel:
        content = files.read_json(spark, f"{folder}/weights.json")
        weights = [
            float(content["coefficients"][name])
            for name in preprocessing.matrix_columns
        ]
        return cls(preprocessing, float(content["intercept"]), weights)


def _compute_gram_matrices(
    df: DataFrame, fit_specs: Sequence[tuple[Timeline, Preprocessing]]
) -> list[np.ndarray]:
    """Compute the Gram matrix of the columns ``[1, *features, score]`` for each fit."""
    stats_per_fit = [preprocessing.to_json() for _, preprocessing in fit_specs]
    features = dict.fromkeys(name for fit_stats in stats_per_fit for name in fit_stats)
    column_names = [*features, WEEKDAY, SCORE]
    weekdays = range(len(WEEKDAY_ONE_HOT_COLUMNS))
    require_columns(df, [*features, WEEKDAY])

    def compute_flat_gram(
        columns: dict[str, np.ndarray], fit_stats: dict
    ) -> np.ndarray:
        vectors = [np.ones(len(columns[SCORE]))]
        for name, stats in fit_stats.items():
            imputed = np.where(np.isnan(columns[name]), stats["median"], columns[name])
            vectors.append((imputed - stats["mean"]) / stats["scale"])
        matrix = np.array(
            [*vectors, *(columns[WEEKDAY] == day for day in weekdays), columns[SCORE]]
        )
        return (matrix @ matrix.T).ravel()

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = 0
        for values in map(line_matrix, batches):
            train_sets = (
                dict(zip(column_names, values[:, mask > 0]))
                for mask in values[len(column_names) :]
            )
            sums += np.hstack(
                [compute_flat_gram(*args) for args in zip(train_sets, stats_per_fit)]
            )
        if np.ndim(sums):
            yield pa.record_batch({"cell": np.arange(len(sums)), "product": sums})

    register_pickle_by_value()
    packed_df = pack_period_rows(df, column_names, [period for period, _ in fit_specs])
    partial_sums_df = packed_df.mapInArrow(
        aggregate_partition, "cell bigint, product double"
    )
    cells = sorted(partial_sums_df.groupBy("cell").agg(F.sum("product")).collect())
    dims = np.array(
        [len(preprocessing.matrix_columns) + 2 for _, preprocessing in fit_specs]
    )
    flat_grams = np.split(
        np.array([product for _, product in cells]), np.cumsum(dims**2)
    )
    return [gram.reshape(dim, dim) for gram, dim in zip(flat_grams, dims)]
