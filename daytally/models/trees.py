"""Distributed training of the decision tree and random forest models.

The trees of a forest are independent, so it is trained as several sub-forests (``groves``) in
parallel. The sub-forests and their seeds do not depend on the row count. MLlib fits the single tree,
and any forest with more levels or bins than the ``forest`` module can aggregate in one pass.
"""

from __future__ import annotations

import math
import random
import threading
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, unwrap_udt

from daytally.errors import DataError
from daytally.functions.numeric import total
from daytally.measures import DAY_KEY, SCORE
from daytally.models import FOREST, SEED, TREE
from daytally.models.forest import MAX_BINS, MAX_DEPTH, Forest, SubForest, fit_forest
from daytally.models.preprocessing import Preprocessing
from daytally.session import MAX_CONCURRENT_JOBS, run_jobs_concurrently
from daytally.sources import files
from daytally.sources.scratch import materialize


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters of a tree model. Bootstrap sampling is used when there is more than one tree.

    Models shared across users choose each split from ``max_bins`` quantiles of a feature. Depth is
    capped so that model size does not grow with the row count; each level can double the nodes.
    """

    trees: int
    max_depth: int
    min_leaf_rows: int
    max_bins: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_depth <= 30 or self.max_bins < 2:
            raise DataError("trees need a depth of 0 to 30 and at least 2 bins")


TreeSettingsByModel = Mapping[str, TreeSettings]

TREE_SETTINGS: TreeSettingsByModel = {
    TREE: TreeSettings(trees=1, max_depth=6, min_leaf_rows=10, max_bins=256),
    FOREST: TreeSettings(trees=300, max_depth=7, min_leaf_rows=5, max_bins=32),
}

NUM_SUBFORESTS = 8

# Each task emits a histogram per tree node regardless of its row count, so avoid small partitions.
ROWS_PER_TASK = 100_000

# Limit concurrent fits across all folds and modes, as each caches its own binned copy of the rows.
_FIT_SEMAPHORE = threading.BoundedSemaphore(MAX_CONCURRENT_JOBS)

_FEATURES_COL = "_inputs"
_FOREST_FILE = "forest.json"


def override_forest_settings(
    depth: int | None = None, bins: int | None = None
) -> TreeSettingsByModel:
    """Return the default settings with the forest's depth or bin count overridden."""
    options = {"max_depth": depth, "max_bins": bins}
    overrides = {name: value for name, value in options.items() if value is not None}
    return {**TREE_SETTINGS, FOREST: replace(TREE_SETTINGS[FOREST], **overrides)}


def partition_training_rows(
    train_df: DataFrame, train_rows: int, preprocessings: Sequence[Preprocessing]
) -> list[DataFrame]:
    """Partition and sort training rows by key alone, since bootstrap sampling is per partition.

    The rows are shuffled and sorted once. Returns one DataFrame per preprocessing, for any tree model.
    """
    num_partitions = math.ceil(train_rows / ROWS_PER_TASK)
    sorted_df = train_df.repartition(num_partitions, *DAY_KEY).sortWithinPartitions(
        DAY_KEY
    )
    vectors = {
        f"{_FEATURES_COL}_{i}": _build_feature_vector(sorted_df, prep)
        for i, prep in enumerate(preprocessings)
    }
    features_df = materialize(sorted_df.withColumns(vectors).select(*vectors, SCORE))
    return [
        features_df.select(_alias_with_size_metadata(col(name), preprocessing), SCORE)
        for name, preprocessing in zip(vectors, preprocessings)
    ]


@dataclass(frozen=True)
class TreeModel:
    """An MLlib forest or single tree, fitted on imputed but unscaled features."""

    preprocessing: Preprocessing
    groves: list[RandomForestRegressionModel]

    @classmethod
    def fit(
        cls, train_df: DataFrame, settings: TreeSettings, preprocessing: Preprocessing
    ) -> TreeModel | ForestModel:
        """Fit on a DataFrame returned by :func:`partition_training_rows`."""
        within_limits = (
            0 < settings.max_depth <= MAX_DEPTH and settings.max_bins <= MAX_BINS
        )
        if settings.trees > 1 and within_limits:
            return ForestModel.fit(train_df, settings, preprocessing)

        def fit_subforest(
            estimator: RandomForestRegressor,
        ) -> RandomForestRegressionModel:
            with _FIT_SEMAPHORE:
                return estimator.fit(train_df)

        subforests = run_jobs_concurrently(
            train_df.sparkSession, fit_subforest, _build_subforest_estimators(settings)
        )
        return cls(preprocessing, subforests)

    @property
    def settings(self) -> TreeSettings:
        """The hyperparameters that the model was fitted with."""
        first = self.groves[0]
        num_trees = sum(subforest.getNumTrees for subforest in self.groves)
        return TreeSettings(
            num_trees,
            first.getMaxDepth(),
            first.getMinInstancesPerNode(),
            first.getMaxBins(),
        )

    def with_prediction(self, rows: DataFrame, column: str) -> DataFrame:
        """Add a column with the mean prediction of all trees."""
        scored_df = _with_feature_vector(rows, self.preprocessing)
        for subforest in self.groves:
            scored_df = subforest.transform(scored_df)
        weighted_preds = (
            col(subforest.getPredictionCol()) * subforest.getNumTrees
            for subforest in self.groves
        )
        num_trees = sum(subforest.getNumTrees for subforest in self.groves)
        return scored_df.select(
            *rows.columns, (total(weighted_preds) / num_trees).alias(column)
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total reduction in squared error."""
        gains = sum(
            subforest.featureImportances.toArray() * subforest.getNumTrees
            for subforest in self.groves
        )
        normalised = gains / (gains.sum() or 1)
        return dict(zip(self.preprocessing.matrix_columns, normalised.tolist()))

    def save(self, spark: SparkSession, folder: str) -> None:
        subforests = {
            f"grove_{i}": subforest for i, subforest in enumerate(self.groves)
        }

        def save_subforest(name: str) -> None:
            subforests[name].write().session(spark).save(f"{folder}/{name}")

        run_jobs_concurrently(spark, save_subforest, subforests)
        files.create_json(spark, f"{folder}/groves.json", list(subforests))

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, preprocessing: Preprocessing
    ) -> TreeModel | ForestModel:
        if _FOREST_FILE in files.list_names(spark, folder):
            return ForestModel.load(spark, folder, preprocessing)

        def load_subforest(name: str) -> RandomForestRegressionModel:
            return (
                RandomForestRegressionModel.read()
                .session(spark)
                .load(f"{folder}/{name}")
            )

        names = files.read_json(spark, f"{folder}/groves.json")
        return cls(preprocessing, run_jobs_concurrently(spark, load_subforest, names))


@dataclass(frozen=True)
class ForestModel:
    """A forest whose sub-forests were trained jointly. Has the same interface as :class:`TreeModel`."""

    preprocessing: Preprocessing
    settings: TreeSettings
    groves: list[SubForest]
    forest: Forest

    @classmethod
    def fit(
        cls, train_df: DataFrame, settings: TreeSettings, preprocessing: Preprocessing
    ) -> ForestModel:
        rows = train_df.select(unwrap_udt(_FEATURES_COL)["values"], SCORE).toDF(
            "inputs", "score"
        )
        subforests = _build_subforests(settings)
        hyperparams = settings.max_depth, settings.min_leaf_rows, settings.max_bins
        with _FIT_SEMAPHORE:
            return cls(
                preprocessing,
                settings,
                subforests,
                fit_forest(rows, subforests, *hyperparams),
            )

    def with_prediction(self, rows: DataFrame, column: str) -> DataFrame:
        """Add a column with the mean prediction of all trees."""
        feature_cols = self.preprocessing.matrix(rows, scaled=False)
        return rows.withColumn(
            column, self.forest.prediction(rows.sparkSession, feature_cols)
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total reduction in squared error."""
        columns = self.preprocessing.matrix_columns
        gains = self.forest.importances(len(columns))
        return dict(zip(columns, (gains / (gains.sum() or 1)).tolist()))

    def save(self, spark: SparkSession, folder: str) -> None:
        self.forest.save(spark, f"{folder}/trees")
        metadata = {"settings": asdict(self.settings), "groves": self.groves}
        files.create_json(spark, f"{folder}/{_FOREST_FILE}", metadata)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, preprocessing: Preprocessing
    ) -> ForestModel:
        metadata = files.read_json(spark, f"{folder}/{_FOREST_FILE}")
        settings = TreeSettings(**metadata["settings"])
        forest = Forest.load(spark, f"{folder}/trees", settings.trees)
        return cls(
            preprocessing,
            settings,
            [SubForest(*fields) for fields in metadata["groves"]],
            forest,
        )


def _build_subforests(settings: TreeSettings) -> list[SubForest]:
    num_subforests = min(settings.trees, NUM_SUBFORESTS)
    seeds = [SEED, *random.Random(SEED).sample(range(2**31), num_subforests - 1)]
    return [
        SubForest(seed, len(range(i, settings.trees, num_subforests)))
        for i, seed in enumerate(seeds)
    ]


def _build_subforest_estimators(settings: TreeSettings) -> list[RandomForestRegressor]:
    return [
        RandomForestRegressor(
            featuresCol=_FEATURES_COL,
            labelCol=SCORE,
            predictionCol=f"_grove_{i}",
            numTrees=num_trees,
            bootstrap=settings.trees > 1,
            featureSubsetStrategy="all",
            maxDepth=settings.max_depth,
            minInstancesPerNode=settings.min_leaf_rows,
            maxBins=settings.max_bins,
            seed=seed,
        )
        for i, (seed, num_trees) in enumerate(_build_subforests(settings))
    ]


def _with_feature_vector(rows: DataFrame, preprocessing: Preprocessing) -> DataFrame:
    return rows.select(
        "*",
        _alias_with_size_metadata(
            _build_feature_vector(rows, preprocessing), preprocessing
        ),
    )


def _build_feature_vector(rows: DataFrame, preprocessing: Preprocessing) -> Column:
    return array_to_vector(
        array(*preprocessing.matrix(rows, scaled=False)).cast("array<double>")
    )


def _alias_with_size_metadata(vector: Column, preprocessing: Preprocessing) -> Column:
    size_metadata = {"ml_attr": {"num_attrs": len(preprocessing.matrix_columns)}}
    return vector.alias(_FEATURES_COL, metadata=size_metadata)
