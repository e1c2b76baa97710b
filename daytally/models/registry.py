"""Saving and loading trained models.

A model folder holds one store per mode. Each training run is written to a new subfolder before a
new store version is published to point to it, so an interrupted run leaves the previous models in use.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from daytally.errors import ModelError
from daytally.models import BASELINE, CANDIDATES, LINEAR, SEED
from daytally.models.features import get_mode_features, get_numeric_features
from daytally.models.linear import LinearModel
from daytally.models.preprocessing import Preprocessing
from daytally.models.splits import Split
from daytally.models.training import Metrics, Model, TrainingResult
from daytally.models.trees import TreeModel
from daytally.session import run_jobs_concurrently
from daytally.sources import files
from daytally.sources.store import Store

_REQUIRED_KEYS = [
    "selected_model",
    "models",
    "features",
    "source",
    "split_date",
    "preprocessing",
]


@dataclass(frozen=True)
class SavedModels:
    """The latest training run for one mode. Candidate models are loaded on demand."""

    spark: SparkSession
    folder: str
    metadata: dict[str, Any]

    @property
    def selected(self) -> str:
        return self.metadata["selected_model"]

    @property
    def source(self) -> str:
        return self.metadata["source"]

    @property
    def split_date(self) -> date:
        return date.fromisoformat(self.metadata["split_date"])

    @property
    def typical_error(self) -> float | None:
        """The selected model's mean absolute error on the test set."""
        return self.test_figures(self.selected).get("mae")

    def test_figures(self, name: str) -> Metrics:
        """Return the test metrics of a candidate or the baseline, or an empty dict if not recorded."""
        if name == BASELINE:
            return self.metadata.get("baseline_mean_predictor", {})
        return self.metadata.get("test_metrics", {}).get(name, {})

    def model(self, name: str) -> Model:
        folder = f"{self.folder}/{name}"
        with _translate_read_errors(folder):
            preprocessing = Preprocessing.from_json(self.metadata["preprocessing"])
            preprocessing = preprocessing.restricted_to(
                get_numeric_features(self.metadata["mode"])
            )
            model_cls = LinearModel if name == LINEAR else TreeModel
            return model_cls.load(self.spark, folder, preprocessing)

    def all_models(self) -> dict[str, Model]:
        names = self.metadata["models"]
        return dict(zip(names, run_jobs_concurrently(self.spark, self.model, names)))


def save_training_result(
    spark: SparkSession,
    model_folder: str,
    result: TrainingResult,
    **extra_metadata: Any,
) -> None:
    """Save all candidate models from a full training run, along with their metrics."""
    save_models(
        spark,
        model_folder,
        result.mode,
        result.models,
        result.selected,
        result.split,
        cv={name: {"model": name, **result.cv[name]} for name in CANDIDATES},
        test_metrics={name: result.test[name] for name in CANDIDATES},
        baseline_mean_predictor=result.test[BASELINE],
        **extra_metadata,
    )


def save_models(
    spark: SparkSession,
    model_folder: str,
    mode: str,
    models: Mapping[str, Model],
    selected: str,
    split: Split,
    source: str,
    **extra_metadata: Any,
) -> None:
    """Save models that share the same preprocessing and publish them as the mode's current run."""
    store = _open_model_store(spark, model_folder, mode)
    run = store.new_folder("runs")
    folder = store.path(run)
    run_jobs_concurrently(
        spark, lambda name: models[name].save(spark, f"{folder}/{name}"), models
    )

    preprocessing = models[selected].preprocessing
    metadata = {
        "mode": mode,
        "selected_model": selected,
        "models": list(models),
        "features": get_mode_features(mode),
        "features_without_values": [
            name
            for name in get_numeric_features(mode)
            if name not in preprocessing.statistics
        ],
        "source": source,
        "split_date": split.held_out.first,
        "train_period": [split.train.first, split.train.last],
        "test_period": [split.held_out.first, split.held_out.last],
        "n_train": split.train.rows,
        "n_test": split.held_out.rows,
        **extra_metadata,
        "preprocessing": preprocessing.to_json(),
        "tree_settings": {
            name: asdict(model.settings)
            for name, model in models.items()
            if name != LINEAR
        },
        "seed": SEED,
        "spark_version": spark.version,
        "trained_at": datetime.now(UTC).isoformat(timespec="seconds"),
    }
    files.create_json(spark, f"{folder}/metadata.json", metadata)
    store.publish({}, current_run=run)


def load_models(spark: SparkSession, model_folder: str, mode: str) -> SavedModels:
    """Load the mode's current run. Raise ``ModelError`` if it is missing, corrupt or incompatible."""
    with _translate_read_errors(f"{model_folder}/{mode}"):
        store = _open_model_store(spark, model_folder, mode)
        if not store.version:
            raise ModelError(f"no {mode} model has been trained in {model_folder}")
        folder = store.path(store.properties["current_run"])
        metadata = dict(files.read_json(spark, f"{folder}/metadata.json"))

    if metadata.get("mode") != mode:
        raise ModelError(
            f"{folder} holds a {metadata.get('mode')} model, not a {mode} one"
        )
    missing = [key for key in _REQUIRED_KEYS if metadata.get(key) is None]
    if not missing:
        expected_models = {metadata["selected_model"], *metadata["models"]}
        missing = sorted(expected_models - set(files.list_names(spark, folder)))
    if missing:
        raise ModelError(
            f"the model in {folder} is incomplete: it lacks {', '.join(missing)}"
        )
    if metadata["features"] != get_mode_features(mode):
        raise ModelError(
            f"the model in {folder} was trained on other inputs; train it again"
        )
    return SavedModels(spark, folder, metadata)


def load_trained_models(
    spark: SparkSession, model_folder: str, modes: Sequence[str]
) -> list[SavedModels]:
    """Load the models for each mode that has been trained. Raise ``ModelError`` if none has."""
    trained_modes = [
        mode for mode in modes if _open_model_store(spark, model_folder, mode).version
    ]
    if not trained_modes:
        raise ModelError(
            f"no {' or '.join(modes)} model has been trained in {model_folder}"
        )
    return [load_models(spark, model_folder, mode) for mode in trained_modes]


def _open_model_store(spark: SparkSession, model_folder: str, mode: str) -> Store:
    return Store(spark, f"{model_folder}/{mode}")


@contextmanager
def _translate_read_errors(folder: str) -> Iterator[None]:
    try:
        yield
    except (Py4JJavaError, PySparkException, KeyError, TypeError, ValueError) as error:
        raise ModelError(f"the model in {folder} is corrupt; train it again") from error
