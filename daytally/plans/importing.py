"""Validate, import and export daily datasets."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from daytally.errors import DataError
from daytally.operators import datasets
from daytally.operators.cleaning import clean
from daytally.sources import dataset_csv, files
from daytally.sources.scratch import materialize
from daytally.sources.store import Store, publish_table

IMPORTED_DAYS = "imported_days"
QUARANTINED_LINES = "quarantined_lines"
FILE_VALIDATION_RESULTS = "file_verdicts"


def validate_dataset(
    spark: SparkSession, dataset: str, report_folder: str, splittable: bool = False
) -> DataFrame:
    """Validate every user's file in a CSV dataset and write a validation report."""
    _, days_df = _read_dataset(spark, dataset, splittable)
    report_df = datasets.file_verdicts(days_df).select(*datasets.VALIDATION_COLUMNS)
    return publish_table(report_df, report_folder, "validation_report")


def import_dataset(
    spark: SparkSession, dataset: str, folder: str, splittable: bool = False
) -> DataFrame:
    """Read a CSV dataset and import its lines as :func:`import_lines` does."""
    return _overwrite_import(*_read_dataset(spark, dataset, splittable), folder)


def import_lines(lines_df: DataFrame, folder: str) -> DataFrame:
    """Write the accepted files as a cleaned daily table and quarantine rejected files unchanged.

    Tables from any previous import are overwritten.
    """
    return _overwrite_import(
        lines_df, materialize(datasets.file_days(lines_df)), folder
    )


def build_import_tables(
    lines_df: DataFrame, days_df: DataFrame
) -> dict[str, DataFrame]:
    """Build an import's output tables from the raw lines and their materialized ``file_days``."""
    validation_df = datasets.file_verdicts(days_df)
    return {
        IMPORTED_DAYS: clean(datasets.accepted_days(days_df)),
        QUARANTINED_LINES: datasets.get_rejected_lines(lines_df, validation_df),
        FILE_VALIDATION_RESULTS: validation_df,
    }


def export_dataset(days_df: DataFrame, target: str, overwrite: bool = False) -> str:
    """Write a daily table as CSV files under ``target``, and return the folder that holds them.

    Overwriting removes nothing: the files go to a new subfolder, which becomes the current one.
    """
    spark = days_df.sparkSession
    if files.exists(spark, target) and not overwrite:
        raise DataError(
            f"{target} exists already; ask for overwriting to replace its dataset"
        )
    store = Store(spark, target)
    subfolder = store.new_folder("csv")
    dataset_csv.write_daily_table(days_df, store.path(subfolder))
    store.publish({}, **{dataset_csv.CURRENT_FILES_TABLE: subfolder})
    return store.path(subfolder)


def _overwrite_import(
    lines_df: DataFrame, days_df: DataFrame, folder: str
) -> DataFrame:
    store = Store(lines_df.sparkSession, folder)
    store.publish(build_import_tables(lines_df, days_df))
    return store[IMPORTED_DAYS]


def _read_dataset(
    spark: SparkSession, dataset: str, splittable: bool
) -> tuple[DataFrame, DataFrame]:
    """Return a dataset's raw lines and ``file_days``, reading eagerly to fail fast on bad input."""
    with _translate_read_errors(dataset):
        lines_df = dataset_csv.read_lines(spark, dataset, splittable)
        days_df = materialize(datasets.file_days(lines_df))
    row_count, user_id_count = days_df.agg(count("*"), count("user_id")).first()
    if not row_count:
        raise DataError(f"the dataset at {dataset} is empty")
    if user_id_count < row_count:
        raise DataError(f"the dataset at {dataset} has lines without a valid user_id")
    return lines_df, days_df


@contextmanager
def _translate_read_errors(dataset: str) -> Iterator[None]:
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        raise DataError(
            f"the dataset at {dataset} has a file that cannot be read"
        ) from error
