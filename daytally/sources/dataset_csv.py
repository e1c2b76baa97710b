"""Read and write daily datasets as CSV files with a header and one row per user per day.

Input values are read as strings, because schema inference would hide errors from validation.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, monotonically_increasing_id
from pyspark.sql.types import StringType, StructField, StructType

from daytally.errors import DataError
from daytally.functions.numeric import significant_digits
from daytally.measures import DAY_KEY, MEASURES
from daytally.sources import files
from daytally.sources.store import Store

# Store property that points to the subdirectory holding an export's latest CSV files.
CURRENT_FILES_TABLE = "csv_files"

EXPORT_SIGNIFICANT_DIGITS = 4
LINE_COLUMNS = ["line_id", *DAY_KEY, *MEASURES]

# Quoted fields may contain newlines. Each file's header is validated against the schema.
_READ_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "enforceSchema": False,
}


def read_lines(spark: SparkSession, path: str, splittable: bool = False) -> DataFrame:
    """Read a CSV file or directory into the ``daily_imports`` schema.

    Columns are resolved by name. ``date`` is accepted as an alias for ``log_date``, and
    ``user_id`` may come from partition directories such as ``user_id=7``. If there is no
    ``line_id`` column, IDs are generated in file order. Empty fields, quoted or not, are treated
    as missing and read as null.

    By default each file is read by a single task, because quoted fields may contain newlines. If
    none do, set ``splittable`` to read large files in parallel.
    """
    if not files.exists(spark, path):
        raise DataError(f"there is no dataset at {path}")
    path = _resolve_current_path(spark, path)
    header = _read_header(spark, path)
    if not header:
        raise DataError(f"the dataset at {path} is empty")
    renames = {} if "log_date" in header else {"date": "log_date"}
    available_columns = {renames.get(name, name) for name in header}
    missing_columns = [
        name for name in (*DAY_KEY, *MEASURES) if name not in available_columns
    ]
    if missing_columns:
        raise DataError(
            f"the dataset at {path} lacks the columns {', '.join(missing_columns)}"
        )

    reader = spark.read.options(**_READ_OPTIONS).option("multiLine", not splittable)
    raw_df = reader.schema(_string_schema(header)).csv(path)
    if "line_id" not in header:
        raw_df = raw_df.withColumn("line_id", monotonically_increasing_id())
    return _select_line_columns(raw_df.withColumnsRenamed(renames))


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream CSV files from a directory. They must be in the :func:`write_lines` format."""
    files.make_folder(spark, path)
    reader = spark.readStream.options(**_READ_OPTIONS).schema(
        _string_schema(LINE_COLUMNS)
    )
    return _select_line_columns(reader.csv(path))


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Append uploaded lines to a directory as CSV, preserving the raw field values."""
    lines_df.select(*LINE_COLUMNS).write.csv(
        path,
        mode="append",
        header=True,
        escape='"',
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_daily_table(daily_df: DataFrame, path: str) -> None:
    """Write a daily table to a new directory, with four significant digits and nulls left empty."""
    rounded_df = daily_df.withColumn(
        "cells", significant_digits(array(*MEASURES), EXPORT_SIGNIFICANT_DIGITS)
    )
    measure_columns = (
        col("cells")[index].alias(name) for index, name in enumerate(MEASURES)
    )
    rounded_df.select(*DAY_KEY, *measure_columns).write.csv(
        path, header=True, lineSep="\n"
    )


def read_daily_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a daily table written by :func:`write_daily_table`."""
    schema = ", ".join(
        ["user_id bigint", "log_date date", *(f"{m} double" for m in MEASURES)]
    )
    path = _resolve_current_path(spark, path)
    return spark.read.csv(
        path, schema, header=True, enforceSchema=False, mode="FAILFAST"
    )


def _read_header(spark: SparkSession, path: str) -> list[str]:
    try:
        return spark.read.options(**_READ_OPTIONS).csv(path).columns
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return []


def _resolve_current_path(spark: SparkSession, path: str) -> str:
    store = Store(spark, path)
    subdir = store.properties.get(CURRENT_FILES_TABLE)
    return store.path(subdir) if subdir else path


def _string_schema(columns: list[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])


def _select_line_columns(raw_df: DataFrame) -> DataFrame:
    id_columns = (
        col(name).try_cast("bigint").alias(name) for name in ("line_id", "user_id")
    )
    return raw_df.select(*id_columns, "log_date", *MEASURES)
