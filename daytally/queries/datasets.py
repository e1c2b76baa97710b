"""Queries that validate, import, profile and export CSV datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daytally.operators import cleaning, datasets, layout, sketches
from daytally.operators.daily import daily_table
from daytally.plans import importing, preparing
from daytally.queries._shared import merge_day_commands
from daytally.sources import dataset_csv
from daytally.sources.export import open_tables
from daytally.sources.scratch import new_scratch_path


def dataset_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation status and error counts of each user's file.

    A file is rejected if it has invalid dates, duplicate days, non-numeric cells or no scores.
    Issues that cleaning can fix only produce warnings.
    """
    report_folder = new_scratch_path(spark, "validation")
    return importing.validate_dataset(
        spark, _unpack_uploads(spark, folder), report_folder
    )


def dataset_import_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Import the accepted files as a typed and cleaned daily table.

    Out-of-range values are set to null, then completed values are capped at their planned values.
    Nothing is imputed. Rejected files are quarantined in full.
    """
    output_path = new_scratch_path(spark, "imports")
    return importing.import_dataset(spark, _unpack_uploads(spark, folder), output_path)


def dataset_info(spark: SparkSession, folder: str) -> DataFrame:
    """Return summary statistics for each measure of each accepted file, after cleaning.

    Used to inspect a dataset before training. Returns one row per user and measure, with the file's
    date range.
    """
    return datasets.profile_measures(
        datasets.imported_days(_read_import_lines(spark, folder))
    )


def dataset_column_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count invalid cells per measure across all files.

    A measure that is invalid for many users suggests a faulty export tool rather than typos.
    """
    return datasets.column_quality(_read_import_lines(spark, folder))


def dataset_date_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Return lines with a missing, invalid or duplicate date.

    These are the lines to fix in a rejected file. Each duplicate references the line where its date
    first appears.
    """
    return datasets.find_date_faults(_read_import_lines(spark, folder))


def dataset_cleaning_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the effect of cleaning on each accepted file.

    Counts the values that are nulled or capped, and the lines that are excluded from training
    because they have no score.
    """
    file_results = datasets.file_verdicts(
        datasets.file_days(_read_import_lines(spark, folder))
    )
    return datasets.cleaning_summary(file_results)


def approx_dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate quartiles and distinct counts for each measure, before cleaning.

    Profiles raw values because cleaning would hide wrong units, such as sleep in minutes, and
    coarse scales.
    """
    return sketches.profile_raw_lines(_read_import_lines(spark, folder))


def plan_layout_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Generate time blocks that sum to the hour totals of the imported days.

    Datasets contain only totals, so these are split into blocks of up to two hours, starting at
    08:00, for display in an agenda.
    """
    return layout.schedule_blocks(
        datasets.imported_days(_read_import_lines(spark, folder))
    )


def plan_allocate_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Generate habit records that match the completion rates of the imported days.

    Datasets do not record which habits were completed, so habits are sampled at random. The sample
    is deterministic across runs.
    """
    days = datasets.imported_days(_read_import_lines(spark, folder))
    return layout.allocate_marks(days, open_tables(spark, folder)["habits"])


def dataset_export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the daily table to CSV with four significant digits and read it back.

    The files use the upload format, so they can be imported elsewhere.
    """
    days = daily_table(open_tables(spark, folder))
    csv_path = importing.export_dataset(days, new_scratch_path(spark, "dataset"))
    return dataset_csv.read_daily_table(spark, csv_path)


def dataset_combine_sources(
    spark: SparkSession, folder: str, source: str = preparing.COMBINED
) -> DataFrame:
    """Merge uploaded and logged days, preferring the logged row when both have the same date.

    This gives a new user enough history for training. The preferred row is kept in full, and no
    cleaning is applied yet.
    """
    output_path = new_scratch_path(spark, "source")
    return preparing.write_source_days(open_tables(spark, folder), source, output_path)


def dataset_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether the pending day commands change each user's training data.

    The fingerprint covers the cleaned measures and ignores row order and journal entries, so it
    changes only when retraining could affect the model.
    """
    tables = open_tables(spark, folder)
    updated_days = daily_table(merge_day_commands(tables))
    return cleaning.compare_fingerprints(daily_table(tables), updated_days)


def _read_import_lines(spark: SparkSession, folder: str) -> DataFrame:
    return open_tables(spark, folder)["daily_imports"]


def _unpack_uploads(spark: SparkSession, folder: str) -> str:
    """Write the export's table of uploaded lines back to CSV files and return their folder."""
    csv_path = new_scratch_path(spark, "uploads")
    dataset_csv.write_lines(_read_import_lines(spark, folder), csv_path)
    return csv_path
