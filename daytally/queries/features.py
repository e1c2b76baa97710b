"""Feature engineering queries, from logged days to the feature matrix."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daytally.measures import DAY_KEY
from daytally.models import PLANNING, RETROSPECTIVE, diagnostics
from daytally.models.features import build_labelled_rows, get_numeric_features
from daytally.models.preprocessing import compute_feature_statistics
from daytally.models.splits import TEST_FRACTION
from daytally.operators import sketches
from daytally.operators.daily import daily_table
from daytally.period import Period, date_literal
from daytally.plans import preparing
from daytally.queries._shared import load_labelled_days, load_scored_records
from daytally.session import create_small_df
from daytally.sources.export import open_tables
from daytally.sources.scratch import new_scratch_path, write_scratch_table

_FOLD_SCHEMA = (
    "fold_number int, train_start date, train_end date, validation_start date, "
    "validation_end date, train_rows bigint, validation_rows bigint"
)


def training_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Report which sources give each user enough labelled days for training.

    The minimum is 60 for logged days alone, and 30 for uploads alone or combined with logged days.
    """
    return preparing.check_training_readiness(open_tables(spark, folder))


def training_set_prepare(spark: SparkSession, folder: str) -> DataFrame:
    """Build the training set of cleaned, labelled days with calendar, ratio and lag features.

    Unlabelled days are dropped last, so they still contribute to the lag features of later days.
    """
    output_path = new_scratch_path(spark, "training")
    return preparing.write_training_set(open_tables(spark, folder), output_path)


def chronological_split(
    spark: SparkSession,
    folder: str,
    test_fraction: float = TEST_FRACTION,
    at: date | None = None,
) -> DataFrame:
    """Assign each labelled day to the train or test set, by a fraction of dates or at a given date.

    Adjacent days are correlated, so a random split would cause data leakage. All users share one
    split date.
    """
    data = load_scored_records(spark, folder, test_fraction, at)
    split_date = date_literal(at or data.split.held_out.first)
    return data.rows.select(*DAY_KEY, data.split.side(), split_date.alias("split_date"))


def time_series_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date ranges and row counts of the cross-validation folds.

    Each of the five expanding-window folds validates on a contiguous range of training dates and
    fits on all earlier dates.
    """
    folds = (
        {
            "fold_number": fold_number,
            "train_start": fold.train.first,
            "train_end": fold.train.last,
            "validation_start": fold.held_out.first,
            "validation_end": fold.held_out.last,
            "train_rows": fold.train.rows,
            "validation_rows": fold.held_out.rows,
        }
        for fold_number, fold in enumerate(
            load_scored_records(spark, folder).split.folds(), start=1
        )
    )
    return create_small_df(spark, folds, _FOLD_SCHEMA)


def preprocessing_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact median, mean and scale of each numeric feature on the training set.

    Test rows are excluded. Mean and scale are computed after median imputation.
    """
    train_range = load_scored_records(spark, folder).split.train
    days = daily_table(open_tables(spark, folder), Period(end=train_range.last))
    train_df = write_scratch_table(build_labelled_rows(days))
    return compute_feature_statistics(
        train_df, get_numeric_features(RETROSPECTIVE), [train_range]
    ).select(
        "feature_name",
        col("feature_name").isin(get_numeric_features(PLANNING)).alias("in_planning"),
        "missing_count",
        "median_value",
        "mean_value",
        "scale_value",
    )


def approx_feature_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the approximate median of each numeric feature on the training set.

    Uses a single-pass sketch to quickly profile training sets that are too large for exact medians.
    """
    train_range = load_scored_records(spark, folder).split.train
    train_df = build_labelled_rows(
        daily_table(open_tables(spark, folder), Period(end=train_range.last))
    )
    return sketches.approximate_medians(train_df, get_numeric_features(RETROSPECTIVE))


def model_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the imputed and standardised planning features of every labelled day.

    This is the linear model's feature matrix, with the weekday one-hot encoded as seven columns.
    Test rows are scaled with the training set statistics.
    """
    data = load_labelled_days(spark, folder)
    return preparing.build_standardised_matrix(
        data, PLANNING, new_scratch_path(spark, "matrix")
    )


def leakage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each feature changes when same-day outcomes are masked.

    A planning feature that changes would leak the outcome into its forecast, so every planning
    count must be 0. The audit uses each user's latest labelled day.
    """
    return diagnostics.leakage_audit(daily_table(open_tables(spark, folder)))
