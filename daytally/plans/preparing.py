"""Build a validated, cleaned and labelled training table from the selected data source."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, inline, isnotnull, lit

from daytally.errors import DataError
from daytally.functions.numeric import in_range
from daytally.measures import DAY_KEY, MEASURES, SCORE
from daytally.models.features import (
    WEEKDAY_ONE_HOT_COLUMNS,
    get_numeric_features,
    with_features,
)
from daytally.models.preprocessing import fit_preprocessing
from daytally.models.training import LabelledDays
from daytally.operators import cleaning, daily, datasets
from daytally.operators.ordering import union_all
from daytally.plans.daily_table import logged_days
from daytally.plans.importing import IMPORTED_DAYS, QUARANTINED_LINES
from daytally.session import collect_all
from daytally.sources.export import TableSource
from daytally.sources.scratch import materialize, write_scratch_table
from daytally.sources.store import Store

LOGGED = "logged"
FILE = "file"
COMBINED = "combined"

# Minimum number of scored days required for training, per data source.
MIN_SCORED_DAYS = {LOGGED: 60, FILE: 30, COMBINED: 30}

_WARNING_LABELS = {
    "missing_cells": "missing",
    "out_of_range_cells": "out of range",
    "inconsistent_pairs": "above the planned value",
}


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows, with provenance and data cleaning metadata in ``notes``."""

    rows: DataFrame
    notes: dict[str, Any]


def source_days(tables: TableSource, source: str) -> DataFrame:
    """Return a source's daily table as stored: logged days, accepted uploads, or both."""
    _require_known_source(source)
    if source == LOGGED:
        return logged_days(tables)
    if source == FILE and IMPORTED_DAYS in tables:
        return tables[IMPORTED_DAYS]
    if source == FILE:
        return datasets.accepted_days(datasets.file_days(tables["daily_imports"]))
    resolved_df = datasets.resolve_day_precedence(
        tables["daily_imports"], logged_days(tables)
    )
    return datasets.combined_days(resolved_df).drop("origin")


def write_source_days(tables: TableSource, source: str, folder: str) -> DataFrame:
    """Write a source's daily table with each row's origin, and quarantine the excluded files."""
    _require_known_source(source)
    if source == COMBINED:
        lines_df = tables["daily_imports"]
        resolved_df = materialize(
            datasets.resolve_day_precedence(lines_df, logged_days(tables))
        )
        outputs = {
            "source_days": datasets.combined_days(resolved_df),
            QUARANTINED_LINES: datasets.get_excluded_lines(lines_df, resolved_df),
        }
    else:
        days_df = source_days(tables, source)
        outputs = {
            "source_days": days_df.select(
                *DAY_KEY, lit(source).alias("origin"), *MEASURES
            )
        }
    if source == FILE:
        lines_df = tables["daily_imports"]
        validation_df = datasets.file_verdicts(datasets.file_days(lines_df))
        outputs[QUARANTINED_LINES] = datasets.get_rejected_lines(
            lines_df, validation_df
        )
    store = Store(outputs["source_days"].sparkSession, folder)
    store.publish(outputs)
    return store["source_days"]


def prepare_training_set(tables: TableSource, source: str = LOGGED) -> TrainingSet:
    """Validate and clean a source, compute the features and filter to scored days."""
    cleaned_df = cleaning.clean(cleaning.with_faults(source_days(tables, source)))
    features_df = write_scratch_table(with_features(cleaned_df))
    summary_dfs = [
        cleaning.with_row_hash(features_df, DAY_KEY).agg(
            count("*"), count(SCORE), cleaning.fingerprint()
        ),
        features_df.select(inline("faults")).groupBy("measure", "kind").count(),
    ]
    [(rows_in, rows_out, fingerprint)], issue_counts = collect_all(summary_dfs)
    if rows_out < MIN_SCORED_DAYS[source]:
        min_days = MIN_SCORED_DAYS[source]
        raise DataError(
            f"the {source} source has {rows_out} scored days; training needs {min_days}"
        )
    metadata = {
        "source": source,
        "dataset_fingerprint": fingerprint,
        "cleaning": {
            "rows_in": rows_in,
            "rows_out": rows_out,
            "rows_dropped": rows_in - rows_out,
            "values_nulled": sum(
                n for _, kind, n in issue_counts if kind == "out_of_range_cells"
            ),
            "values_capped": sum(
                n for _, kind, n in issue_counts if kind == "values_capped"
            ),
        },
        "validation_warnings": [
            f"{measure}: {n} {_WARNING_LABELS[kind]}"
            for measure, kind, n in sorted(issue_counts)
            if kind in _WARNING_LABELS
        ],
    }
    return TrainingSet(features_df.drop("faults").filter(isnotnull(SCORE)), metadata)


def write_training_set(
    tables: TableSource, folder: str, source: str = LOGGED
) -> DataFrame:
    """Write the training table with its warnings, cleaning summary and fingerprint as metadata."""
    training_set = prepare_training_set(tables, source)
    store = Store(training_set.rows.sparkSession, folder)
    store.publish({"training_set": training_set.rows}, training_set=training_set.notes)
    return store["training_set"]


def build_standardised_matrix(data: LabelledDays, mode: str, folder: str) -> DataFrame:
    """Build a mode's feature matrix for all rows, scaled with statistics from the training split.

    The statistics are saved in ``folder``. A feature with no training values is null in every row.
    """
    features = get_numeric_features(mode)
    [preprocessor] = fit_preprocessing(data.rows, features, [data.split.train])
    Store(data.rows.sparkSession, folder).publish(
        {}, preprocessing=preprocessor.to_json()
    )
    null_cols = (
        lit(None).cast("double").alias(n)
        for n in features
        if n not in preprocessor.statistics
    )
    feature_cols = [*preprocessor.matrix(data.rows, scaled=True), *null_cols]
    return data.rows.select(*DAY_KEY, data.split.side(), *feature_cols, SCORE).select(
        *DAY_KEY, "split_name", *features, *WEEKDAY_ONE_HOT_COLUMNS, SCORE
    )


def check_training_readiness(tables: TableSource) -> DataFrame:
    """Count each user's scored days per source and flag whether they meet the training minimum."""
    contributions = [
        daily.record_contributions(tables["daily_records"]),
        daily.block_contributions(tables["time_blocks"]),
    ]
    lines_df = tables["daily_imports"]
    days_by_source = {
        LOGGED: tables["daily_records"],
        FILE: datasets.imported_days(lines_df),
        COMBINED: datasets.combined_days(
            datasets.resolve_day_precedence(
                lines_df, daily.sum_contributions(contributions).select(*DAY_KEY, SCORE)
            )
        ),
    }
    scored_df = union_all(
        days_df.filter(in_range(SCORE)).select("user_id", lit(source).alias("source"))
        for source, days_df in days_by_source.items()
    )
    counts_df = scored_df.groupBy("user_id").agg(
        *(
            count_if(col("source") == source).alias(f"{source}_days")
            for source in days_by_source
        )
    )
    ready_flags = {
        f"{name}_ready": col(f"{name}_days") >= n for name, n in MIN_SCORED_DAYS.items()
    }
    users_df = tables["app_users"].select("user_id")
    return (
        users_df.join(counts_df, "user_id", "left").fillna(0).withColumns(ready_flags)
    )


def _require_known_source(source: str) -> None:
    if source not in MIN_SCORED_DAYS:
        raise DataError(
            f"unknown source {source!r}; choose one of {', '.join(MIN_SCORED_DAYS)}"
        )
