"""Streaming ingestion of uploaded datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import DataStreamWriter

from daytally.operators import datasets
from daytally.operators.ordering import union_all
from daytally.plans.importing import (
    IMPORTED_DAYS,
    QUARANTINED_LINES,
    FILE_VALIDATION_RESULTS,
    build_import_tables,
)
from daytally.sources.dataset_csv import stream_lines
from daytally.sources.scratch import materialize
from daytally.sources.store import Append, TableChange, Store
from daytally.streaming.sink import create_store_writer


def upload_stream(
    spark: SparkSession, upload_path: str, store_path: str
) -> DataStreamWriter:
    """Validate each new CSV file, then store its cleaned rows or quarantine the entire file.

    All lines for a user must arrive in the same micro-batch, which holds if they are in one file.
    """

    def build_changes(lines_df: DataFrame, _: Store) -> dict[str, TableChange]:
        tables = build_import_tables(
            lines_df, materialize(datasets.file_days(lines_df))
        )
        return {name: Append(df) for name, df in tables.items()}

    return create_store_writer(
        stream_lines(spark, upload_path), store_path, build_changes
    )


def build_ingest_report(store: Store) -> DataFrame:
    """Return each user's file status, stored and quarantined row counts, and imported date range."""
    combined_df = union_all(
        [
            store[FILE_VALIDATION_RESULTS].select("user_id", "status"),
            store[IMPORTED_DAYS].select("user_id", "log_date"),
            store[QUARANTINED_LINES].select("user_id", lit(True).alias("quarantined")),
        ]
    )
    return combined_df.groupBy("user_id").agg(
        F.max("status").alias("status"),
        count("log_date").alias("rows_stored"),
        count("quarantined").alias("rows_quarantined"),
        F.min("log_date").alias("first_date"),
        F.max("log_date").alias("last_date"),
    )
