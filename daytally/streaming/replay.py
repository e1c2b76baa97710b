"""Backfill a stream by replaying exported tables in batches, in arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from daytally.session import run_jobs_concurrently
from daytally.sources.dataset_csv import write_lines
from daytally.sources.export import Export, TableSource
from daytally.sources.schemas import FEEDS
from daytally.streaming.sink import catch_up

DEFAULT_NUM_BATCHES = 3

# Arrival timestamp column for each table.
ARRIVAL_TIME_COLUMNS = {
    "daily_records": "updated_at",
    "time_blocks": "created_at",
    "habit_records": "updated_at",
    **dict.fromkeys(FEEDS, "received_at"),
}

_QUANTILE_ACCURACY = 100


def replay_tables(
    writer: DataStreamWriter,
    source: TableSource,
    inbox: Export,
    names: Sequence[str],
    batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Append tables to the stream's input directory in batches, running the stream after each."""

    def split_table(name: str) -> list[DataFrame]:
        return split_into_batches(source[name], ARRIVAL_TIME_COLUMNS[name], batches)

    def write_batch(table_batch: tuple[str, DataFrame]) -> None:
        name, batch_df = table_batch
        batch_df.write.parquet(inbox.path(name), mode="append")

    for batch_dfs in zip(*run_jobs_concurrently(inbox.spark, split_table, names)):
        run_jobs_concurrently(inbox.spark, write_batch, zip(names, batch_dfs))
        catch_up(writer)


def replay_uploads(
    writer: DataStreamWriter,
    lines_df: DataFrame,
    upload_path: str,
    batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay uploaded lines as CSV files, keeping each user's lines in the same batch."""
    for batch_df in split_into_batches(lines_df, "user_id", batches):
        write_lines(batch_df, upload_path)
        catch_up(writer)


def split_into_batches(rows: DataFrame, column: str, batches: int) -> list[DataFrame]:
    """Split rows into similarly sized ranges of ``column``. Equal values share a batch."""
    probabilities = [index / batches for index in range(batches)]
    quantiles = percentile_approx(column, probabilities, _QUANTILE_ACCURACY).cast(
        "array<string>"
    )
    quantile_values = rows.agg(quantiles).first()[0] or [None] * batches
    bounds = [
        lit(value).cast(rows.schema[column].dataType) for value in quantile_values[1:]
    ]
    lower_filters = [lit(True), *(col(column) > bound for bound in bounds)]
    upper_filters = [*(col(column) <= bound for bound in bounds), lit(True)]
    return [
        rows.filter(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]
