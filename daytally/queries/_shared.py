"""Setup helpers shared by several queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import isnotnull

from daytally.commands.records import merged_records
from daytally.measures import SCORE
from daytally.models.splits import TEST_FRACTION
from daytally.models.training import LabelledDays
from daytally.operators.daily import SOURCE_TABLES, daily_table
from daytally.plans.loading import link_store
from daytally.plans.training import train_models
from daytally.sources.export import Export, TableSource, open_tables
from daytally.sources.scratch import new_scratch_path
from daytally.sources.store import Store


def create_scratch_store(
    spark: SparkSession, folder: str, *table_names: str
) -> tuple[Store, Export]:
    """Create a scratch store from the given tables of an export; return the store and export."""
    export = Export(spark, folder)
    return link_store(export, new_scratch_path(spark, "store"), table_names), export


def merge_day_commands(tables: TableSource) -> TableSource:
    """Return the daily table's sources with the day commands merged into ``daily_records``."""
    merged_df = merged_records(tables["daily_records"], tables["day_commands"])
    return {name: tables[name] for name in SOURCE_TABLES} | {"daily_records": merged_df}


def load_scored_records(
    spark: SparkSession,
    folder: str,
    test_fraction: float = TEST_FRACTION,
    split_date: date | None = None,
) -> LabelledDays:
    """Load the scored days with their train/test split, which depends only on the daily records."""
    scored_df = open_tables(spark, folder)["daily_records"].filter(isnotnull(SCORE))
    return LabelledDays.of(scored_df, test_fraction, split_date)


def load_labelled_days(spark: SparkSession, folder: str) -> LabelledDays:
    """Load the scored days with their train/test split and all model features."""
    return LabelledDays.from_daily_table(daily_table(open_tables(spark, folder)))


def train_scratch_models(spark: SparkSession, folder: str, *modes: str) -> str:
    """Train models for the given modes on the logged days and return their output folder."""
    model_folder = new_scratch_path(spark, "models")
    train_models(spark, open_tables(spark, folder), model_folder, modes)
    return model_folder
