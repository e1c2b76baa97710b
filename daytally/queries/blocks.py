"""Queries for time blocks, block totals and overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daytally.operators import blocks, overlaps
from daytally.period import ALL_TIME, Period
from daytally.sources.export import open_tables


def block_list(
    spark: SparkSession, folder: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return each user's blocks in agenda order.

    Blocks are numbered per user by date and start time, and include a duration and priority label.
    """
    return blocks.build_agenda(open_tables(spark, folder)["time_blocks"], period)


def block_stats(
    spark: SparkSession, folder: str, period: Period = ALL_TIME
) -> DataFrame:
    """Aggregate planned and completed block counts and hours per user.

    Includes overall totals, study and deep work totals, and a list of totals by category.
    Overlapping blocks are counted in full.
    """
    tables = open_tables(spark, folder)
    return blocks.user_totals(tables["app_users"], tables["time_blocks"], period)


def block_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored blocks that overlap other blocks.

    Commands that would create an overlap are rejected, but devices sharing an account can still
    store overlaps. Each row includes the block's overlap count and the first block it overlaps.
    """
    return overlaps.find_overlapping_blocks(open_tables(spark, folder)["time_blocks"])


def block_conflict_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return groups of overlapping blocks with their double-booked time.

    Transitively overlapping blocks form one group, which the user resolves as a single conflict.
    The excess minutes measure how much planned hours are overstated.
    """
    return overlaps.find_conflict_groups(open_tables(spark, folder)["time_blocks"])
