"""Overlap detection for stored time blocks, using a sweep line per day instead of a self-join.

Blocks are first aggregated to one row per distinct interval, so a day's window size is bounded by
the number of possible intervals rather than the number of blocks. Intervals are half-open, so
adjacent blocks do not overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    isnotnull,
    lead,
    lit,
    struct,
    when,
)

from daytally.functions.clock import format_clock_time
from daytally.measures import DAY_KEY
from daytally.operators.blocks import with_interval
from daytally.operators.joins import join_skewed
from daytally.operators.spreading import repartition_by_row_count
from daytally.sources.scratch import materialize

_INTERVAL_KEY = [*DAY_KEY, "start_minute", "end_minute"]


def find_overlapping_blocks(time_blocks: DataFrame) -> DataFrame:
    """Return each overlapping block with its overlap count and first conflicting block.

    Blocks are ordered by start time, then id. A block's first conflict is the first block still
    running when it starts. If that is the block itself, it is the first block that starts during it.
    """
    blocks_df = with_interval(time_blocks).select("block_id", *_INTERVAL_KEY)
    overlapping_df = materialize(
        join_skewed(
            blocks_df,
            _overlap_counts(_find_overlapping_intervals(blocks_df)),
            _INTERVAL_KEY,
        )
    )
    is_first_running = col("block_id") == col("first_running_id")

    later_blocks_df = overlapping_df.filter(~is_first_running).select(
        "block_id",
        *DAY_KEY,
        "overlap_count",
        col("first_running_id").alias("first_conflict_id"),
        lit(True).alias("starts_inside_earlier"),
    )
    first_conflict = F.min(when(~is_first_running, struct("start_minute", "block_id")))
    first_blocks_df = (
        overlapping_df.groupBy("first_running_id", *DAY_KEY)
        .agg(
            F.max(when(is_first_running, col("overlap_count"))).alias("overlap_count"),
            first_conflict["block_id"].alias("first_conflict_id"),
            lit(False).alias("starts_inside_earlier"),
        )
        .filter(isnotnull("overlap_count"))
        .withColumnRenamed("first_running_id", "block_id")
    )
    return later_blocks_df.unionByName(first_blocks_df)


def find_conflict_groups(time_blocks: DataFrame) -> DataFrame:
    """Return maximal groups of transitively overlapping blocks, with their overbooked minutes."""
    row_count = time_blocks.count()
    blocks_df = with_interval(time_blocks).select("block_id", *_INTERVAL_KEY)
    starts_df = (
        repartition_by_row_count(blocks_df, row_count, *DAY_KEY, "start_minute")
        .groupBy(*DAY_KEY, "start_minute")
        .agg(
            F.min("block_id").alias("block_id"),
            count("*").alias("block_count"),
            F.max("end_minute").alias("last_end"),
            F.sum(col("end_minute") - col("start_minute")).alias("minutes"),
        )
    )
    day_window = Window.partitionBy(*DAY_KEY).orderBy("start_minute")
    prev_max_end = F.max("last_end").over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_group_start = when(prev_max_end > col("start_minute"), None).otherwise(
        col("start_minute")
    )
    span_minutes = col("last_end") - col("group_start")
    return (
        repartition_by_row_count(starts_df, row_count, *DAY_KEY)
        .withColumn("opening", new_group_start)
        .withColumn("group_start", F.max("opening").over(day_window))
        .groupBy(*DAY_KEY, "group_start")
        .agg(
            F.min("block_id").alias("group_id"),
            F.sum("block_count").alias("block_count"),
            F.max("last_end").alias("last_end"),
            F.sum("minutes").alias("planned_minutes"),
        )
        .filter(col("block_count") > 1)
        .select(
            "group_id",
            *DAY_KEY,
            "block_count",
            format_clock_time("group_start").alias("start_time"),
            format_clock_time("last_end").alias("end_time"),
            "planned_minutes",
            (col("planned_minutes") - span_minutes).alias("excess_minutes"),
        )
    )


def _find_overlapping_intervals(blocks_df: DataFrame) -> DataFrame:
    """Return the distinct intervals that are shared by several blocks or overlap another interval."""
    day_window = Window.partitionBy(*DAY_KEY).orderBy("start_minute", "end_minute")
    prev_max_end = F.max("end_minute").over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    has_overlap = (
        (col("blocks") > 1)
        | (prev_max_end > col("start_minute"))
        | (lead("start_minute").over(day_window) < col("end_minute"))
    )
    return (
        blocks_df.groupBy(*_INTERVAL_KEY)
        .agg(count("*").alias("blocks"), F.min("block_id").alias("block_id"))
        .withColumn("contested", has_overlap)
        .filter("contested")
    )


def _overlap_counts(intervals_df: DataFrame) -> DataFrame:
    """Return each interval's per-block overlap count and the first block running at its start.

    A block overlaps those that start before it ends, except those that end at or before its start.
    Both counts are running totals over the day's start and end events, with ends first on ties.
    """
    events_df = intervals_df.withColumn("is_start", explode(lit([False, True])))
    is_start = col("is_start")
    sort_key = when(is_start, col("start_minute") * 2 + 1).otherwise(
        col("end_minute") * 2
    )
    day_window = Window.partitionBy(*DAY_KEY)
    asc_window = day_window.orderBy("moment")
    desc_window = day_window.orderBy(desc("moment"))
    ending_block = when(~is_start, struct("start_minute", "block_id"))
    running_totals_df = events_df.withColumn("moment", sort_key).withColumns(
        {
            "started": F.sum(when(is_start, col("blocks")).otherwise(0)).over(
                asc_window
            ),
            "ended": F.sum(when(is_start, 0).otherwise(col("blocks"))).over(asc_window),
            "first_running": F.min(ending_block).over(desc_window),
        }
    )
    overlaps_including_self = F.sum(
        when(is_start, -col("ended")).otherwise(col("started"))
    )
    return running_totals_df.groupBy(*_INTERVAL_KEY).agg(
        (overlaps_including_self - 1).alias("overlap_count"),
        F.max(when(is_start, col("first_running.block_id"))).alias("first_running_id"),
    )
