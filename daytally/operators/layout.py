"""Disaggregate imported daily totals into daily records, time blocks and habit records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    rint,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from daytally.functions.clock import MINUTES_PER_DAY, format_clock_time
from daytally.functions.numeric import all_of, any_of, zero_if_null
from daytally.functions.rules import first_matching_name
from daytally.functions.schedule import is_scheduled
from daytally.measures import DAY_KEY, RECORD_MEASURE_TYPES
from daytally.operators.blocks import MINUTE_TO_HOUR_COLUMNS
from daytally.operators.habits import active
from daytally.operators.joins import join_skewed
from daytally.operators.ordering import with_group_row_number
from daytally.sources.scratch import write_scratch_table

# Scheduling parameters for generated blocks, in minutes.
DAY_START_MINUTE = 8 * 60
DAY_END_MINUTE = 23 * 60 + 45
MAX_BLOCK_MINUTES = 120
BREAK_MINUTES = 15


def to_daily_records(daily_df: DataFrame) -> DataFrame:
    """Convert self-reported measures to the daily record schema, rounding the integer columns."""
    measure_columns = (
        (rint(name).cast(data_type) if data_type == "int" else col(name)).alias(name)
        for name, data_type in RECORD_MEASURE_TYPES.items()
    )
    return daily_df.select(*DAY_KEY, *measure_columns)


def schedule_blocks(daily_df: DataFrame) -> DataFrame:
    """Split each day's planned hours into consecutive blocks: study, deep work, then other work.

    Within a category, a block is completed if the completed time remaining after earlier blocks
    covers at least half of it. Blocks that end after ``DAY_END_MINUTE`` are dropped. Positions
    and flags are computed arithmetically from the totals, so no shuffle is needed.
    """
    minutes_df = daily_df.dropna(subset=list(MINUTE_TO_HOUR_COLUMNS.values())).select(
        *DAY_KEY,
        *(
            _hours_to_minutes(hours).alias(name)
            for name, hours in MINUTE_TO_HOUR_COLUMNS.items()
        ),
    )
    planned = col("planned")
    completed = col("done")
    block_index = col("piece")
    duration = least(planned - block_index * MAX_BLOCK_MINUTES, lit(MAX_BLOCK_MINUTES))
    blocks_before = col("blocks_before") + block_index
    start = (
        DAY_START_MINUTE
        + col("minutes_before")
        + block_index * MAX_BLOCK_MINUTES
        + blocks_before * BREAK_MINUTES
    )
    completed_blocks_before = least(
        block_index, floor(completed / MAX_BLOCK_MINUTES + 0.5)
    )
    is_completed = (
        completed - completed_blocks_before * MAX_BLOCK_MINUTES
    ) * 2 >= duration
    return (
        minutes_df.select(*DAY_KEY, inline(_category_segments()))
        .filter(planned > 0)
        .withColumn("piece", explode(sequence(lit(0), _block_count(planned) - 1)))
        .filter(start + duration <= DAY_END_MINUTE)
        .select(
            *DAY_KEY,
            (blocks_before + 1).cast("int").alias("block_number"),
            format_clock_time(start).alias("start_time"),
            format_clock_time(start + duration).alias("end_time"),
            "category",
            _priority(),
            is_completed.cast("int").alias("completed"),
        )
    )


def with_storable_minutes(daily_df: DataFrame) -> DataFrame:
    """Add each day's six minute totals, and a ``reason`` if they cannot be stored as blocks.

    Hours not attributed to a category count as other work. A day whose hours are all null gets no
    blocks, like any unplanned day. Any other day with a null overall total is rejected, because
    generating blocks would require imputing it.
    """
    minutes = {
        name: _hours_to_minutes(hours) for name, hours in MINUTE_TO_HOUR_COLUMNS.items()
    }
    is_unplanned = all_of(value.isNull() for value in minutes.values())
    has_null_total = (
        minutes["planned_minutes"].isNull() | minutes["completed_minutes"].isNull()
    )
    for actual in ("study_minutes", "deep_work_minutes"):
        minutes[f"planned_{actual}"] = coalesce(
            minutes[f"planned_{actual}"], minutes[actual]
        )
    rejection_conditions = {
        "unknown_total_hours": has_null_total & ~is_unplanned,
        "categories_contradict_totals": any_of(
            duration < 0 for duration in _minutes_by_category_and_status().values()
        ),
        "longer_than_a_day": col("planned_minutes") >= MINUTES_PER_DAY,
    }
    filled_df = daily_df.withColumns(
        {name: zero_if_null(value) for name, value in minutes.items()}
    )
    return filled_df.withColumn("reason", first_matching_name(rejection_conditions))


def build_exact_blocks(storable_df: DataFrame) -> DataFrame:
    """Generate blocks that sum exactly to the minutes from :func:`with_storable_minutes`.

    Within a category, completed minutes come before incomplete ones, and no block mixes the two.
    Blocks are contiguous and start early enough to end before midnight.
    """
    start = least(lit(DAY_START_MINUTE), MINUTES_PER_DAY - 1 - col("planned_minutes"))
    segments = []
    for (
        category,
        completed_flag,
    ), duration in _minutes_by_category_and_status().items():
        fields = {
            "category": lit(category),
            "completed": lit(completed_flag),
            "start": start,
        }
        start = fields["end"] = start + duration
        segments.append(struct(*(value.alias(name) for name, value in fields.items())))
    return (
        storable_df.select(*DAY_KEY, inline(array(*segments)))
        .filter(col("start") < col("end"))
        .withColumn(
            "start", explode(sequence("start", col("end") - 1, lit(MAX_BLOCK_MINUTES)))
        )
        .select(
            *DAY_KEY,
            format_clock_time("start").alias("start_time"),
            format_clock_time(least(col("start") + MAX_BLOCK_MINUTES, "end")).alias(
                "end_time"
            ),
            "category",
            _priority(),
            "completed",
        )
    )


def allocate_marks(daily_df: DataFrame, habits: DataFrame, seed: int = 42) -> DataFrame:
    """Generate records for the active habits due each day, based on that day's completion rate.

    ``rint(rate * number due)`` habits are marked completed and the rest missed. Habits are ranked
    in a seeded random order, and a habit is completed where ``rint(rate * rank)`` increases.
    """
    rate = try_divide("habits_completed", "habits_planned")
    rates_df = daily_df.select(*DAY_KEY, rate.alias("rate")).dropna()
    due_habits_df = (
        join_skewed(active(habits), rates_df, ["user_id"])
        .filter(is_scheduled("log_date"))
        .select("habit_id", *DAY_KEY, "rate")
    )
    order_by = [xxhash64(lit(seed), "habit_id", "log_date"), "habit_id"]
    rank, rate = col("place"), col("rate")
    is_completed = rint(rate * rank) > rint(rate * (rank - 1))
    return with_group_row_number(
        write_scratch_table(due_habits_df), DAY_KEY, order_by, "place"
    ).select("habit_id", *DAY_KEY, is_completed.cast("int").alias("completed"))


def _priority() -> Column:
    return when(col("category") == "deep_work", 1).otherwise(2).alias("priority")


def _minutes_by_category_and_status() -> dict[tuple[str, int], Column]:
    """Return completed and incomplete minutes, keyed by category and completed flag."""
    planned = {name: col(f"planned_{name}_minutes") for name in ("study", "deep_work")}
    completed = {name: col(f"{name}_minutes") for name in planned}
    planned["work"] = col("planned_minutes") - sum(planned.values())
    completed["work"] = col("completed_minutes") - sum(completed.values())
    return {
        (name, completed_flag): (
            completed[name] if completed_flag else planned[name] - completed[name]
        )
        for name in planned
        for completed_flag in (1, 0)
    }


def _category_segments() -> Column:
    """Return each category's planned and completed minutes, with its minute and block offsets."""

    def other_work_minutes(overall: str, study: str, deep_work: str) -> Column:
        return greatest(col(overall) - col(study) - col(deep_work), lit(0))

    minutes_by_category = {
        "study": (col("planned_study_minutes"), col("study_minutes")),
        "deep_work": (col("planned_deep_work_minutes"), col("deep_work_minutes")),
        "work": (
            other_work_minutes(
                "planned_minutes", "planned_study_minutes", "planned_deep_work_minutes"
            ),
            other_work_minutes(
                "completed_minutes", "study_minutes", "deep_work_minutes"
            ),
        ),
    }
    segments = []
    minutes_before = blocks_before = lit(0).cast("bigint")
    for category, (planned, completed) in minutes_by_category.items():
        segments.append(
            struct(
                lit(category).alias("category"),
                planned.alias("planned"),
                completed.alias("done"),
                minutes_before.alias("minutes_before"),
                blocks_before.alias("blocks_before"),
            )
        )
        minutes_before = minutes_before + planned
        blocks_before = blocks_before + _block_count(planned)
    return array(*segments)


def _hours_to_minutes(hours: str) -> Column:
    return floor(col(hours) * 60 + 0.5)


def _block_count(minutes: Column) -> Column:
    return ceil(minutes / MAX_BLOCK_MINUTES)
