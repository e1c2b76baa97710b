"""Column expressions for date arithmetic and habit schedules.

The habit functions read the ``schedule`` and ``start_date`` columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    datediff,
    floor,
    greatest,
    least,
    lit,
    sequence,
    transform,
    unix_date,
    when,
)

from daytally.functions import ColumnOrName, as_column

_SATURDAY = 5
_WEEKDAY_OF_EPOCH = 3


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday of the week containing ``day``."""
    return date_sub(day, F.weekday(day))


def is_weekend(day: ColumnOrName) -> Column:
    """Check whether ``day`` is a Saturday or a Sunday."""
    return F.weekday(day) >= _SATURDAY


def date_sequence(start: ColumnOrName, end: ColumnOrName, step: int = 1) -> Column:
    """Return an array of dates from ``start`` to ``end``, or null if ``start`` is after ``end``."""
    start = as_column(start)
    offsets = sequence(lit(0), datediff(end, start), lit(step))
    return when(
        start <= as_column(end), transform(offsets, lambda n: date_add(start, n))
    )


def matches_schedule(day: ColumnOrName) -> Column:
    """Check whether the habit's schedule includes this day of the week."""
    weekend = is_weekend(day)
    return _switch_on_schedule(daily=lit(True), weekdays=~weekend, weekends=weekend)


def is_scheduled(day: ColumnOrName) -> Column:
    """Check whether the habit is due on ``day``: it has started and its schedule matches."""
    return (as_column(day) >= col("start_date")) & matches_schedule(day)


def schedule_ordinal(day: ColumnOrName) -> Column:
    """Count the habit's scheduled days from a fixed reference Monday to ``day``, inclusive.

    Consecutive scheduled days get consecutive ordinals, so subtracting two ordinals counts the
    scheduled days between two dates. Streaks and rates therefore need no row per calendar day.
    """
    weekday = F.weekday(day)
    weeks = floor((unix_date(day) + _WEEKDAY_OF_EPOCH) / 7)
    return _switch_on_schedule(
        daily=weeks * 7 + weekday + 1,
        weekdays=weeks * 5 + least(weekday + 1, lit(5)),
        weekends=weeks * 2 + greatest(weekday - 4, lit(0)),
    )


def count_scheduled_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the days from ``start`` to ``end``, inclusive, on which the habit is due."""
    day_before_start = date_sub(greatest(as_column(start), col("start_date")), 1)
    return greatest(schedule_ordinal(end) - schedule_ordinal(day_before_start), lit(0))


def next_scheduled_day(after: ColumnOrName) -> Column:
    """Return the first day later than ``after`` on which the habit is due."""
    earliest = greatest(date_add(after, 1), col("start_date"))
    next_weekday = when(is_weekend(earliest), 7).otherwise(_SATURDAY)
    offset = when(matches_schedule(earliest), 0).otherwise(
        next_weekday - F.weekday(earliest)
    )
    return date_add(earliest, offset)


def _switch_on_schedule(daily: Column, weekdays: Column, weekends: Column) -> Column:
    schedule = col("schedule")
    return (
        when(schedule == "weekdays", weekdays)
        .when(schedule == "weekends", weekends)
        .otherwise(daily)
    )
