"""Represent times of day as minutes since midnight, and sets of minutes as bitmaps.

A day's booked minutes fit in 23 64-bit words regardless of its block count. The bitmap is built
with map-side aggregation, so shuffle size and overlap check cost do not grow with that count.
Bitmap functions read the half-open interval from the columns ``start_minute`` and ``end_minute``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    floor,
    lit,
    lpad,
    rint,
    substring_index,
)

from daytally.functions import ColumnOrName, as_column

MINUTES_PER_DAY = 24 * 60
BITMAP_WORDS = 23

_SPANNED_WORDS_SQL = "sequence(int(start_minute div 64), int((end_minute - 1) div 64))"


def minute_of_day(time: ColumnOrName) -> Column:
    """Convert a well-formed hour:minute string to minutes since midnight."""
    hour = substring_index(time, ":", 1).try_cast("int")
    minute = substring_index(time, ":", -1).try_cast("int")
    return hour * 60 + minute


def format_clock_time(minute: ColumnOrName) -> Column:
    """Format a minute of the day as zero-padded ``HH:MM``."""
    minute = as_column(minute)
    hour_text = lpad(floor(minute / 60).cast("string"), 2, "0")
    return concat(hour_text, lit(":"), lpad((minute % 60).cast("string"), 2, "0"))


def minutes_to_hours(minutes: ColumnOrName) -> Column:
    """Convert minutes to hours rounded to four decimals, treating null as 0.

    Multiples of 1/60 never tie at the fifth decimal, so ``rint`` matches the much slower ``round``.
    """
    return rint(coalesce(minutes, lit(0)) * (10_000 / 60)) / 10_000


def booked_minutes_bitmap() -> Column:
    """Aggregate: return the bitmap of all minutes covered by any interval in the group."""
    words_sql = ", ".join(
        f"bit_or({_word_mask_sql(str(word_index))})"
        for word_index in range(BITMAP_WORDS)
    )
    return expr(f"array({words_sql})")


def overlaps_booked(bitmap: str) -> Column:
    """Return whether the interval overlaps any booked minute. A null bitmap means no bookings."""
    overlap_sql = f"exists({_SPANNED_WORDS_SQL}, w -> (get({bitmap}, w) & {_word_mask_sql('w')}) != 0)"
    return coalesce(expr(overlap_sql), lit(False))


def _word_mask_sql(word_index: str) -> str:
    """Build the SQL for the interval's bitmask within one word of the bitmap."""
    start_bit = f"greatest(start_minute - 64 * {word_index}, 0)"
    end_bit = f"least(end_minute - 64 * {word_index}, 64)"
    unshifted_mask = f"shiftrightunsigned(-1L, 64 - {end_bit} + {start_bit})"
    return f"if({end_bit} > {start_bit}, shiftleft({unshifted_mask}, {start_bit}), 0L)"
