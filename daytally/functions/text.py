"""Normalisation and parsing of user input, which may be padded, mixed-case or malformed."""

from __future__ import annotations

import math
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat_ws,
    lit,
    lower,
    nullif,
    transform,
    translate,
    when,
)

from daytally.functions import ColumnOrName, as_column
from daytally.functions.clock import minute_of_day

# Code points with the Unicode White_Space property.
WHITE_SPACE_CODES = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITE_SPACE = "".join(map(chr, WHITE_SPACE_CODES))

# Missing-value markers written by spreadsheets and data tools.
MISSING_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NaN",
    "nan",
    "NULL",
    "null",
    "None",
]

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_TIME_PATTERN = r"\A([01]?[0-9]|2[0-3]):[0-5]?[0-9]\z"
_NUMBER_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"

# Without these characters, a string starting with a digit casts only if it is a valid number.
_SAFE_TO_CAST_PATTERN = r"\A[^\x00-\x20dDfFxX]*+\z"


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim the text, returning null if the result is empty."""
    return empty_as_null(trimmed(text))


def empty_as_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only, consistent with name lookups."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalise_choice(text: ColumnOrName) -> Column:
    """Normalise a schedule or category to its stored form: `` Deep-Work`` becomes ``deep_work``."""
    return translate(lower(trimmed(text)), "- ", "__")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a year-month-day string, returning null if it is not a valid date.

    A cast alone is too lenient: it accepts ``2026-09`` and ``2026-09-15T08:00``.
    """
    value = trimmed(text)
    return when(value.rlike(_DATE_PATTERN), value.try_cast("date"))


def parse_minute(text: ColumnOrName) -> Column:
    """Parse an hour:minute string into the minute of the day, returning null if it is invalid."""
    value = trimmed(text)
    return when(value.rlike(_TIME_PATTERN), minute_of_day(value))


def parse_cell(cell: ColumnOrName) -> Column:
    """Parse a dataset cell as a double: null if it is missing, NaN if it is not numeric.

    Nearly all cells are unpadded numbers, so that case is tried first to avoid the expensive trim.
    """
    cell = as_column(cell)
    trimmed_cell = trimmed(cell)
    return (
        when(cell.rlike(_NUMBER_PATTERN), cell.try_cast("double"))
        .when(trimmed_cell.rlike(_NUMBER_PATTERN), trimmed_cell.try_cast("double"))
        .when(~trimmed_cell.isin(MISSING_TOKENS), math.nan)
    )


def parse_cells(cells: Sequence[ColumnOrName]) -> Column:
    """Parse a row's cells into an array like :func:`parse_cell`, usually with one regex match."""

    def parse_fast(cell: Column) -> Column:
        starts_with_digit = (cell >= "0") & (cell < ":")
        return coalesce(
            when(starts_with_digit, cell.try_cast("double")), parse_cell(cell)
        )

    row = array(*cells)
    is_safe = concat_ws("", *cells).rlike(_SAFE_TO_CAST_PATTERN)
    return when(is_safe, transform(row, parse_fast)).otherwise(
        transform(row, parse_cell)
    )
