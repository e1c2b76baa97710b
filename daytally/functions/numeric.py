"""Numeric column expressions that treat null as unknown."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    log10,
    nanvl,
    rint,
    signum,
    transform,
    when,
)

from daytally.functions import ColumnOrName, as_column
from daytally.measures import MEASURE_RANGES, SCORE

_SPLITTER = float(2**27 + 1)


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0, preserving the data type."""
    return coalesce(value, lit(0))


def clip(value: ColumnOrName, low: float, high: float) -> Column:
    """Clip a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    value = as_column(value)
    return (
        when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )


def clip_score(value: ColumnOrName) -> Column:
    """Clip a value to the valid productivity score range."""
    return clip(value, *MEASURE_RANGES[SCORE])


def in_range(measure: str) -> Column:
    """Return whether a measure is within its valid range: false for NaN, null for null."""
    return col(measure).between(*MEASURE_RANGES[measure])


def total(terms: Iterable[Column]) -> Column:
    """Sum columns row-wise, returning null if any of them is null."""
    return reduce(operator.add, terms)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions)


def significant_digits(values: ColumnOrName, digits: int) -> Column:
    """Round an array of doubles to ``digits`` significant digits, rounding exact ties to even.

    ``bround`` uses the shortest decimal representation, so it treats 100.45 as a tie although the
    stored value is slightly higher. Here apparent ties are broken using the rounding error from
    scaling. The result is exact whenever the power of ten is: for magnitudes from 1e-19 to 1e15.
    """

    def round_value(value: Column) -> Column:
        magnitude = F.abs(value)
        scale_factor = F.pow(10.0, F.abs(digits - 1 - floor(log10(magnitude))))
        scaled = value * scale_factor
        is_tie = F.abs(scaled - rint(scaled)) == 0.5
        tie_adjustment = when(
            is_tie, signum(_product_error(value, scale_factor)) / 4
        ).otherwise(0.0)
        is_already_rounded = (magnitude < 10 ** (digits - 2)) & (
            rint(value * 100) / 100 == value
        )
        result = (
            when(value.isNull() | is_already_rounded, value)
            .when(magnitude >= 10**digits, rint(value / scale_factor) * scale_factor)
            .otherwise(rint(scaled + tie_adjustment) / scale_factor)
        )
        return nanvl(result, value)

    return transform(values, round_value)


def _product_error(left: Column, right: Column) -> Column:
    """Return the exact product of two doubles minus their floating-point product (Dekker, 1971)."""
    (left_high, left_low), (right_high, right_low) = _split_double(left), _split_double(
        right
    )
    error = left_high * right_high - left * right
    return error + left_high * right_low + left_low * right_high + left_low * right_low


def _split_double(value: Column) -> tuple[Column, Column]:
    scaled = value * _SPLITTER
    high = scaled - (scaled - value)
    return high, value - high
