"""Row-level validation and classification rules. A null condition is treated as not matching."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    isnull,
    length,
    lit,
    octet_length,
    when,
)

from daytally.functions.text import trimmed
from daytally.measures import TEXT_LIMITS


def all_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of all true conditions, in the given order."""
    return array_compact(array(*_label_conditions(conditions)))


def first_matching_name(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first true condition, or ``otherwise`` if there is none."""
    return coalesce(*_label_conditions(conditions), lit(otherwise).cast("string"))


def is_too_long(column: str) -> Column:
    """Check whether a string column or struct field exceeds its length limit after trimming.

    Trimming is expensive, so here and below a cheap check short-circuits it for nearly all rows.
    """
    limit = TEXT_LIMITS[column.rpartition(".")[2]]
    return (octet_length(column) > limit) & (length(trimmed(column)) > limit)


def is_blank_or_too_long(column: str) -> Column:
    """Check whether a required string is empty or exceeds its length limit after trimming."""
    starts_with_visible_ascii = col(column).between("!", "~")
    return (~starts_with_visible_ascii & (trimmed(column) == "")) | is_too_long(column)


def _label_conditions(conditions: Mapping[str, Column]) -> list[Column]:
    return [when(condition, name) for name, condition in conditions.items()]


def change_kind(before: str, after: str) -> Column:
    """Classify a change as inserted, deleted or updated. A null state means the row is absent."""
    conditions = {"inserted": isnull(before), "deleted": isnull(after)}
    return first_matching_name(conditions, "updated").alias("change_kind")
