"""Inclusive date ranges for listings and reports."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from daytally.errors import DataError

REPORT_DAYS = 30


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``start`` to ``end``. ``None`` leaves that side unbounded."""

    start: date | None = None
    end: date | None = None

    def __post_init__(self) -> None:
        if self.start and self.end and self.start > self.end:
            raise DataError(
                f"the period starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def for_report(
        cls, today: date, start: date | None = None, end: date | None = None
    ) -> Period:
        """Return a bounded report period, which by default ends today and covers 30 days."""
        end = end or today
        return cls(start or end - timedelta(days=REPORT_DAYS - 1), end)

    def covers(self, column: str = "log_date") -> Column:
        """Return a range predicate on a date column that Spark can push down to the scan."""
        predicate = lit(True)
        if self.start:
            predicate &= col(column) >= date_literal(self.start)
        if self.end:
            predicate &= col(column) <= date_literal(self.end)
        return predicate


ALL_TIME = Period()


def date_literal(day: date) -> Column:
    """Return a date literal, avoiding time zone conversion between Python and the JVM."""
    return lit(day.isoformat()).cast("date")


def moment_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, matching the timestamp type used in the tables."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
