"""Time-based train/test splits and cross-validation folds.

All users share the same cutoff dates, which prevents future data from leaking across users.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from daytally.errors import DataError
from daytally.period import Period

TEST_FRACTION = 0.2
NUM_FOLDS = 5


@dataclass(frozen=True)
class Timeline:
    """Sorted dates with their labelled row counts. Its size is bounded by the date range."""

    dates: tuple[date, ...]
    counts: tuple[int, ...]

    @classmethod
    def of(cls, df: DataFrame) -> Timeline:
        date_counts = sorted(df.groupBy("log_date").count().collect())
        return cls(
            tuple(day for day, _ in date_counts),
            tuple(count for _, count in date_counts),
        )

    def __getitem__(self, key: slice) -> Timeline:
        return Timeline(self.dates[key], self.counts[key])

    @property
    def first(self) -> date:
        return self.dates[0]

    @property
    def last(self) -> date:
        return self.dates[-1]

    @property
    def rows(self) -> int:
        return sum(self.counts)

    def covers(self) -> Column:
        """Return a predicate for rows whose ``log_date`` falls within the timeline."""
        return Period(self.first, self.last).covers()

    def split(
        self, test_fraction: float = TEST_FRACTION, split_date: date | None = None
    ) -> Split:
        """Hold out the latest ``test_fraction`` of dates, or all from ``split_date`` on if given."""
        if not 0 < test_fraction < 1:
            raise DataError(
                f"the test fraction must lie between 0 and 1, not at {test_fraction}"
            )
        num_dates = len(self.dates)
        cutoff = (
            bisect_left(self.dates, split_date)
            if split_date
            else num_dates - max(1, round(num_dates * test_fraction))
        )
        if cutoff <= NUM_FOLDS:
            raise DataError(
                f"the split leaves {max(cutoff, 0)} train dates; {NUM_FOLDS + 1} are needed"
            )
        if cutoff == num_dates:
            raise DataError(f"no scored day is left to test on from {split_date} on")
        return Split(self[:cutoff], self[cutoff:])


@dataclass(frozen=True)
class Split:
    """A training period and the later held-out period used for evaluation."""

    train: Timeline
    held_out: Timeline

    def side(self) -> Column:
        """Return a column that labels each row of the split as ``train`` or ``test``."""
        return when(self.train.covers(), "train").otherwise("test").alias("split_name")

    def folds(self) -> list[Split]:
        """Return expanding-window folds of the training dates, each validated on the next block."""
        num_dates = len(self.train.dates)
        block_size = num_dates // (NUM_FOLDS + 1)
        cutoffs = range(num_dates - NUM_FOLDS * block_size, num_dates, block_size)
        return [
            Split(self.train[:cutoff], self.train[cutoff : cutoff + block_size])
            for cutoff in cutoffs
        ]
