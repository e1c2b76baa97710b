"""Repartitioning that scales the number of partitions with the row count."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from daytally.session import get_shuffle_partitions

ROWS_PER_TASK = 500_000


def repartition_by_row_count(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, targeting about ``ROWS_PER_TASK`` rows per partition.

    The session's shuffle partition count is the minimum. Use this before grouping by nearly unique
    keys, where map-side aggregation would load a whole file split into a hash table and barely
    reduce the row count.
    """
    num_partitions = max(
        get_shuffle_partitions(rows.sparkSession), math.ceil(row_count / ROWS_PER_TASK)
    )
    return rows.repartition(num_partitions, *keys)
