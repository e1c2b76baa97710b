"""Union and row numbering helpers, including for groups too large for one window partition."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    when,
)

from daytally.functions import ColumnOrName
from daytally.functions.numeric import zero_if_null
from daytally.sources.scratch import materialize

# Number of low bits in monotonically_increasing_id that hold the row index within a partition.
_INDEX_BITS = 33


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_group_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per group, like ``row_number`` but safe for skewed groups.

    A range sort on the group and order columns spreads even a skewed group evenly across
    partitions. Rows are numbered within their partition and offset by the group's row count in
    preceding partitions, so the only window runs over one count per group and partition. Group
    columns must not be null.
    """
    sorted_df = materialize(
        df.orderBy(*group_cols, *order_cols).withColumns(
            {"_slice": spark_partition_id(), "_index": monotonically_increasing_id()}
        )
    )
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_count = zero_if_null(F.sum("_rows").over(preceding_window))
    offsets_df = (
        sorted_df.groupBy(*group_cols, "_slice")
        .agg(count("*").alias("_rows"), F.min("_index").alias("_first"))
        .select(
            *group_cols, "_slice", (preceding_count + 1 - col("_first")).alias("_shift")
        )
    )
    row_number = (col("_index") + col("_shift")).alias(output_col)
    return sorted_df.join(offsets_df, [*group_cols, "_slice"]).select(
        *df.columns, row_number
    )


def with_sequential_id(
    df: DataFrame, condition: Column, output_col: str
) -> tuple[DataFrame, int]:
    """Assign consecutive ids from 1 to matching rows, in arbitrary order and without a shuffle.

    Each partition's ids are offset by the matches in preceding partitions; one count per partition
    is collected to the driver. Returns all rows and the number that match ``condition``.
    """
    partition_id = spark_partition_id()
    row_index = monotonically_increasing_id() - shiftleft(
        partition_id.cast("bigint"), _INDEX_BITS
    )
    sorted_df = df.sortWithinPartitions(condition.desc())
    indexed_df = materialize(
        sorted_df.withColumns({"_partition": partition_id, "_index": row_index})
    )

    counts = dict(indexed_df.filter(condition).groupBy("_partition").count().collect())
    sizes = (counts.get(i, 0) for i in range(max(counts, default=0)))
    start_ids = expr(f"array({', '.join(map(str, accumulate(sizes, initial=1)))})")
    sequential_id = when(condition, get(start_ids, "_partition") + col("_index"))
    return indexed_df.select(*df.columns, sequential_id.alias(output_col)), sum(
        counts.values()
    )
