"""Join helpers for handling skewed keys and prefiltering rows before a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    unix_date,
    xxhash64,
)

# Maximum size of the day bitmap in words of 64 days each. Bounded because it is broadcast.
DAY_BITMAP_WORDS = 1 << 20

_PARTITION_COUNT_UPPER_BOUND = 10_000_000


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup with one row per key, allowing Spark to split hot keys across tasks.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    A side that was just grouped or joined on the same key would reuse its partitioning, sending
    all rows of a key to one task. A no-op ``coalesce`` hides that partitioning from the planner.
    """
    left, right = (
        side.coalesce(_PARTITION_COUNT_UPPER_BOUND) for side in (df, lookup_df)
    )
    return left.join(right, list(join_keys), how)


def prefilter_by_day_bitmap(df: DataFrame, day_keys_df: DataFrame) -> DataFrame:
    """Keep all rows matching the given user-day keys and drop most others, without shuffling ``df``.

    The keys are hashed into a bitmap of bounded size, so the false positive rate grows as it
    fills. A false positive keeps all rows of that user and day.
    """
    user_id = col("user_id").cast("bigint")
    epoch_day = unix_date("log_date")
    word_index = pmod(
        xxhash64(user_id, shiftright(epoch_day, 6)), lit(DAY_BITMAP_WORDS)
    )
    bit_mask = expr("shiftleft(1L, unix_date(log_date) & 63)")
    bitmap_df = day_keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return df.join(broadcast(bitmap_df), is_set, "left_semi")
