"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from daytally.functions import ColumnOrName
from daytally.session import get_shuffle_partitions
from daytally.sources.scratch import write_scratch_table

BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 32 << 20
ROWS_PER_SALT = 1_000_000
MAX_TASKS = 1 << 18
MAX_ID = (1 << 63) - 1


def unique_column_name(rows: DataFrame, prefix: str) -> str:
    """Return a column name that does not collide with any existing column, ignoring case."""
    existing = {name.lower() for name in rows.columns}
    return next(
        name for suffix in count() if (name := f"_{prefix}{suffix}") not in existing
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether a materialised table's row count and size are within the broadcast limits."""
    if df.count() > BROADCAST_ROWS:
        return False
    size_bytes = df.select(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small materialised table. Larger tables use a shuffle join."""
    return broadcast(df) if is_broadcastable(df) else df


def join_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Left join rows to their groups on ``key``, salting skewed keys.

    ``groups`` is a materialised table with one row per key and a ``group_size`` column. If it is
    too large to broadcast, each group is replicated once per ``ROWS_PER_SALT`` members, and members
    are salted by ``row_key``. This spreads even a group with a third of the corpus over many tasks.
    """
    if is_broadcastable(groups):
        return rows.join(broadcast(groups), key, "left")
    salt_counts = groups.select(
        key, ceil(col("group_size") / ROWS_PER_SALT).alias("salts")
    )
    skewed_keys = broadcast_if_small(
        write_scratch_table(salt_counts.filter(col("salts") > 1))
    )
    num_salts = coalesce("salts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(skewed_keys, key, "left").withColumn("salt", salt).drop("salts")

    salted_rows = with_salt(rows, pmod(xxhash64("row_key"), num_salts))
    replicated_groups = with_salt(groups, explode(sequence(lit(0), num_salts - 1)))
    return salted_rows.join(replicated_groups, [key, "salt"], "left").drop("salt")


def count_partitions(total: int | None, per_part: int) -> int:
    """Return the number of partitions of size ``per_part`` needed for ``total``, at least one."""
    return max(1, -(-(total or 0) // per_part))


def hash_partition_id(hash_value: Column, parts: int) -> Column:
    """Map a 64-bit hash to a zero-based partition id, preserving unsigned hash order."""
    return shiftright(shiftrightunsigned(hash_value, 32) * parts, 32).cast("int")


def with_salted_hash(
    rows: DataFrame, hash_value: Column, size: Column, per_part: int
) -> tuple[DataFrame, int]:
    """Add a ``draw`` hash column for :func:`hash_partition_id`, and compute the partition count.

    Rows that share a hash and together would skew a partition are each salted with a new hash.
    """
    hashed_df = rows.withColumn("draw", hash_value)
    hash_stats = hashed_df.groupBy("draw").agg(
        F.count("*").alias("rows"), F.sum(size).alias("size")
    )
    is_skewed = (col("rows") > 1) & (col("size") > per_part // 4)
    total_size, num_skewed = hash_stats.select(
        F.sum("size"), count_if(is_skewed)
    ).first()
    if num_skewed:
        skewed_keys = broadcast_if_small(
            write_scratch_table(hash_stats.filter(is_skewed).select("draw"))
        )
        salted_hash = xxhash64("draw", monotonically_increasing_id())
        # The generated ids depend on partitioning, so materialise the hashes before any shuffle.
        salted_df = write_scratch_table(
            hashed_df.join(skewed_keys, "draw", "left_semi").withColumn(
                "draw", salted_hash
            )
        )
        hashed_df = hashed_df.join(skewed_keys, "draw", "left_anti").union(salted_df)
    return hashed_df, count_partitions(total_size, per_part)


def spread(rows: DataFrame, parts: int, *keys: ColumnOrName) -> DataFrame:
    """Repartition by ``keys`` into ``parts`` tasks, or the session's shuffle partitions if more.

    Parallelism therefore scales with the data even if the session's setting is low. Beyond
    ``MAX_TASKS``, each task processes several logical partitions sequentially.
    """
    num_tasks = max(get_shuffle_partitions(rows.sparkSession), min(parts, MAX_TASKS))
    return rows.repartition(num_tasks, *keys)


def group_by_partition(rows: DataFrame, partition_col: str, parts: int) -> GroupedData:
    """Repartition by ``partition_col`` using :func:`spread`, then group by it."""
    return spread(rows, parts, partition_col).groupBy(partition_col)


def bounded_sample(rows: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` rows by ``doc_id`` hash, independently of partitioning.

    Rows are pre-filtered by a hash threshold so that tasks do not each send ``size`` rows.
    """
    id_hash = xxhash64("doc_id")
    candidates = rows.filter(
        hash_partition_id(id_hash, max(1, rows.count() // (2 * size + 64))) == 0
    )
    return candidates.orderBy(id_hash, xxhash64(*rows.columns)).limit(size)


def row_key() -> Column:
    """Return an (id, text hash) key that identifies a document despite duplicate or null ids."""
    return struct(
        col("doc_id").cast("long").alias("id"), xxhash64("text").alias("content")
    )


def nulls_last_key(doc_id: Column) -> Column:
    """Return a sort key that orders null ids last."""
    return coalesce(doc_id.cast("long"), lit(MAX_ID))


def select_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the documents flagged as kept, deduplicated by id and text.

    ``keep_flags`` has ``row_key`` and ``kept`` for every row of ``docs``. Only dropped or
    duplicated keys are joined, which avoids shuffling the texts as long as those keys are few.
    """
    dropped_or_duplicated = write_scratch_table(
        keep_flags.groupBy("row_key")
        .agg(bool_or("kept").alias("kept"), F.count("*").alias("rows"))
        .filter(~col("kept") | (col("rows") > 1))
    )
    join_key = unique_column_name(docs, "key")

    def join_docs(keys: DataFrame, how: str) -> DataFrame:
        lookup_df = broadcast_if_small(keys.select(col("row_key").alias(join_key)))
        return docs.join(lookup_df, row_key() == col(join_key), how)

    unique_docs = join_docs(dropped_or_duplicated, "left_anti")
    duplicate_keys = dropped_or_duplicated.filter("kept")
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicates = join_docs(duplicate_keys, "left_semi").select(
        row_key().alias("key"), struct("*").alias("row")
    )
    deduplicated = duplicates.groupBy("key").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))
