"""Compact shuffle encoding for partial n-gram counts, using a few bytes per record.

Stored as rows, the n-grams would be several times the size of the corpus. Compressed blocks of byte
planes are smaller than the corpus, because the high bytes of counts and frequent word ids are zero.

Compression only pays off for blocks with many records, so each task's fan-out is capped at
``2 ** FAN_BITS``. With more shards, intermediate relay tasks aggregate and repartition the blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, spark_partition_id

from daytally.llm.frames import group_by_partition
from daytally.llm.hash_arrays import get_shard_ids, argsort_keys
from daytally.llm.hashing import hash_rows
from daytally.llm.texts import find_group_starts

FAN_BITS = 12

BLOCK_SCHEMA = "shard long, records long, widths binary, planes binary"
_BLOCK_TYPES = {
    "shard": pa.int64(),
    "records": pa.int64(),
    "widths": pa.binary(),
    "planes": pa.binary(),
}
_LEADING_ID_BITS = 20

Columns = Sequence[np.ndarray]


def plan_shuffle_hops(shard_bits: int) -> list[int]:
    """Return the number of leading shard id bits to partition by at each shuffle hop."""
    num_hops = max(1, -(-shard_bits // FAN_BITS))
    return [shard_bits * hop // num_hops for hop in range(1, num_hops + 1)]


def group_by_shard(
    blocks: DataFrame,
    shard_bits: int,
    repartition_fn: Callable[[np.ndarray, int], pa.RecordBatch],
) -> GroupedData:
    """Shuffle blocks that are partitioned for the first hop, and group them by final shard.

    Each relay receives the blocks for one prefix from a subset of the upstream tasks, roughly one
    shard's worth of records. ``repartition_fn`` aggregates them and re-encodes them by a longer
    prefix. This tree aggregation keeps a frequent word's partial counts from all going to one task.
    """

    def make_relay_fn(hop_bits: int) -> Callable[[pa.Table], pa.Table]:
        return lambda table: pa.Table.from_batches(
            [repartition_fn(decode_blocks(table), hop_bits)]
        )

    num_shards = 1 << shard_bits
    for current_bits, next_bits in pairwise(plan_shuffle_hops(shard_bits)):
        num_relays = num_shards >> current_bits
        # A retried task may split its blocks differently, so routing cannot use their content.
        relay_id = col("shard") * num_relays + spark_partition_id() % num_relays
        grouped = group_by_partition(
            blocks.withColumn("relay", relay_id), "relay", num_shards
        )
        blocks = grouped.applyInArrow(make_relay_fn(next_bits), BLOCK_SCHEMA)
    return group_by_partition(blocks, "shard", num_shards)


def hash_ngrams(ids: Columns, shard_bits: int) -> np.ndarray:
    """Hash each n-gram, XORing the low bits of its last word id into the shard bits only.

    A shard can recover those bits from the rest of the record, so they need not be shuffled.
    """
    return (
        hash_rows([*ids[:-1], ids[-1] >> shard_bits]) ^ ids[-1] << 1 << 63 - shard_bits
    )


def sum_counts_by_hash(
    ids: Columns, counts: Columns, order: np.ndarray, hashes: np.ndarray
) -> tuple:
    """Apply ``order`` and sum counts over runs of equal hashes. Return (hashes, ids, counts)."""
    starts = find_group_starts(hashes[order])
    first_rows = order[starts]
    ends = np.append(starts, len(order))[1:] - 1
    sums = [
        np.diff(np.cumsum(count[order], dtype=np.int64)[ends], prepend=0)
        for count in counts
    ]
    return (
        hashes[first_rows],
        [column[first_rows] for column in ids],
        [total.view(np.uint64) for total in sums],
    )


def partition_ngrams(
    ids: Columns, counts: Columns, shard_bits: int, hop_bits: int
) -> pa.RecordBatch:
    """Pre-aggregate n-grams, given as word id columns, into one block per ``hop_bits`` prefix."""
    hashes = hash_ngrams(ids, shard_bits)
    sort_key = (
        ids[0] << 64 - _LEADING_ID_BITS | hashes & (1 << 64 - _LEADING_ID_BITS) - 1
    )
    shard_prefix = get_shard_ids(hashes, hop_bits) << 1 << 63 - hop_bits
    order = argsort_keys(shard_prefix | sort_key >> hop_bits)
    hashes, ids, counts = sum_counts_by_hash(ids, counts, order, hashes)
    last_ids = ids[-1] >> shard_bits if hop_bits == shard_bits else ids[-1]
    return encode_blocks(
        [*ids[:-1], last_ids, *counts], get_shard_ids(hashes, hop_bits)
    )


def merge_shard_blocks(blocks: pa.Table, ngram_size: int, shard_bits: int) -> tuple:
    """Aggregate one shard's blocks into the hashes, ids and counts of its distinct n-grams."""
    records = decode_blocks(blocks)
    ids = records[:ngram_size]
    counts = records[ngram_size:]
    low_bits = get_shard_ids(hash_rows(ids), shard_bits) ^ blocks["shard"][0].as_py()
    ids[-1] = ids[-1] << shard_bits | low_bits
    hashes = hash_ngrams(ids, shard_bits)
    return sum_counts_by_hash(ids, counts, argsort_keys(hashes), hashes)


def encode_blocks(columns: Columns, shard_ids: np.ndarray) -> pa.RecordBatch:
    """Encode records sorted by shard as compressed blocks. The first column is delta-encoded."""
    starts = find_group_starts(shard_ids)
    deltas = np.diff(columns[0], prepend=np.uint64(0))
    deltas[starts] = columns[0][starts]
    # Zigzag encoding keeps the high bytes zero for negative deltas too.
    deltas = deltas << 1 ^ (deltas.view(np.int64) >> 63).view(np.uint64)

    widths, planes = [], []
    for column in (deltas, *columns[1:]):
        widths.append((int(column.max(initial=0)).bit_length() + 7) // 8)
        planes += [
            column.view(np.uint8)[byte_idx::8].copy() for byte_idx in range(widths[-1])
        ]

    compressor = zstandard.ZstdCompressor(level=1)
    blocks = []
    bounds = [*starts.tolist(), len(shard_ids)]
    for start, end in zip(bounds, bounds[1:]):
        stream = compressor.compressobj(size=len(planes) * (end - start))
        compressed_planes = [
            stream.compress(plane[start:end])
            + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in planes
        ]
        payload = b"".join(compressed_planes) + stream.flush()
        block = int(shard_ids[start]), end - start, bytes(widths), payload
        blocks.append(dict(zip(_BLOCK_TYPES, block)))
    return pa.RecordBatch.from_pylist(blocks, pa.schema(_BLOCK_TYPES))


def decode_blocks(blocks: pa.Table) -> np.ndarray:
    """Decode blocks into an array of shape (columns, records)."""
    sizes = blocks["records"].to_pylist()
    buffer = np.zeros((len(blocks["widths"][0].as_py()), sum(sizes), 8), np.uint8)
    columns = buffer.view(np.uint64)[:, :, 0]
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    for size, widths, payload in zip(
        sizes, blocks["widths"].to_pylist(), blocks["planes"]
    ):
        planes = np.frombuffer(
            decompressor.decompress(payload.as_py()), np.uint8
        ).reshape(-1, size)
        positions = (
            (col_idx, byte_idx)
            for col_idx, width in enumerate(widths)
            for byte_idx in range(width)
        )
        for plane, (col_idx, byte_idx) in zip(planes, positions):
            buffer[col_idx, offset : offset + size, byte_idx] = plane
        deltas = columns[0, offset : offset + size]
        np.cumsum(deltas >> 1 ^ -(deltas & 1), out=deltas)
        offset += size
    return columns
