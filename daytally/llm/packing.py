"""Pack documents into training sequences, splitting only those that exceed the sequence length."""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from daytally.errors import DataError
from daytally.functions import ColumnOrName
from daytally.llm.frames import group_by_partition, hash_partition_id, with_salted_hash
from daytally.llm.texts import (
    iter_text_chunks,
    configure_text_tasks,
    concat_ranges,
    to_utf8_bytes,
)
from daytally.llm.tokenizing import broadcast_tokenizer, get_worker_encoder
from daytally.session import arrow_schema

SEQUENCE_TOKENS = 2048
SHARD_BYTES = 32 << 20

_PIECE_SCHEMA = "shard int, doc_id long, piece int, start long, length long, ids binary"
_ID_BYTES = 4
_ROW_BYTES = 256


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    content: Sequence[ColumnOrName] = ("ids",),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack it into sequences of ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the
    document), ``length``, the ``content`` columns, ``sequence_id`` and ``offset`` (contiguous from
    0). ``content`` is computed from ``ids``, the piece's token ids as little-endian uint32 values.

    Documents are hash-partitioned by id into shards of about ``shard_bytes``, so every shard has
    the corpus's length distribution. Each document is tokenized once, shuffled once, and bin-packed
    within its shard by :func:`place`. Sharding costs about one partially filled sequence per shard.
    The output is deterministic.

    A null or empty text yields one piece containing only ``end_id``. Duplicate rows and rows with a
    null id are packed like any other. Empty input yields empty output.
    """
    if capacity < 1:
        raise DataError("a sequence must hold at least one token")
    df = docs.select(col("doc_id").cast("long"), to_utf8_bytes())
    row_size = F.length("text").cast("long") + _ROW_BYTES
    df, num_shards = with_salted_hash(df, xxhash64("doc_id"), row_size, shard_bytes)
    sharded = df.select(
        hash_partition_id(col("draw"), num_shards).alias("shard"), "doc_id", "text"
    )
    pieces = _tokenize_and_split(sharded, tokenizer_file, capacity, end_id).select(
        "shard",
        xxhash64("doc_id", "piece", "ids").alias("draw"),
        struct("doc_id", "piece", "start", "length", *content).alias("row"),
    )

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        # Break length ties by hash, which also separates duplicate rows.
        order = np.argsort(shard["draw"].to_numpy())
        lengths = pc.struct_field(shard["row"], "length").to_numpy()[order]
        sequences, offsets = assignments = np.empty((2, len(order)), np.int64)
        assignments[:, order] = place(lengths.tolist(), capacity)
        sequence_ids = sequences * num_shards + key[0].as_py()
        return pa.table(
            {"row": shard["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = (
        StructType([pieces.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed = group_by_partition(pieces, "shard", num_shards).applyInArrow(
        pack_shard, schema
    )
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence, with ``length, ids, doc_ids, offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            "length",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def place(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin-pack the items and return each item's bin index and offset within that bin.

    A bin fits at most two items larger than a third of the capacity, so these are paired first: the
    largest with the largest that still fits. The rest are packed by best-fit decreasing, opening a
    new bin when none has enough space.
    """
    if lengths and not 0 <= min(lengths) <= max(lengths) <= capacity:
        raise DataError(f"pieces must be 0 to {capacity} tokens long")
    bins = [0] * len(lengths)
    offsets = [0] * len(lengths)
    bin_loads: list[int] = []
    free_space = _FreeSpaceIndex()

    def assign_to_bin(item: int, bin_id: int | None) -> int:
        if bin_id is None:
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bins[item], offsets[item] = bin_id, bin_loads[bin_id]
        bin_loads[bin_id] += lengths[item]
        return bin_id

    get_length = lengths.__getitem__
    sorted_items = sorted(range(len(lengths)), key=get_length)
    split = bisect_right(sorted_items, capacity // 3, key=get_length)
    small = sorted_items[:split]
    large = sorted_items[split:]
    while large:
        bin_id = assign_to_bin(large.pop(), None)
        if num_fitting := bisect_right(
            large, capacity - bin_loads[bin_id], key=get_length
        ):
            assign_to_bin(large.pop(num_fitting - 1), bin_id)
        free_space.add(bin_id, capacity - bin_loads[bin_id])
    for item in reversed(small):
        bin_id = assign_to_bin(item, free_space.take_tightest(lengths[item]))
        free_space.add(bin_id, capacity - bin_loads[bin_id])
    return bins, offsets


class _FreeSpaceIndex:
    """Bins indexed by free space. Bit n of a bitmask is set if any bin has exactly n free."""

    def __init__(self) -> None:
        self._bins: defaultdict[int, list[int]] = defaultdict(list)
        self._present = 0

    def add(self, bin_id: int, free_space: int) -> None:
        self._bins[free_space].append(bin_id)
        self._present |= 1 << free_space

    def take_tightest(self, length: int) -> int | None:
        fit_mask = self._present >> length
        if not fit_mask:
            return None
        free_space = length + (fit_mask & -fit_mask).bit_length() - 1
        if len(self._bins[free_space]) == 1:
            self._present ^= 1 << free_space
        return self._bins[free_space].pop()


def _tokenize_and_split(
    df: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text and split it into pieces of at most ``capacity`` tokens."""
    tokenizer = broadcast_tokenizer(df.sparkSession, tokenizer_file)
    schema = arrow_schema(_PIECE_SCHEMA)

    def split_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for documents, values in iter_text_chunks(batches):
            ids, bounds = get_worker_encoder(tokenizer).ids_with_repeats(values)
            doc_lengths = np.diff(bounds) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            length = np.minimum(doc_lengths[doc_index] - piece * capacity, capacity)
            offsets = np.concatenate([[0], np.cumsum(length) * _ID_BYTES]).astype(
                np.int32
            )
            buffers = [
                None,
                *map(pa.py_buffer, (offsets, np.insert(ids, bounds[1:], end_id))),
            ]
            token_bytes = pa.Array.from_buffers(pa.binary(), len(piece), buffers)
            keys = documents.select(["shard", "doc_id"]).take(doc_index).columns
            yield pa.record_batch(
                [*keys, piece, piece * capacity, length, token_bytes], schema=schema
            )

    configure_text_tasks(df.sparkSession)
    return df.mapInArrow(split_documents, _PIECE_SCHEMA)
