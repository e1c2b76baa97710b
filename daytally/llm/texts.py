"""Utilities for processing text with NumPy inside Spark tasks, in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from daytally.functions import ColumnOrName
from daytally.session import arrow_schema, register_pickle_by_value

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

CHUNK_BYTES = 1 << 20
_ROW_BYTES = 128
_PADDING = b"\n" * 8
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


class TextBuffer:
    """Multiple UTF-8 texts in one contiguous buffer.

    The texts are delimited and padded with newlines, so no word spans two texts and an eight-byte
    read from any offset inside a text stays in bounds.
    """

    def __init__(self, values: Sequence[bytes]) -> None:
        self.values = values
        self.raw = b"\n".join([b"", *values, _PADDING])
        self.data = np.frombuffer(self.raw, np.uint8)
        self.sizes = np.fromiter(map(len, values), np.int64, len(values))
        self.ends = np.cumsum(self.sizes + 1)
        self.starts = self.ends - self.sizes

    def __len__(self) -> int:
        return len(self.values)

    def classes(self, table: bytes) -> np.ndarray:
        """Map each byte of the buffer to its class using a 256-entry lookup table."""
        return np.frombuffer(self.raw.translate(table), np.uint8)

    def is_whitespace(self) -> np.ndarray:
        """Return a boolean mask of the ASCII whitespace bytes in the buffer."""
        return (self.data == 32) | (self.data - 9 <= 4)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each word, splitting on ASCII whitespace."""
        return runs(~self.is_whitespace())

    def bounds(self, positions: np.ndarray) -> np.ndarray:
        """Return bounds into sorted ``positions``; ``bounds[i]:bounds[i + 1]`` selects text i."""
        return np.append(np.searchsorted(positions, self.starts), len(positions))

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes of each given span of the buffer."""
        raw = self.raw
        return [raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def build_byte_table(
    classes: Iterable[tuple[Iterable[int], int]], other: int = 0
) -> bytes:
    """Build a lookup table for :meth:`TextBuffer.classes`. Later entries override earlier ones."""
    table = bytearray([other]) * 256
    for byte_values, class_id in classes:
        for byte in byte_values:
            table[byte] = class_id
    return bytes(table)


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2].copy(), edges[1::2].copy()


def find_group_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the first index of each run of equal values."""
    is_group_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_group_start[1:])
    return np.flatnonzero(is_group_start)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` into one array."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer values between consecutive bounds. Empty segments sum to zero."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def to_utf8_bytes(text: ColumnOrName = "text") -> Column:
    """Cast a text column to binary, aliased as ``text``. Nulls become empty values."""
    return coalesce(text, lit("")).cast("binary").alias("text")


def configure_text_tasks(spark: SparkSession) -> None:
    """Enable pickling by value and cap the Arrow batch size, unless the session already sets one.

    Text batches would otherwise reach 64 MB. Executors and their Python workers both hold
    several off-heap copies of a batch, and retain that memory for later tasks.
    """
    register_pickle_by_value()
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(_BATCH_BYTES))


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield ``(other columns, texts)`` in chunks of about ``size`` bytes, never splitting a text."""
    for batch in batches:
        row_bytes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        )
        chunk_starts = find_group_starts(
            (np.cumsum(row_bytes) - row_bytes) // size
        ).tolist()
        for start, end in zip(chunk_starts, [*chunk_starts[1:], len(batch)]):
            chunk = batch.slice(start, end - start)
            yield chunk.drop_columns("text"), chunk["text"].to_pylist()
    pa.default_memory_pool().release_unused()


def map_texts(
    docs: DataFrame,
    func: Callable[[list[bytes]], Sequence],
    output_schema: str,
    keep: Sequence[ColumnOrName] = ("doc_id",),
) -> DataFrame:
    """Apply ``func`` to the texts without a shuffle, returning one row per document.

    ``func`` takes a list of texts and returns one array per column in ``output_schema``. The result
    has the ``keep`` columns followed by the computed columns.
    """
    output_types = arrow_schema(output_schema).types

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for passthrough, texts in iter_text_chunks(batches):
            arrays = [
                pa.array(values, dtype)
                for values, dtype in zip(func(texts), output_types)
            ]
            yield pa.record_batch([*passthrough.columns, *arrays], names=names)

    schema = StructType(
        [*docs.select(*keep).schema, *StructType.fromDDL(output_schema)]
    )
    names = schema.names
    configure_text_tasks(docs.sparkSession)
    return docs.select(*keep, to_utf8_bytes()).mapInArrow(map_batches, schema)
