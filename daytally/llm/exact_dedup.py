"""Exact deduplication using Patricia tries that compare full texts byte for byte."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    isnull,
    length,
    lit,
    replace,
    sha2,
    struct,
    when,
    xxhash64,
)

from daytally.llm.frames import (
    join_groups,
    select_kept_documents,
    nulls_last_key,
    count_partitions,
    row_key,
    spread,
)
from daytally.llm.radix_trie import Entry, Value, combine_with_spill, combine_partial
from daytally.llm.texts import (
    CHUNK_BYTES,
    WHITESPACE,
    iter_text_chunks,
    configure_text_tasks,
    to_utf8_bytes,
)
from daytally.sources.files import qualify_path
from daytally.sources.scratch import new_scratch_path, write_scratch_table

TRIE_BYTES = 64 << 20

# Layout of a terminal node's value: the sort key fields of its top-ranked row, then the row count.
_SHORTFALL, _ID, _ID_IS_NULL, _CONTENT, _ROWS = range(5)
_ENTRY_SCHEMA = "text binary, terminal array<long>"
_ROWS_PER_PARTITION = 20_000


def remove_whitespace() -> Column:
    """Return the ``text`` column with all ASCII whitespace removed."""
    return reduce(lambda text, char: replace(text, lit(char)), WHITESPACE, col("text"))


def exact_duplicates(
    docs: DataFrame, normalised: Column | None = None, trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Flag exact duplicates, returning ``doc_id, keep_id, group_size, kept, text_sha256`` per row.

    Rows are duplicates if their ``normalised`` texts (by default, with whitespace removed) are
    equal, and ``text_sha256`` is the hash of that text. Each group keeps the row with the longest
    original text, breaking ties by smallest id.

    Duplicates are first combined map-side, so even a text that makes up a third of the corpus is
    shuffled only about once per task. Texts are then partitioned by length and hash. Each reducer's
    trie holds at most ``trie_bytes`` and spills whole subtrees to shared storage beyond that.

    Null and empty texts are equal, and null ids sort last. Rows with the same id and text each
    count towards ``group_size`` and get the same result. Empty input produces empty output.
    """
    return _flag_duplicates(docs, normalised, trie_bytes).drop("row_key")


def drop_exact_duplicates(
    docs: DataFrame, normalised: Column | None = None, trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Keep one row per :func:`exact_duplicates` group, preserving all columns."""
    return select_kept_documents(docs, _flag_duplicates(docs, normalised, trie_bytes))


def _flag_duplicates(
    docs: DataFrame, normalised: Column | None, trie_bytes: int
) -> DataFrame:
    sort_key = array(
        -coalesce(length("text"), lit(0)).cast("long"),
        nulls_last_key(col("doc_id")),
        isnull("doc_id").cast("long"),
        xxhash64("text"),
    )
    dedup_key = to_utf8_bytes(remove_whitespace() if normalised is None else normalised)
    entries = docs.select(
        dedup_key, array_append(sort_key, lit(1).cast("long")).alias("terminal")
    )
    groups = write_scratch_table(_find_duplicate_groups(entries, trie_bytes))

    hashed_docs = docs.select(
        "doc_id", row_key().alias("row_key"), sha2(dedup_key, 256).alias("text_sha256")
    )
    canonical_key = coalesce("keeper", "row_key")
    return join_groups(hashed_docs, groups, "text_sha256").select(
        "doc_id",
        canonical_key["id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (canonical_key == col("row_key")).alias("kept"),
        "text_sha256",
        "row_key",
    )


def _find_duplicate_groups(entries: DataFrame, trie_bytes: int) -> DataFrame:
    """Return one row per duplicated text, with its group size and the key of the row to keep."""
    spark = entries.sparkSession
    spill_dir = qualify_path(spark, new_scratch_path(spark, "subtrees"))

    def combine_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _entries_to_batches(
            combine_partial(_batches_to_entries(batches), _fold, trie_bytes)
        )

    def reduce_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distinct = combine_with_spill(
            _batches_to_entries(batches), _fold, trie_bytes, spill_dir
        )
        return _entries_to_batches(entry for entry in distinct if entry[1][_ROWS] > 1)

    terminal = col("terminal")
    keep_id = when(terminal[_ID_IS_NULL] == 0, terminal[_ID])
    configure_text_tasks(spark)
    num_partitions = count_partitions(entries.count(), _ROWS_PER_PARTITION)
    return (
        spread(
            entries.mapInArrow(combine_partition, _ENTRY_SCHEMA),
            num_partitions,
            length("text"),
            xxhash64("text"),
        )
        .mapInArrow(reduce_partition, _ENTRY_SCHEMA)
        .select(
            sha2("text", 256).alias("text_sha256"),
            struct(keep_id.alias("id"), terminal[_CONTENT].alias("content")).alias(
                "keeper"
            ),
            terminal[_ROWS].alias("group_size"),
        )
    )


def _fold(left: Value, right: Value) -> Value:
    return [*min(left[:_ROWS], right[:_ROWS]), left[_ROWS] + right[_ROWS]]


def _batches_to_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[Entry]:
    for chunk, texts in iter_text_chunks(batches):
        yield from zip(texts, chunk["terminal"].to_pylist())


def _entries_to_batches(entries: Iterable[Entry]) -> Iterator[pa.RecordBatch]:
    texts, terminals, batch_bytes = [], [], 0
    for text, terminal in entries:
        texts.append(text)
        terminals.append(terminal)
        batch_bytes += len(text) + 8 * len(terminal)
        if batch_bytes >= CHUNK_BYTES:
            yield pa.record_batch({"text": texts, "terminal": terminals})
            texts, terminals, batch_bytes = [], [], 0
    if texts:
        yield pa.record_batch({"text": texts, "terminal": terminals})
