"""Tests for the hashing, batching and sampling utilities shared by all corpus operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from daytally.llm import frames
from daytally.llm.hashing import HashTable, hash_spans
from daytally.llm.texts import TextBuffer, iter_text_chunks
from tests.support.rows import to_sorted_tuples


def test_span_hashes_match_xxh64_across_lengths():
    texts = TextBuffer([np.random.default_rng(size).bytes(size) for size in range(100)])
    expected = [xxhash.xxh64_intdigest(value, 42) for value in texts.values]
    assert hash_spans(texts, texts.starts, texts.ends).tolist() == expected


def test_words_do_not_cross_text_boundaries():
    texts = TextBuffer([b"a b", b"", b"c", b" \x0b", b"d\x1ce "])
    starts, ends = texts.words()

    assert texts.slices(starts, ends) == [b"a", b"b", b"c", b"d\x1ce"]
    assert texts.bounds(starts).tolist() == [0, 2, 2, 3, 3, 4]


def test_hash_table_resolves_slot_collisions():
    keys = np.arange(200, dtype=np.uint64) << 40 | 255
    table = HashTable.with_room_for(100)
    table.put(keys[:60], np.arange(60))
    table.put(keys[60:100], np.arange(60, 100))

    assert table.get(keys).tolist() == [*range(100), *[-1] * 100]


def test_chunking_does_not_split_or_drop_texts():
    values = [b"x" * size for size in (0, 5_000, 10, 900, 900, 0)]
    chunks = list(
        iter_text_chunks(
            [pa.record_batch({"id": range(6), "text": values})], size=1_000
        )
    )

    assert len(chunks) > 2
    assert [text for _, texts in chunks for text in texts] == values
    assert [row_id for batch, _ in chunks for row_id in batch["id"].to_pylist()] == [
        *range(6)
    ]


def test_bounded_sample_is_independent_of_partitioning(spark):
    df = spark.range(5_000).toDF("doc_id")
    sample = to_sorted_tuples(frames.bounded_sample(df, 40))

    assert len(sample) == 40
    assert to_sorted_tuples(frames.bounded_sample(df.repartition(3), 40)) == sample


def test_broadcast_hint_is_applied_only_within_size_limits(spark, monkeypatch):
    df = spark.range(100)
    assert frames.broadcast_if_small(df) is not df
    for limit_name in ("BROADCAST_ROWS", "BROADCAST_BYTES"):
        with monkeypatch.context() as patch:
            patch.setattr(frames, limit_name, 99)
            assert frames.broadcast_if_small(df) is df
