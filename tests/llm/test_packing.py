"""Tests that splitting and packing preserve all tokens, respect sequence capacity and need little padding."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from daytally import DataError
from daytally.llm import queries
from daytally.llm.packing import assemble_sequences, pack_documents, place
from daytally.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    edge_case_documents,
    read_documents,
)
from tests.llm.test_token_counts import library_ids
from tests.support.rows import records, to_sorted_tuples


def expected_pieces(documents, capacity):
    for doc_id, text in documents:
        token_ids = np.array(
            [*library_ids(queries.PACKING_TOKENIZER)(text or ""), 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def validated_sequence_lengths(packed_df, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence lengths."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in to_sorted_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        *offsets, end = accumulate((length for _, length in pieces), initial=0)
        assert offsets == [offset for offset, _ in pieces] and end <= capacity
    return [sum(length for _, length in pieces) for pieces in sequences.values()]


def reference_packing(lengths, capacity):
    large_lengths = sorted((n for n in lengths if 3 * n > capacity), reverse=True)
    bins = []
    while large_lengths:
        bins.append(large_lengths.pop(0))
        if candidate_lengths := [n for n in large_lengths if bins[-1] + n <= capacity]:
            large_lengths.remove(candidate_lengths[0])
            bins[-1] += candidate_lengths[0]
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if candidate_bins := [load for load in bins if load + length <= capacity]:
            bins[bins.index(max(candidate_bins))] += length
        else:
            bins.append(length)
    return sorted(bins)


@pytest.mark.parametrize("capacity", [1, 9, 10, 100])
def test_bin_packing_matches_reference_pairing_and_best_fit(capacity):
    lengths = random.Random(capacity).choices(range(1, capacity + 1), k=400)
    bin_loads = Counter()
    for bin_id, length in zip(place(lengths, capacity)[0], lengths):
        bin_loads[bin_id] += length
    assert sorted(bin_loads.values()) == reference_packing(lengths, capacity)


def test_rejects_piece_longer_than_capacity():
    with pytest.raises(DataError, match="0 to 8 tokens"):
        place([9], 8)


def test_edge_case_documents_round_trip_through_packing(spark):
    documents = [*edge_case_documents(5_000), *[(5, "again")] * 300]
    capacity = 64
    tokenizer_path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    packed_df = pack_documents(
        create_documents_df(spark, documents),
        tokenizer_path,
        capacity,
        shard_bytes=20_000,
    )

    assert to_sorted_tuples(packed_df, *packed_df.columns[:5]) == sort_rows(
        expected_pieces(documents, capacity)
    )
    assert validated_sequence_lengths(packed_df, capacity)
    sequences = dict(
        to_sorted_tuples(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    rows = records(packed_df)
    for row in rows:
        assert sequences[row["sequence_id"]].startswith(row["ids"], 4 * row["offset"])
    num_shards = -(
        -sum(len((text or "").encode()) + 256 for _, text in documents) // 20_000
    )
    assert (
        len({row["sequence_id"] % num_shards for row in rows if row["doc_id"] == 5})
        == num_shards
    )


def test_query_packs_corpus_with_little_padding(spark, sample):
    packed_df = queries.packed_pieces(spark, sample)
    pieces = expected_pieces(read_documents(sample), 2048)
    expected = [(*row, zlib.crc32(token_bytes)) for *row, token_bytes in pieces]

    assert to_sorted_tuples(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    lengths = validated_sequence_lengths(packed_df, 2048)
    assert len(lengths) <= 1.01 * sum(lengths) / 2048 + 1
    repartitioned_df = queries.read_table(spark, sample).repartition(3)
    assert to_sorted_tuples(
        queries.pack_training_documents(repartitioned_df, with_ids=False)
    ) == to_sorted_tuples(packed_df)


def test_empty_input_returns_no_pieces(spark):
    assert (
        to_sorted_tuples(
            queries.pack_training_documents(create_documents_df(spark, []))
        )
        == []
    )
