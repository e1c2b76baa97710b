"""Test substring deduplication byte for byte against a naive sliding-window reference."""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import chain, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daytally.llm import queries, suffix_runs
from daytally.llm.suffix_dedup import remove_duplicate_substrings
from daytally.llm.suffix_runs import front_encode, front_decode, merge_runs
from tests.llm.corpora import (
    create_documents_df,
    edge_case_documents,
    generate_text,
    read_documents,
)
from tests.support.rows import assert_same_rows, records, to_sorted_tuples


def reference_dedup(documents, window):
    seen = set()
    for doc_id, text in sorted(
        documents, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        yield {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "n_removed": removal_mask.count(b"x"),
            "spans": [
                {"start": m.start(), "end": m.end()}
                for m in re.finditer(b"x+", removal_mask)
            ],
            "kept": bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        }


def generate_overlapping_documents(seed, num_documents=60):
    """Build documents from overlapping slices of shared passages, periodic strings and new text."""
    rng = random.Random(seed)
    passages = [
        generate_text(150, seed),
        "ab" * 200,
        "x" * 300,
        "".join(rng.choices("ab", k=600)),
    ]

    def sample_substring():
        passage = rng.choice([*passages, generate_text(12, rng.getrandbits(30))])
        start = rng.randrange(len(passage))
        return passage[start : start + rng.randint(1, 260)]

    doc_ids = rng.sample(range(-100, 100), num_documents)
    return [
        (doc_id, "".join(sample_substring() for _ in range(rng.randrange(6))))
        for doc_id in doc_ids
    ]


def front_coding_round_trip(strings):
    lcp_lengths, sizes, suffixes = front_encode(sorted(strings))
    return zip(lcp_lengths, front_decode(lcp_lengths, sizes, suffixes), sorted(strings))


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=6).map(str.encode), max_size=8), max_size=9
    )
)
def test_merge_runs_returns_sorted_strings_with_lcp_lengths(runs):
    merged = list(merge_runs([front_coding_round_trip(run) for run in runs]))
    sorted_strings = sorted(chain.from_iterable(runs))

    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in pairwise([b"", *sorted_strings])
    ]
    assert merged == list(zip(lcp_lengths, sorted_strings, sorted_strings))


def test_merge_runs_skips_known_common_prefixes(monkeypatch):
    rng = random.Random(0)
    bytes_compared = []
    original_common_prefix = suffix_runs.common_prefix
    runs = [
        front_coding_round_trip([b"p" * 500 + rng.randbytes(4) for _ in range(100)])
        for _ in range(8)
    ]

    def common_prefix_spy(left, right, known_length):
        bytes_compared.append(
            original_common_prefix(left, right, known_length) - known_length
        )
        return bytes_compared[-1] + known_length

    monkeypatch.setattr(suffix_runs, "common_prefix", common_prefix_spy)

    assert len(list(merge_runs(runs))) == 800
    assert sum(bytes_compared) < 8 * 500 + 4 * 800


@pytest.mark.parametrize(
    ("window", "block_bytes", "crowded_anchor"),
    [
        (100, 1 << 20, 10**6),
        (100, 1_500, 10**6),
        (100, 4_000, 3),
        (13, 3_000, 20),
        (1, 9_000, 20),
    ],
)
def test_removes_overlapping_duplicates_for_any_block_size(
    spark, window, block_bytes, crowded_anchor
):
    documents = generate_overlapping_documents(seed=block_bytes)
    result_df = remove_duplicate_substrings(
        create_documents_df(spark, documents), window, block_bytes, crowded_anchor
    )
    assert_same_rows(result_df, reference_dedup(documents, window))


def test_duplicate_requires_full_window_within_one_document(spark):
    passage = "".join(random.Random(0).choices("abcdefgh", k=100))
    documents = [
        (1, passage),
        (2, passage[:99]),
        (3, passage[99:]),
        (4, f"({passage})"),
    ]
    result_df = remove_duplicate_substrings(create_documents_df(spark, documents))
    assert to_sorted_tuples(result_df, "doc_id", "n_removed") == [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 100),
    ]


def test_edge_case_documents_match_reference(spark):
    documents = edge_case_documents()
    result_df = remove_duplicate_substrings(
        create_documents_df(spark, documents), block_bytes=50_000
    )
    assert_same_rows(result_df, reference_dedup(documents, 100))


def test_query_matches_reference_and_shuffles_texts_once(spark, small_sample, capsys):
    report_df = queries.repeated_passages(spark, small_sample)
    expected = [
        (
            *list(row.values())[:3],
            len(row["spans"]),
            hashlib.sha256(row["kept"]).hexdigest(),
        )
        for row in reference_dedup(read_documents(small_sample), 100)
    ]

    assert sorted(map(tuple, report_df.collect())) == expected
    report_df.explain()
    assert capsys.readouterr().out.count("ReusedExchange") == 2


def test_empty_input_returns_no_rows(spark):
    assert records(remove_duplicate_substrings(create_documents_df(spark, []))) == []
