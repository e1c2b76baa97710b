"""Test SimHash fingerprints and components against a brute-force all-pairs reference."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from daytally.llm import queries, simhash
from daytally.llm.simhash import (
    build_bucket_masks,
    drop_simhash_duplicates,
    find_fingerprint_edges,
    simhash_duplicates,
)
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    edge_case_documents,
    read_documents,
)
from tests.support.rows import to_sorted_tuples


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def min_node_by_component(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def pairs_within_distance(fingerprints, distance=4):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def reference_components(documents):
    fingerprints = [reference_fingerprint(text) for _, text in documents]
    roots = min_node_by_component(
        fingerprints, pairs_within_distance(set(fingerprints))
    )
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(
        (i, fp) for (i, _), fp in zip(documents, fingerprints) if i is not None
    ):
        min_doc_ids.setdefault(roots[fingerprint], doc_id)
    return sort_rows(
        (i, f"{fp:016x}", min_doc_ids.get(roots[fp]))
        for (i, _), fp in zip(documents, fingerprints)
    )


def test_query_matches_all_pairs_reference(spark, sample):
    actual = to_sorted_tuples(queries.simhash_components(spark, sample))

    assert actual == reference_components(read_documents(sample))
    assert len({component for *_, component in actual}) < len(
        {fingerprint for _, fingerprint, _ in actual}
    )


def test_deduplicates_edge_cases_to_one_row_per_component(spark):
    documents = edge_case_documents()
    docs_df = create_documents_df(spark, documents)
    expected = reference_components(documents)
    deduped_df = drop_simhash_duplicates(docs_df)

    assert to_sorted_tuples(simhash_duplicates(docs_df)) == expected
    assert deduped_df.columns == docs_df.columns and set(
        to_sorted_tuples(deduped_df)
    ) <= set(to_sorted_tuples(docs_df))
    assert to_sorted_tuples(deduped_df, "doc_id") == sort_rows(
        {(component,) for *_, component in expected}
    )


@pytest.mark.parametrize("distance", [0, 2, 4])
def test_splitting_skewed_buckets_preserves_components(spark, distance):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5)))
        for _ in range(900)
    )
    fingerprints = {(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )

    edges = to_sorted_tuples(
        find_fingerprint_edges(fingerprints_df, distance, slice_fingerprints=40)
    )

    expected = min_node_by_component(
        fingerprints, pairs_within_distance(fingerprints, distance)
    )
    assert min_node_by_component(fingerprints, edges) == expected
    assert len(edges) < 8 * len(fingerprints)


def test_partition_count_scales_with_fingerprint_count_and_skew(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS_PER_TASK", 100)

    def count_partitions(fingerprint_expr):
        fingerprints_df = spark.range(400).selectExpr(
            f"{fingerprint_expr} AS fingerprint"
        )
        return find_fingerprint_edges(
            fingerprints_df, 4, slice_fingerprints=100
        ).rdd.getNumPartitions()

    assert count_partitions("xxhash64(id)") == 20
    assert count_partitions("id") > 60


@pytest.mark.parametrize("count", [0, 10**6, 10**8, 10**12])
def test_bucket_masks_tolerate_four_bit_flips_at_any_scale(count):
    rng = random.Random(0)
    masks = build_bucket_masks(count, 4)
    for _ in range(2_000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_empty_input_returns_no_components(spark):
    assert to_sorted_tuples(simhash_duplicates(create_documents_df(spark, []))) == []
