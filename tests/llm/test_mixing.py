"""Tests that source mixing meets targets within the epoch cap and that smaller mixes are subsets of larger ones."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, cycle

import pandas as pd
import pytest
from pytest import approx

from daytally import DataError
from daytally.llm import queries
from daytally.llm.mixing import weights_by_name, plan_mix
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    edge_case_documents,
    read_documents,
)
from tests.support.rows import records, to_sorted_tuples


def reference_targets(sizes, weights, budget, max_epochs=2):
    targets, remaining_budget = {}, budget * sum(sizes.values())
    while remaining_weight := sum(
        weights[source] for source in sizes.keys() - targets.keys()
    ):
        shares = {
            s: remaining_budget * weights[s] / remaining_weight
            for s in sizes.keys() - targets.keys()
        }
        capped = {
            s: max_epochs * sizes[s]
            for s, share in shares.items()
            if share > max_epochs * sizes[s]
        }
        targets |= capped or shares
        remaining_budget -= sum(capped.values())
    return dict.fromkeys(sizes, 0) | targets


def check_training_mix(rows, documents):
    word_counts = [
        (doc_id, len((text or "").encode().split())) for doc_id, text in documents
    ]
    assert sort_rows((row["doc_id"], row["size"]) for row in rows) == sort_rows(
        word_counts
    )
    sources = sorted(
        {row["source"] for row in rows}, key=lambda name: (name is None, name)
    )
    rows_by_source = {
        source: [row for row in rows if row["source"] == source] for source in sources
    }
    sizes = {
        source: sum(row["size"] for row in rows_by_source[source]) for source in sources
    }
    targets = reference_targets(sizes, dict(zip(sources, cycle([5, 2, 1]))), 1.5)
    for source, source_rows in rows_by_source.items():
        for row in source_rows:
            assert (row["source_size"], row["target"]) == approx(
                (sizes[source], targets[source])
            )
            assert row["taken"] == row["copies"] * row["size"] and row["copies"] <= 2
        assert abs(sum(r["taken"] for r in source_rows) - targets[source]) <= max(
            r["size"] for r in source_rows
        )


def test_query_meets_all_source_targets(spark, sample):
    check_training_mix(
        records(queries.source_mix(spark, sample)), read_documents(sample)
    )


def test_mix_handles_edge_cases_and_preserves_columns(spark):
    documents = edge_case_documents()
    docs_df = create_documents_df(
        spark, documents, sources=["only blank", *["é", None, "Z", "a", ""] * 3]
    )
    mix = queries.plan_training_mix(docs_df)
    rows = records(mix.allocation(1.5))
    sample_df = mix.sample(docs_df, 1.5)

    check_training_mix(rows, documents)
    assert sample_df.columns == docs_df.columns and set(
        to_sorted_tuples(sample_df)
    ) <= set(to_sorted_tuples(docs_df))
    expected = [
        (row["doc_id"], row["source"]) for row in rows for _ in range(row["copies"])
    ]
    assert to_sorted_tuples(sample_df, "doc_id", "source") == sort_rows(expected)


def test_thresholds_match_full_sort_and_are_monotonic_in_budget(spark):
    rng, budgets = random.Random(0), [0.2, 0.7, 1.3]
    documents = [(doc_id, "w " * rng.randint(1, 30)) for doc_id in range(40_000)]
    docs_df = create_documents_df(
        spark, documents, sources=["hot"] * 8 + [None, "unwanted"]
    )
    mix = plan_mix(docs_df, weights_by_name({"hot": 3, None: 1}), budgets)
    sorted_by_hash = pd.DataFrame(records(mix.sizes)).fillna("null").sort_values("draw")
    sizes = sorted_by_hash.groupby("source")["size"].sum().to_dict()

    previous_copies = Counter()
    for budget in budgets:
        copies = Counter(
            dict(to_sorted_tuples(mix.allocation(budget), "doc_id", "copies"))
        )
        targets = reference_targets(sizes, {"hot": 3, "null": 1, "unwanted": 0}, budget)
        for source, group in sorted_by_hash.groupby("source"):
            cumulative_sizes = list(accumulate([*group["size"]] * 2, initial=0))
            sampled_size = (group["size"] * group.doc_id.map(copies)).sum()
            min_error = min(abs(size - targets[source]) for size in cumulative_sizes)
            assert abs(sampled_size - targets[source]) <= min_error + 1
            assert group.doc_id.map(copies).is_monotonic_decreasing
        assert previous_copies <= copies
        previous_copies = copies
    with pytest.raises(DataError, match="planned for"):
        mix.allocation(0.5)


def test_empty_input_returns_empty_mix(spark):
    assert (
        to_sorted_tuples(
            queries.plan_training_mix(create_documents_df(spark, [])).allocation(1.5)
        )
        == []
    )
