"""Data skew tests: a hot key with a third of all rows is spread across tasks without changing results."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from daytally.llm import frames
from daytally.llm.exact_dedup import exact_duplicates
from daytally.llm.simhash import simhash_duplicates
from daytally.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpora import create_documents_df, edge_case_documents, generate_text
from tests.support.rows import to_sorted_tuples


def test_salting_prevents_partition_skew_from_hot_key(spark):
    df = spark.range(3_000).withColumn("key", when(col("id") % 3 > 0, col("id")))

    salted_df, num_partitions = frames.with_salted_hash(
        df, xxhash64("key"), lit(1), per_part=300
    )

    assignments = to_sorted_tuples(
        salted_df.select(
            "id", frames.hash_partition_id(col("draw"), num_partitions).alias("part")
        )
    )
    assert [row_id for row_id, _ in assignments] == list(range(3_000))
    assert (
        num_partitions == 10
        and max(Counter(partition_id for _, partition_id in assignments).values()) < 400
    )


@pytest.mark.parametrize(("parts", "tasks"), [(1, 8), (50, 50), (10**9, 64)])
def test_task_count_scales_with_partition_count_within_limits(
    spark, monkeypatch, parts, tasks
):
    monkeypatch.setattr(frames, "MAX_TASKS", 64)
    assert frames.spread(spark.range(10), parts, "id").rdd.getNumPartitions() == tasks


@pytest.mark.parametrize("find", [exact_duplicates, simhash_duplicates])
def test_salted_join_matches_broadcast_join(spark, monkeypatch, setting, find):
    duplicates = [(doc_id, generate_text(40, seed=7)) for doc_id in range(100, 130)]
    docs_df = create_documents_df(spark, edge_case_documents(100) + duplicates)
    broadcast_result = to_sorted_tuples(find(docs_df))

    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(frames, "ROWS_PER_SALT", 4)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")

    assert to_sorted_tuples(find(docs_df)) == broadcast_result


def test_substring_dedup_keeps_one_copy_of_row_duplicated_across_blocks(spark):
    text = generate_text(60, seed=1)
    unique_docs = [(doc_id, generate_text(60, seed=doc_id)) for doc_id in range(10, 70)]

    deduped_df = remove_duplicate_substrings(
        create_documents_df(spark, [(1, text)] * 30 + unique_docs), block_bytes=4_000
    )

    expected = {(1, 0): 1, (1, len(text.encode())): 29} | {
        (doc_id, 0): 1 for doc_id, _ in unique_docs
    }
    assert Counter(to_sorted_tuples(deduped_df, "doc_id", "n_removed")) == expected
