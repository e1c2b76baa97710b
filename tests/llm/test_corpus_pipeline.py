"""End-to-end tests for the corpus pipeline, where each stage processes the previous stage's output."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from daytally.llm.queries import read_table
from daytally.sources.scratch import write_scratch_table
from daytally.sources.store import Store
from tests.llm.corpora import edge_case_documents, generate_text, write_corpus
from tests.llm.test_packing import expected_pieces, validated_sequence_lengths
from tests.llm.test_toxicity import labelled_corpus
from tests.support.rows import to_sorted_tuples


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(spark, tmp_path):
    documents, labels = labelled_corpus()
    original = generate_text(3_000, seed=50)
    duplicates = [
        (900, f"{original}\n"),
        (901, original),
        (902, f"{original} and more"),
    ]
    corpus_dir = write_corpus(
        tmp_path, documents + duplicates + edge_case_documents(3_000), labels
    )

    results = [read_table(spark, corpus_dir)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(write_scratch_table(stage(spark, results[-1], corpus_dir)))

    *stage_dfs, packed_df = results
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs)
    stage_counts = (Counter(to_sorted_tuples(df, "doc_id", "text")) for df in stage_dfs)
    raw, non_toxic, exact_deduped, near_deduped, mixed = stage_counts
    assert {doc_id for doc_id, _ in raw - non_toxic} == {
        doc_id for doc_id, toxic in labels if toxic
    }
    assert {doc_id for doc_id, _ in non_toxic - exact_deduped} == {
        901,
        1,
        2,
        8,
        10,
        None,
    }
    assert {doc_id for doc_id, _ in exact_deduped - near_deduped} == {902}
    assert mixed.keys() <= near_deduped.keys() and set(mixed.values()) == {1, 2}
    pieces = Counter(piece[:4] for piece in expected_pieces(mixed.elements(), 2048))
    assert (
        Counter(to_sorted_tuples(packed_df, "doc_id", "piece", "start", "length"))
        == pieces
    )
    assert validated_sequence_lengths(packed_df, 2048)


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert (
        to_sorted_tuples(corpus_pipeline.run(spark, write_corpus(tmp_path, []))) == []
    )


def test_publish_resumes_after_interruption_and_restarts_on_new_input(
    spark, tmp_path, monkeypatch
):
    corpus_dir = write_corpus(tmp_path, [(1, "a"), (2, "b"), (3, None)])
    output_dir = f"{tmp_path}/stages"
    calls = []

    def drop_null_text(spark, docs_df, corpus_dir):
        calls.append("with_text")
        return write_scratch_table(docs_df.filter("text IS NOT NULL"))

    def keep_odd_ids(spark, docs_df, corpus_dir):
        calls.append("odd")
        if calls.count("odd") == 1:
            raise InterruptedError
        return docs_df.filter("doc_id % 2 = 1")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("with_text", drop_null_text), ("odd", keep_odd_ids)],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.publish(spark, corpus_dir, output_dir)
    report_df = corpus_pipeline.publish(spark, corpus_dir, output_dir)

    assert calls == ["with_text", "odd", "odd"]
    assert to_sorted_tuples(report_df) == [("odd", 2, 1), ("with_text", 3, 2)]

    corpus_pipeline.main([write_corpus(tmp_path, [(5, "c"), (6, "d")]), output_dir])
    assert to_sorted_tuples(Store(spark, output_dir)["odd"], "doc_id") == [(5,)]
