"""Tests comparing the sharded language model with a dictionary-based Kneser-Ney reference implementation."""

from __future__ import annotations

import shutil
import zlib
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from daytally import DataError, ModelError
from daytally.llm import count_blocks, queries
from daytally.llm.count_blocks import plan_shuffle_hops, encode_blocks, decode_blocks
from daytally.llm.hash_arrays import ShardedHashTable, write_shard
from daytally.llm.language_model import LanguageModel, fit_language_model
from tests.llm.corpora import (
    create_documents_df,
    edge_case_documents,
    generate_text,
    read_documents,
)
from tests.support.rows import assert_same_rows, to_sorted_tuples

BEGIN, END = "begin", "end"


def tokenize(text):
    return [*(text or "").encode().lower().split(), END]


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.frequencies = Counter(token for text in texts for token in tokenize(text))
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.after = defaultdict(dict)
        self.discounts = {}
        self.masses = {}
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            self.discounts[length] = [0, 0.5, 1, 1.5]
            if all(n[k] for k in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                estimates = [
                    1 - 2 * y * n[2] / n[1],
                    2 - 3 * y * n[3] / n[2],
                    3 - 4 * y * n[4] / n[3],
                ]
                self.discounts[length] = (
                    [0, *estimates] if min(estimates) > 0 else self.discounts[length]
                )
            counts = Counter(ngram[1:] for ngram in counts)
        for context, next_token_counts in self.after.items():
            discounts = self.discounts[len(context) + 1]
            backoff_mass = sum(
                discounts[min(count, 3)] for count in next_token_counts.values()
            )
            self.masses[context] = sum(next_token_counts.values()), backoff_mass

    def grams(self, text):
        padded = [BEGIN] * (self.order - 1) + tokenize(text)
        return zip(*(padded[offset:] for offset in range(self.order)))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.frequencies) + 1)
        if ngram[:-1] not in self.after:
            return self.probability(ngram[1:])
        count, (total, backoff_mass) = (
            self.after[ngram[:-1]].get(ngram[-1], 0),
            self.masses[ngram[:-1]],
        )
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (discounted_count + backoff_mass * self.probability(ngram[1:])) / total

    def rows(self, documents):
        smoothed_total = self.frequencies.total() + 0.5 * (len(self.frequencies) + 1)
        for doc_id, text in documents:
            counts = [self.frequencies[token] for token in tokenize(text)]
            score = sum(log10(self.probability(ngram)) for ngram in self.grams(text))
            yield {
                "doc_id": doc_id,
                "n_tokens": len(counts),
                "n_known": sum(count > 0 for count in counts),
                "base_score": sum(
                    log10((count + 0.5) / smoothed_total) for count in counts
                ),
                "score": score,
                "perplexity": 10 ** (-score / len(counts)),
            }


def test_query_fits_on_training_split_and_scores_all_documents(spark, small_sample):
    documents = read_documents(small_sample)
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in documents
    }
    reference = ReferenceModel(
        [text for doc_id, text in documents if not held_out[doc_id]], order=3
    )

    expected = (
        row
        | {
            "held_out": held_out[row["doc_id"]],
            "train_tokens": reference.frequencies.total(),
        }
        for row in reference.rows(documents)
    )
    assert_same_rows(queries.language_model_scores(spark, small_sample), expected)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_reloaded_sharded_model_matches_reference_on_edge_cases(spark, tmp_path, order):
    train_docs = edge_case_documents()
    model_dir = str(tmp_path / "a model")
    eval_docs = [*train_docs, (20, generate_text(500, seed=9) + " never seen")]
    fit_language_model(
        create_documents_df(spark, train_docs),
        order,
        model_dir,
        records_per_shard=3_000,
    )

    scores_df = LanguageModel.load(spark, model_dir).score(
        create_documents_df(spark, eval_docs)
    )

    assert_same_rows(
        scores_df,
        ReferenceModel([text for _, text in train_docs], order).rows(eval_docs),
    )


def test_model_fitted_with_multi_hop_shuffle_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(count_blocks, "FAN_BITS", 2)
    duplicates = [
        (doc_id, generate_text(300, seed=doc_id % 3)) for doc_id in range(100, 130)
    ]
    documents = duplicates + edge_case_documents(20_000)
    docs_df = create_documents_df(spark, documents).repartition(7)

    model = fit_language_model(docs_df, records_per_shard=1_000)

    assert (
        plan_shuffle_hops(model.word_shard_bits),
        plan_shuffle_hops(model.gram_shard_bits),
    ) == ([1, 3], [1, 3, 5])
    reference = ReferenceModel([text for _, text in documents], order=3)
    assert_same_rows(model.score(docs_df), reference.rows(documents))


@pytest.mark.parametrize("shard_bits", [0, 1, 12, 13, 24, 25])
def test_shuffle_plan_limits_fan_out_with_minimal_hops(shard_bits):
    bits_per_hop = np.diff(plan_shuffle_hops(shard_bits), prepend=0)

    assert (
        bits_per_hop.sum() == shard_bits and bits_per_hop.max() <= count_blocks.FAN_BITS
    )
    assert (len(bits_per_hop) - 1) * count_blocks.FAN_BITS < max(shard_bits, 1)


def test_conditional_probabilities_sum_to_one():
    model = ReferenceModel([generate_text(2_000, seed) for seed in range(3)], order=3)
    for context in [
        (BEGIN, BEGIN),
        (b"ka", b"lo"),
        (b"unseen", b"ka"),
        (b"ka", b"unseen"),
    ]:
        probabilities = (
            model.probability((*context, word))
            for word in [*model.frequencies, b"unseen"]
        )
        assert sum(probabilities) == approx(1)


@pytest.mark.parametrize("seen", [[], [(1, None)]])
def test_model_with_empty_vocabulary_can_score(spark, seen):
    model = fit_language_model(create_documents_df(spark, seen))
    eval_docs = [(1, "some words"), (2, None)]

    expected = ReferenceModel([None] * len(seen), 3).rows(eval_docs)
    assert_same_rows(model.score(create_documents_df(spark, eval_docs)), expected)
    assert to_sorted_tuples(model.score(create_documents_df(spark, []))) == []


def test_fit_and_load_reject_existing_directory_without_model(spark, tmp_path):
    with pytest.raises(DataError, match="folder that is new"):
        fit_language_model(create_documents_df(spark, []), folder=str(tmp_path))
    with pytest.raises(ModelError, match="no finished"):
        LanguageModel.load(spark, str(tmp_path))


def test_rejects_model_with_missing_shard(spark, tmp_path):
    docs_df = create_documents_df(spark, [(1, generate_text(50, seed=1))])
    fit_language_model(docs_df, order=1, folder=str(tmp_path / "whole"))
    shutil.copytree(
        tmp_path / "whole", tmp_path / "copy", ignore=shutil.ignore_patterns("0.arrow")
    )

    with pytest.raises(ModelError, match="lacks 1 of its shards"):
        LanguageModel.load(spark, str(tmp_path / "copy")).score(docs_df)


def test_block_encoding_round_trips():
    columns = np.random.default_rng(0).integers(0, 2**64, (4, 500), np.uint64)
    columns >>= np.array([[0], [0], [50], [63]], np.uint64)
    blocks = encode_blocks(list(columns), np.arange(500) // 70)
    assert (decode_blocks(pa.Table.from_batches([blocks])) == columns).all()


@pytest.mark.parametrize("distinct_values", [5, 70_000])
def test_sharded_hash_table_finds_only_stored_keys(tmp_path, distinct_values):
    hashes = np.random.default_rng(0).integers(0, 2**64, 400_000, np.uint64)
    values = np.arange(len(hashes), dtype=np.uint64) % distinct_values + 1
    is_stored = (hashes < 2**63) & (np.arange(len(hashes)) > 1_000)
    write_shard(
        f"file:{tmp_path}", 1, hashes[is_stored], [values[is_stored]], compact=True
    )

    assert (
        ShardedHashTable(str(tmp_path), 1, 1).get(hashes)[0] == values * is_stored
    ).all()
