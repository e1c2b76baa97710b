"""Test the toxicity classifier for held-out accuracy and label leakage.

The insults in this file are made up for the test.
"""

from __future__ import annotations

import random
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pytest import approx

from daytally.llm import queries
from daytally.llm.texts import TextBuffer
from daytally.llm.toxicity import ToxicityModel, fit_toxicity
from daytally.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    dense_features,
    document_frequencies,
)
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    edge_case_documents,
    generate_text,
    write_corpus,
)
from tests.support.rows import read_table, records, to_sorted_tuples

INSULTS = ["grobnik", "grobnika", "zwarf", "plonkus"]


def labelled_corpus(size=300):
    """Return documents and their labels. Every sixth document contains insults."""
    rng, documents = random.Random(0), []
    for doc_id in range(100, 100 + size):
        words = generate_text(rng.randint(20, 200), doc_id).split(" ")
        for _ in range(rng.randint(2, 4) * (doc_id % 6 == 0)):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        documents.append((doc_id, " ".join(words)))
    return documents, [(doc_id, int(doc_id % 6 == 0)) for doc_id, _ in documents]


def test_dense_features_match_expected_values():
    lexicon = Lexicon(
        pa.array(["zwarf", "grob-"]), np.array([900, 900]), np.array([0, 0]), 0.1
    )
    texts = TextBuffer([b"YOU big zw4rf, GROBNIKS!!", b"", b"zwarf", b"you"])

    toxic, empty, insult_only, _ = (
        dict(zip(FEATURES, row)) for row in dense_features(texts, lexicon)
    )

    assert (toxic["strong_hits"], toxic["strong_density"]) == (2, 0.5)
    assert toxic["second_person_proximity"] == approx(1 / 2, rel=0.01)
    assert (toxic["shouted_word_rate"], toxic["obfuscation_rate"]) == (0.5, 0.25)
    assert (toxic["capitals_rate"], toxic["punctuation_rate"]) == (11 / 25, 3 / 25)
    assert not any(empty.values()) and insult_only["second_person_proximity"] == 0


def test_terms_count_once_per_document_and_training_features_are_leave_one_out():
    texts = TextBuffer([b"Zwarfs zwarfs zwarfy", b"zwarfs", b"ok"])
    labels = np.array([1, 1, 0])
    counts = document_frequencies(texts, labels)
    lexicon = Lexicon(
        counts["term"], counts["toxic"].to_numpy(), counts["clean"].to_numpy(), 0.1
    )

    toxic_counts = dict(zip(counts["term"].to_pylist(), lexicon.toxic))
    assert toxic_counts == {"zwarfs": 2, "zwarfy": 1, "zwar-": 2, "zwarf-": 2, "ok": 0}
    assert dense_features(texts, lexicon)[:, 0].tolist() == [1, 1, 0]
    assert dense_features(texts, lexicon, labels)[:, 0].tolist() == [0, 0, 0]


def test_query_is_accurate_on_held_out_labels(spark, sample):
    # Only the largest sample has more than a handful of toxic examples in every language.
    sample = str(Path(sample).with_name("sf0.1"))
    scores = pd.DataFrame(records(queries.toxicity_scores(spark, sample)))
    test_set = scores[scores.held_out].merge(pd.DataFrame(read_table(sample, "labels")))

    assert len(scores) == len(read_table(sample, "documents"))
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in scores.doc_id
    ]
    true_positives = (test_set.predicted & test_set.toxic).sum()
    assert (
        true_positives >= 0.8 * test_set.toxic.sum() > 0
        and true_positives >= 0.8 * test_set.predicted.sum()
    )
    assert ((test_set.score - test_set.toxic) ** 2).mean() < 0.03


def test_held_out_labels_are_excluded_from_training(spark, tmp_path, monkeypatch):
    documents, labels = labelled_corpus()
    monkeypatch.setattr(
        queries, "fit_toxicity", lambda _, labels_df: to_sorted_tuples(labels_df)
    )
    train_labels = queries.train_toxicity_model(
        spark, write_corpus(tmp_path, documents, labels)
    )
    assert train_labels == [
        label for label in labels if zlib.crc32(b"%d" % label[0]) % 4 != 2
    ]


def test_fit_save_load_and_score_handle_edge_cases(spark, tmp_path):
    documents, labels = labelled_corpus()
    labels += [(1, 0), (2, None), (None, 1), (8, 0), (8, 0), (77_777, 1)]
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    fit_toxicity(
        create_documents_df(spark, documents + edge_case_documents()), labels_df
    ).save(spark, str(tmp_path))
    model = ToxicityModel.load(spark, str(tmp_path))
    toxic_documents = [
        (50, f"{generate_text(60, 1)} gr0bnik ZWARF plonkus"),
        (51, f"grobnikov zwarfs {generate_text(40, 2)}"),
    ]
    docs_df = create_documents_df(spark, edge_case_documents() + toxic_documents)

    scores = to_sorted_tuples(model.score(docs_df))
    filtered_df = model.drop_toxic(docs_df)

    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [doc_id for doc_id, score in scores if score >= 0.3] == [50, 51]
    assert filtered_df.columns == docs_df.columns
    assert to_sorted_tuples(filtered_df, "doc_id", "text") == sort_rows(
        edge_case_documents()
    )
    assert to_sorted_tuples(model.score(create_documents_df(spark, []))) == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(4, 1), (5, 0), (6, 0), (7, 0)], 0.25)]
)
def test_falls_back_to_base_rate_with_too_few_examples(spark, labels, score):
    docs_df = create_documents_df(spark, edge_case_documents(10))
    model = fit_toxicity(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert set(to_sorted_tuples(model.score(docs_df), "score")) == {(score,)}
