"""Tests that the regex patterns match their specification and the CRF tagger detects secrets they miss.

All credentials in this file are fake test data and grant no access.
"""

from __future__ import annotations

import hashlib
import re
from itertools import pairwise, product

import numpy as np
import pytest
from pytest import approx

from daytally.errors import ModelError
from daytally.llm import queries
from daytally.llm.crf import (
    OUTSIDE,
    TAGS,
    Crf,
    load_crf,
    compute_marginals,
    save_crf,
    viterbi,
)
from daytally.llm.secret_examples import generate_synthetic_examples
from daytally.llm.secret_scan import fit_secret_tagger, find_pattern_spans, scan_secrets
from tests.llm.corpora import (
    create_documents_df,
    edge_case_documents,
    generate_text,
    read_documents,
    write_corpus,
)
from tests.support.rows import records, to_sorted_tuples

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_secret_tagger(
        create_documents_df(spark, [(i, generate_text(100, i)) for i in range(600)])
    )


def reference_matches(text, group=2):
    assignments = (
        m for m in re.finditer(f"(?ai){ASSIGNMENT_PATTERN}", text) if len(m[2]) >= 12
    )
    candidates = [
        *((m.start(group), 0, "assign", m.end(group), 12) for m in assignments),
        *(
            (m.start(), 1, "access", m.end(), 18)
            for m in re.finditer("AKIA[A-Z0-9]+", text)
        ),
        *((m.start(), 2, "hex", m.end(), 16) for m in re.finditer("[0-9a-f]+", text)),
    ]
    return [
        (kind, start, end)
        for start, _, kind, end, min_length in sorted(candidates)
        if end - start >= min_length
    ]


def scan_secret_spans(spark, tagger, texts):
    rows = records(scan_secrets(create_documents_df(spark, enumerate(texts)), tagger))
    rows.sort(key=lambda row: row["doc_id"])
    return [[tuple(span.values()) for span in row["secrets"]] for row in rows]


def path_score(emissions, transitions, path):
    transition_score = sum(transitions[tag_pair] for tag_pair in pairwise(path))
    return emissions[range(len(path)), path].sum() + transition_score


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_forward_backward_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(size=(5, 3))
    transitions = rng.normal(size=(3, 3))
    paths = list(product(TAGS, repeat=5))
    scores = np.array([path_score(emissions, transitions, path) for path in paths])
    boundary_scores = [
        transitions[OUTSIDE, path[0]] + transitions[path[-1], OUTSIDE] for path in paths
    ]
    path_probs = np.exp(scores) / np.exp(scores).sum()
    one_hot_tags = np.eye(3)[paths]

    assert (
        tuple(viterbi(emissions, transitions))
        == paths[np.argmax(scores + boundary_scores)]
    )
    token_marginals, transition_counts = compute_marginals(emissions[None], transitions)
    assert token_marginals[0] == approx(
        np.einsum("p,pti->ti", path_probs, one_hot_tags)
    )
    assert transition_counts == approx(
        np.einsum(
            "p,pti,ptj->ij", path_probs, one_hot_tags[:, :-1], one_hot_tags[:, 1:]
        )
    )


@pytest.mark.parametrize("seed", range(5))
def test_pruned_decoding_matches_full_viterbi(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(-5, 4, (3_000, 3)) * [0, 1, 1]
    transitions = rng.normal(0, 2, (3, 3))
    decoded = Crf(np.empty(0), transitions).decode(emissions)
    assert decoded.any() and decoded.tolist() == viterbi(emissions, transitions)


@pytest.mark.parametrize(
    "text",
    [
        "😀é PassWord : 'abcdefghijkl' token=short secret=0123456789abcdef",
        "token=token: abcdefghijklmnop",
        'api_key":"AKIAABCDEFGHIJKLMN" AKIAABCDEFGHIJKLM apikey\n=abcdefghijklmnop',
        "to\u212aen=abcdefghijklmnop 0123456789abcde x0123456789abcdefX",
    ],
)
def test_patterns_match_leftmost_and_enforce_min_length(text):
    assert sorted(find_pattern_spans(text)) == sorted(reference_matches(text))


def test_tagger_precision_and_recall_on_unseen_examples(spark, tagger):
    examples = list(
        generate_synthetic_examples(
            [generate_text(100, -i) for i in range(1, 300)], files=100, seed=99
        )
    )
    spans_by_doc = scan_secret_spans(
        spark, tagger, [example.text for example in examples]
    )

    expected_spans = {
        (i, *span) for i, example in enumerate(examples) for span in example.spans
    }
    detected_spans = {
        (i, start, end)
        for i, spans in enumerate(spans_by_doc)
        for _, start, end in spans
    }
    crf_spans = {
        (i, start, end)
        for i, spans in enumerate(spans_by_doc)
        for kind, start, end in spans
        if kind == "crf"
    }
    assert len(expected_spans & detected_spans) > 0.9 * len(expected_spans)
    assert (
        len(crf_spans & expected_spans)
        > 0.9 * len(crf_spans)
        > 0.3 * len(expected_spans)
    )


def test_tagger_reports_secret_missed_by_patterns_with_code_point_offsets(
    spark, tagger
):
    key = "ghp_" + "x7Qp2LmZ9aB4cD8eF1gH5iJ3kN6oR0sT2uVw"
    text = f"{generate_text(40, 1)} 😀 {key} {generate_text(40, 2)} write to ann.7@mail2.example.com or 10.0.0.1"
    assert scan_secret_spans(spark, tagger, [text]) == [
        [("crf", text.index(key), text.index(key) + 40)]
    ]


def test_tagger_weights_round_trip_through_save_and_load(spark, tagger, tmp_path):
    path = f"{tmp_path}/tagger.json"
    with pytest.raises(ModelError, match="no tagger"):
        load_crf(spark, path)

    save_crf(spark, tagger, path)

    for loaded, fitted in zip(load_crf(spark, path), tagger, strict=True):
        assert loaded.dtype == fitted.dtype and np.array_equal(loaded, fitted)


def test_edge_case_documents_are_scanned_fully_and_independently(spark, tagger):
    documents = [
        (doc_id, text and f"{text} secret=Zx81kLq07Pw3")
        for doc_id, text in edge_case_documents()
    ]
    docs_df = create_documents_df(spark, documents)
    rows = records(scan_secrets(docs_df, tagger))

    assert [row["doc_id"] for row in rows] == [doc_id for doc_id, _ in documents]
    for row, (_, text) in zip(rows, documents):
        matches = [
            tuple(span.values()) for span in row["secrets"] if span["kind"] != "crf"
        ]
        assert matches == reference_matches(text or "")
    assert to_sorted_tuples(
        scan_secrets(docs_df.repartition(7), tagger)
    ) == to_sorted_tuples(scan_secrets(docs_df, tagger))


def test_query_hashes_pattern_matches_and_rarely_flags_prose(spark, sample):
    rows_by_id = {
        row["doc_id"]: row for row in records(queries.secret_spans(spark, sample))
    }

    for doc_id, text in read_documents(sample):
        row, matches = rows_by_id[doc_id], reference_matches(text, group=0)
        expected_spans = [":".join(map(str, match)) for match in matches]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row["spans"].split(",") if span[:3] not in ("", "crf")
        ] == expected_spans
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == [match[0] for match in matches].count(kind)
    assert any(row["n_assign"] for row in rows_by_id.values())
    assert (
        sum("crf" in row["spans"] for row in rows_by_id.values())
        < len(rows_by_id) / 100
    )


def test_query_assignment_span_starts_at_keyword(spark, tmp_path):
    text = "😀 Token = '0123456789abcdef' password=tooshort"
    [row] = records(queries.secret_spans(spark, write_corpus(tmp_path, [(1, text)])))

    assert (row["n_assign"], row["n_access"], row["n_hex"]) == (1, 0, 1)
    assert row["base_sha256"] == hashlib.sha256(b"assign:2:27,hex:11:27").hexdigest()


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        to_sorted_tuples(queries.secret_spans(spark, write_corpus(tmp_path, []))) == []
    )
