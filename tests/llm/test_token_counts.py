"""Test that pre-token counting matches the tokenizer libraries' output on full texts."""

from __future__ import annotations

from functools import cache
from itertools import pairwise
from pathlib import Path

import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from daytally import DataError
from daytally.llm import queries
from daytally.llm.texts import TextBuffer
from daytally.llm.token_counts import count_tokens
from daytally.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    edge_case_documents,
    read_documents,
)
from tests.support.rows import to_sorted_tuples

TOKENIZER_FILES = ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *" \t\n\r\v\f.,'!ab1É日\u00a0\u2003\u3000▁\u0301\x85\x1c\x00",
    *("  ", "'s", "the", "<s>", "<|endoftext|>"),
]


@cache
def library_ids(name):
    path = resolve_tokenizer_path(name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def forgetful_encoder(name):
    path = Path(resolve_tokenizer_path(name))
    return Encoder(path.suffix, path.read_bytes(), cache_entries=64)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=6)
)
def test_cached_pre_token_ids_match_full_text_encoding(name, texts):
    encoder = forgetful_encoder(name)
    token_ids, offsets = encoder.ids(TextBuffer([text.encode() for text in texts]))

    assert encoder.cuts_words
    assert [token_ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        *map(library_ids(name), texts)
    ]


def test_falls_back_to_full_text_when_tokenizer_merges_across_words():
    model = tokenizers.models.BPE(
        {"a": 0, " ": 1, "a ": 2, "a a": 3}, [("a", " "), ("a ", "a")]
    )
    encoder = Encoder(".json", tokenizers.Tokenizer(model).to_str().encode())

    assert not encoder.cuts_words
    assert encoder.ids(TextBuffer([b"a a", b""]))[0].tolist() == [3]


@pytest.mark.parametrize(
    ("name", "table_entries"),
    [(TOKENIZER_FILES[0], 0), (TOKENIZER_FILES[0], 50), (TOKENIZER_FILES[2], 50)],
)
def test_edge_case_counts_match_library_in_both_tiers(spark, name, table_entries):
    documents = edge_case_documents()
    counts_df = count_tokens(
        create_documents_df(spark, documents),
        resolve_tokenizer_path(name),
        table_entries,
    )

    texts = [(doc_id, text or "") for doc_id, text in documents]
    expected = [
        (doc_id, len(text.encode()), len(library_ids(name)(text)))
        for doc_id, text in texts
    ]
    assert to_sorted_tuples(counts_df) == sort_rows(expected)


def test_query_counts_tokens_without_shuffle(spark, sample, capsys):
    counts_df = queries.token_counts(spark, sample)
    lengths = [
        (doc_id, len(library_ids(TOKENIZER_FILES[0])(text)))
        for doc_id, text in read_documents(sample)
    ]

    expected = sorted((doc_id, length, length > 4096) for doc_id, length in lengths)
    assert to_sorted_tuples(counts_df, "doc_id", "n_tokens", "over_limit") == expected
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_empty_input_returns_no_counts(spark):
    assert (
        to_sorted_tuples(
            count_tokens(
                create_documents_df(spark, []),
                resolve_tokenizer_path(TOKENIZER_FILES[0]),
            )
        )
        == []
    )


def test_unsupported_tokenizer_format_raises(spark):
    with pytest.raises(DataError, match="neither"):
        count_tokens(create_documents_df(spark, []), "ranks.txt")
