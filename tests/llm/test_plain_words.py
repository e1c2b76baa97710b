"""Tests that the fast paths for plain words and duplicate texts match the tokenizer library's token IDs.

The words in this file are synthetic test data.
"""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer, normalizers

from daytally.llm.plain_words import PlainWordSpec
from daytally.llm.texts import TextBuffer
from daytally.llm.tokenizing import Encoder, resolve_tokenizer_path


@pytest.fixture(params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def content(request):
    return Path(resolve_tokenizer_path(request.param)).read_bytes()


def test_token_ids_match_library_for_arbitrary_characters(content):
    tokenizer = Tokenizer.from_buffer(content)
    rng = random.Random(0)
    characters = [
        *map(chr, range(0x190)),
        *"aeinrst" * 40,
        "́",
        "Σ",
        "'s",
        "<|endoftext|>",
    ]
    words = [
        " " * (i % 3) + "".join(rng.choices(characters, k=i % 8)) for i in range(30_000)
    ]

    assert PlainWordSpec.of(tokenizer).pattern.fullmatch(" Größe")
    expected = [tokenizer.encode(word, add_special_tokens=False).ids for word in words]
    assert (
        Encoder(".json", content).encode([word.encode() for word in words]) == expected
    )


def test_fast_path_is_disabled_for_multi_character_normalizer_or_added_token(content):
    with_normalizer = Tokenizer.from_buffer(content)
    with_added_token = Tokenizer.from_buffer(content)
    with_normalizer.normalizer = normalizers.Replace("ph", "f")
    with_added_token.add_tokens(["ing"])

    assert (
        PlainWordSpec.of(with_normalizer) is None
        and PlainWordSpec.of(with_added_token) is None
    )


def test_duplicate_texts_are_pre_tokenized_once(content, monkeypatch):
    encoder = Encoder(".json", content)
    texts = [b"a b.", b"", b"a b.", b"c", b"c", b""]
    seen = []
    expected = encoder.ids(TextBuffer(texts))
    original_pre_tokens = encoder.pre_tokens
    monkeypatch.setattr(
        encoder,
        "pre_tokens",
        lambda batch: seen.extend(batch.values) or original_pre_tokens(batch),
    )

    actual = encoder.ids_with_repeats(texts)

    assert [array.tolist() for array in actual] == [
        array.tolist() for array in expected
    ]
    assert seen == [b"a b.", b"", b"c"]
