"""Tokenization with a pre-token cache, so that each distinct word is encoded only once."""

from __future__ import annotations

import os
from itertools import chain
from pathlib import Path

import numpy as np
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from daytally.errors import DataError
from daytally.llm.hashing import HashTable, hash_spans
from daytally.llm.plain_words import PlainWordSpec
from daytally.llm.texts import TextBuffer, concat_ranges

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
CACHE_ENTRIES = 1 << 21
_IDS_PER_ENTRY = 5
_ENCODE_BATCH_SIZE = 4096

# Synthetic text covering each kind of boundary where splitting could change the tokenization.
_PROBE_TEXT = (
    " It's one of the  best,   e.g. 3.14... isn't it?\r\n\tNew York\n\n  x = f(a, b); \u00a0 é. "
    '▁ ▁▁ 日本語 \u3000 \u0301a \x1c \x00 <s> a</s> <|endoftext|> b." ends  '
).encode()


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise DataError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(directory, name)


class Encoder:
    """A ``.model`` (sentencepiece) or ``.json`` (tokenizers) tokenizer with a pre-token cache.

    Pre-tokens are spans whose boundaries no token crosses, so concatenating their ids gives the
    ids of the full text. Tokenizers without this property fall back to encoding whole texts.
    The cache is keyed by 64-bit hashes and is cleared when full.
    """

    def __init__(
        self, suffix: str, content: bytes, cache_entries: int = CACHE_ENTRIES
    ) -> None:
        self._marks_spaces = suffix == ".model"
        if self._marks_spaces:
            self._library = sentencepiece.SentencePieceProcessor(model_proto=content)
        else:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._library = tokenizers.Tokenizer.from_buffer(content)
            self._library.no_truncation()
            self._library.no_padding()
            self._plain_words = PlainWordSpec.of(self._library)
        self._cache_entries = cache_entries
        self._empty_cache(cache_entries)
        self.cuts_words = self._survives_cuts()

    def encode(self, spans: list[bytes]) -> list[list[int]]:
        """Encode each span to ids without adding special tokens. Invalid UTF-8 becomes U+FFFD."""
        strings = [span.decode(errors="replace") for span in spans]
        if self._marks_spaces:
            return self._library.encode(strings, num_threads=1)
        word_spec = self._plain_words
        tokenize = self._library.model.tokenize
        plain_mask = [
            word_spec is not None and bool(word_spec.pattern.fullmatch(text))
            for text in strings
        ]
        fallback_texts = [
            text for text, is_plain in zip(strings, plain_mask) if not is_plain
        ]
        encodings = iter(
            self._library.encode_batch_fast(fallback_texts, add_special_tokens=False)
        )
        return [
            (
                [token.id for token in tokenize(text.translate(word_spec.spelling))]
                if is_plain
                else next(encodings).ids
            )
            for text, is_plain in zip(strings, plain_mask)
        ]

    def pre_tokens(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each pre-token, in order."""
        return (
            self._between_cuts(texts) if self.cuts_words else (texts.starts, texts.ends)
        )

    def lengths(
        self,
        texts: TextBuffer,
        starts: np.ndarray,
        ends: np.ndarray,
        hashes: np.ndarray,
    ) -> np.ndarray:
        """Return the token count of each given pre-token."""
        entries = self._entries(texts, starts, ends, hashes)
        return self._offsets[entries + 1] - self._offsets[entries]

    def ids(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, and each text's bounds within it."""
        starts, ends = self.pre_tokens(texts)
        entries = self._entries(texts, starts, ends, hash_spans(texts, starts, ends))
        pool_starts = self._offsets[entries]
        sizes = self._offsets[entries + 1] - pool_starts
        bounds = np.concatenate([[0], np.cumsum(sizes)])[texts.bounds(starts)]
        return self._pool[concat_ranges(pool_starts, sizes)], bounds

    def ids_with_repeats(self, values: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`ids`, but encode duplicate texts (as in a data mix) once and copy the ids."""
        index_by_text: dict[bytes, int] = {}
        inverse = [
            index_by_text.setdefault(value, len(index_by_text)) for value in values
        ]
        ids, bounds = self.ids(TextBuffer(list(index_by_text)))
        if len(index_by_text) == len(values):
            return ids, bounds
        expanded_ids = np.concatenate(
            [ids[bounds[idx] : bounds[idx + 1]] for idx in inverse]
        )
        return expanded_ids, np.concatenate([[0], np.cumsum(np.diff(bounds)[inverse])])

    def _between_cuts(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Split texts into pre-token spans before whitespace that follows a word.

        Sentencepiece prepends a space to its input, so one space is dropped at each split. For
        other tokenizers, a trailing comma or period is also split off, which saves cache entries.
        """
        data = texts.data
        is_space = data == 32 if self._marks_spaces else texts.is_whitespace()
        is_split = np.zeros(len(data), bool)
        is_split[1:] = is_space[1:] & (data[:-1] > 32)
        # Don't split after characters with these lead bytes, which cover all non-ASCII whitespace
        # and sentencepiece's space marker.
        is_split[2:] &= data[:-2] != 0xC2
        is_split[3:] &= data[:-3] - 0xE1 > 2
        if not self._marks_spaces:
            is_split[1:] |= (data[1:] | 2 == ord(".")) & (
                (data[:-1] | 32) - ord("a") < 26
            )
        non_empty = texts.sizes > 0
        text_starts = texts.starts[non_empty]
        text_ends = texts.ends[non_empty]
        is_split[text_ends] = is_split[text_ends - 1] = False
        is_split[text_starts] = True

        starts = np.flatnonzero(is_split)
        first_span_idx = np.searchsorted(starts, text_starts)
        ends = np.roll(starts, -1)
        ends[np.roll(first_span_idx, -1) - 1] = text_ends
        if self._marks_spaces:
            starts += 1
            starts[first_span_idx] = text_starts
        return starts, ends

    def _survives_cuts(self) -> bool:
        if self._marks_spaces:
            pieces = self._library.id_to_piece(list(range(self._library.vocab_size())))
            may_span_words = any("▁" in piece.lstrip("▁") for piece in pieces)
        else:
            added_tokens = self._library.get_added_tokens_decoder().values()
            may_span_words = self._library.pre_tokenizer is None or any(
                token.rstrip or set(token.content) & set(" \t\n\r.,")
                for token in added_tokens
            )
        probe = TextBuffer([_PROBE_TEXT])
        span_ids = self.encode(probe.slices(*self._between_cuts(probe)))
        return (
            not may_span_words
            and list(chain.from_iterable(span_ids)) == self.encode([_PROBE_TEXT])[0]
        )

    def _empty_cache(self, capacity: int) -> None:
        self._table = HashTable.with_room_for(capacity)
        self._offsets = np.zeros(capacity + 1, np.int32)
        self._pool = np.empty(capacity * _IDS_PER_ENTRY, "<u4")
        self._count = 0

    def _entries(
        self,
        texts: TextBuffer,
        starts: np.ndarray,
        ends: np.ndarray,
        hashes: np.ndarray,
    ) -> np.ndarray:
        """Return the cache index of each pre-token, encoding and caching any misses."""
        pool_is_full = self._offsets[self._count] > self._cache_entries * _IDS_PER_ENTRY
        if pool_is_full or self._count + len(hashes) >= len(self._offsets):
            self._empty_cache(max(self._cache_entries, len(hashes)))
        entries = self._table.get(hashes)
        misses = np.flatnonzero(entries < 0)
        new_hashes, first_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        entries[misses] = self._count + inverse
        self._table.put(new_hashes, self._count + np.arange(len(new_hashes)))

        spans = texts.slices(starts[misses[first_idx]], ends[misses[first_idx]])
        for offset in range(0, len(spans), _ENCODE_BATCH_SIZE):
            self._append(self.encode(spans[offset : offset + _ENCODE_BATCH_SIZE]))
        return entries

    def _append(self, encoded: list[list[int]]) -> None:
        start = self._offsets[self._count]
        ends = start + np.cumsum([len(ids) for ids in encoded])
        if ends[-1] > len(self._pool):
            self._pool = np.resize(self._pool, ends[-1] + ends[-1] // 8)
        self._pool[start : ends[-1]] = np.fromiter(chain.from_iterable(encoded), "<u4")
        self._offsets[self._count + 1 : self._count + 1 + len(ends)] = ends
        self._count += len(ends)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file to the workers. The file only needs to exist on the driver."""
    file = Path(path)
    if file.suffix not in (".model", ".json"):
        raise DataError(
            f"{file.name} is neither a sentencepiece .model nor a tokenizers .json"
        )
    return spark.sparkContext.broadcast(
        {"suffix": file.suffix, "content": file.read_bytes()}
    )


def get_worker_encoder(tokenizer: Broadcast) -> Encoder:
    """Return this worker's encoder, stored in the broadcast value to reuse its cache across tasks."""
    state = tokenizer.value
    if "encoder" not in state:
        state["encoder"] = Encoder(state["suffix"], state["content"])
    return state["encoder"]
