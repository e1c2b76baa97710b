"""Credential detection using regex patterns for simple cases and a CRF tagger for the rest."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from daytally.llm.crf import BEGIN, INSIDE, OUTSIDE, Crf, fit_crf
from daytally.llm.frames import bounded_sample
from daytally.llm.secret_examples import LabelledExample, generate_synthetic_examples
from daytally.llm.secret_features import FEATURE_COUNT, extract_token_features
from daytally.llm.texts import TextBuffer, map_texts

TAGGER_KIND = "crf"
SAMPLE_DOCUMENTS = 600

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        12,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile(r"([0-9a-f]{16,})"), 16),
}

_SECRET_KINDS = (*PATTERNS, TAGGER_KIND)
_PASSAGE_CHARACTERS = 600
_NUM_EXAMPLE_FILES = 400
_FORBIDDEN_TAG_SCORE = -1e3

Span = tuple[str, int, int]


def fit_secret_tagger(
    docs: DataFrame,
    reviewed_examples: Iterable[LabelledExample] = (),
    sample_documents: int = SAMPLE_DOCUMENTS,
    seed: int = 0,
) -> Crf:
    """Train a CRF tagger on one passage from each of at most ``sample_documents`` documents.

    The passages provide examples of ordinary text in this corpus. Positive labels come from regex
    matches in them, synthetic secrets injected by ``secret_examples``, and ``reviewed_examples``.
    Training also works on an empty corpus.
    """
    text = make_valid_utf8(coalesce("text", lit("")))
    max_start = greatest(length(text) - _PASSAGE_CHARACTERS + 1, lit(1))
    start = (pmod(xxhash64("doc_id", lit(seed)), max_start) + 1).cast("int")
    passages = docs.select(
        "doc_id", text.substr(start, lit(_PASSAGE_CHARACTERS)).alias("text")
    )
    sample = [row.text for row in bounded_sample(passages, sample_documents).collect()]

    examples = [
        LabelledExample(
            text,
            [
                *spans,
                *_find_uncovered_spans(
                    [span[1:] for span in find_pattern_spans(text)], spans
                ),
            ],
        )
        for text, spans in generate_synthetic_examples(sample, _NUM_EXAMPLE_FILES, seed)
    ]
    examples += reviewed_examples
    texts = TextBuffer([example.text.encode() for example in examples])
    tokens = extract_token_features(texts)
    tags = np.full(len(tokens.starts), OUTSIDE)
    for offset, (text, spans) in zip(texts.starts, examples):
        for span in spans:
            start, end = (
                offset + len(text[:char_offset].encode()) for char_offset in span
            )
            first_token = np.searchsorted(tokens.ends, start, side="right")
            tags[first_token : np.searchsorted(tokens.starts, end)] = INSIDE
            tags[first_token] = BEGIN
    return fit_crf(tokens.features, tags, FEATURE_COUNT)


def scan_secrets(
    docs: DataFrame, tagger: Crf, whole_matches: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` (``kind``, ``start``, ``end``) per row, without a shuffle.

    Offsets are in code points, and the end is exclusive. An assignment's span covers its value, or
    starts at its keyword if ``whole_matches`` is set. Spans are sorted by start, then by kind.
    All regex matches are included, plus any tagger spans that they do not fully cover. The tagger
    is broadcast as 5 MB of weights.

    Null or empty texts have no secrets, and long texts are scanned in full. Duplicate rows and
    rows with null ids are preserved. Empty input produces empty output.
    """
    tagger_broadcast = docs.sparkSession.sparkContext.broadcast(tuple(tagger))

    def scan_batch(values: list[bytes]) -> list[list[list[Span]]]:
        spans_per_text = []
        for value, byte_offsets in zip(
            values,
            _predict_span_offsets(Crf(*tagger_broadcast.value), TextBuffer(values)),
        ):
            spans = find_pattern_spans(value.decode(errors="replace"), whole_matches)
            char_offsets = _to_code_point_offsets(value, byte_offsets)
            tagger_spans = _find_uncovered_spans(
                list(zip(char_offsets[::2], char_offsets[1::2])),
                [span[1:] for span in spans],
            )
            spans += [(TAGGER_KIND, start, end) for start, end in tagger_spans]
            spans_per_text.append(
                sorted(spans, key=lambda span: (span[1], _SECRET_KINDS.index(span[0])))
            )
        return [spans_per_text]

    return map_texts(
        docs, scan_batch, "secrets array<struct<kind: string, start: long, end: long>>"
    )


def find_pattern_spans(text: str, whole_matches: bool = False) -> list[Span]:
    """Return each pattern's leftmost, non-overlapping matches that meet its minimum length."""
    return [
        (kind, *match.span(0 if whole_matches else 1))
        for kind, (pattern, min_length) in PATTERNS.items()
        if kind != "assign" or ":" in text or "=" in text
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]


def _predict_span_offsets(tagger: Crf, texts: TextBuffer) -> Iterator[list[int]]:
    """Yield each text's predicted spans as flat byte offsets: ``[start, end, start, end, ...]``."""
    tokens = extract_token_features(texts)
    emissions = tagger.emissions(tokens.features)
    emissions[texts.data[tokens.starts] == ord("\n"), BEGIN:] = _FORBIDDEN_TAG_SCORE
    tags = tagger.decode(emissions)
    is_continuation = (tags == INSIDE) & (np.roll(tags, 1) != OUTSIDE)
    starts = tokens.starts[(tags != OUTSIDE) & ~is_continuation]
    ends = tokens.ends[(tags != OUTSIDE) & ~np.roll(is_continuation, -1)]
    spans = np.column_stack([starts, ends])
    for offset, (start_index, end_index) in zip(
        texts.starts, pairwise(texts.bounds(starts))
    ):
        yield (spans[start_index:end_index] - offset).ravel().tolist()


def _to_code_point_offsets(value: bytes, byte_offsets: list[int]) -> list[int]:
    """Convert ascending byte offsets to code point offsets."""
    chunks = (value[start:end] for start, end in pairwise([0, *byte_offsets]))
    return list(accumulate(len(chunk.decode(errors="replace")) for chunk in chunks))


def _find_uncovered_spans(
    spans: Sequence[tuple[int, int]], existing_spans: Sequence[tuple[int, int]]
) -> Sequence[tuple[int, int]]:
    """Return the spans with at least one character not covered by ``existing_spans``."""
    if not spans or not existing_spans:
        return spans
    covered = np.zeros(max(end for _, end in [*spans, *existing_spans]), bool)
    for start, end in existing_spans:
        covered[start:end] = True
    return [(start, end) for start, end in spans if not covered[start:end].all()]
