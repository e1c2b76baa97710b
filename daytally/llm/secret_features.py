"""Feature extraction for the secret tagger: token shape, neighbouring tokens and file kind."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np

from daytally.llm.hashing import hash_spans
from daytally.llm.texts import TextBuffer, build_byte_table, segment_sums

_HEX, _LOWER, _UPPER, _DIGIT, _FOREIGN, _KEY_MARK, _ADDRESS_MARK, _OTHER_MARK = (
    1 << bit for bit in range(8)
)
_BYTE_CLASSES = build_byte_table(
    [
        (string.ascii_lowercase.encode(), _LOWER),
        (b"abcdef", _HEX),
        (string.ascii_uppercase.encode(), _UPPER),
        (string.digits.encode(), _DIGIT),
        (range(128, 256), _FOREIGN),
        (b"+/_-=", _KEY_MARK),
        (b".@:", _ADDRESS_MARK),
        (b" \t\v\f\r", 0),
    ],
    other=_OTHER_MARK,
)
_ALPHABETS = build_byte_table(
    [(string.ascii_uppercase.encode(), 1), (string.digits.encode(), 2)], other=0
)
_LENGTH_BUCKETS = np.searchsorted(
    [2, 4, 8, 12, 16, 24, 40], np.arange(41), side="right"
)
_SWITCH_BUCKETS = np.searchsorted([2, 4, 8], np.arange(9), side="right")
_NUM_SHAPES = 256 * 8 * 4
_NUM_WORD_BUCKETS = 1 << 16
_WORD_CONTEXT_OFFSETS = (-3, -2, -1, 0, 1)
_SHAPE_CONTEXT_OFFSETS = (-2, -1, 1, 2)
_NUM_FILE_KINDS = 16
_FEATURE_GROUP_SIZES = [
    *(_NUM_SHAPES, _NUM_SHAPES, 256 * 4, 32 * 32, 32 * _NUM_FILE_KINDS),
    *[_NUM_SHAPES] * len(_SHAPE_CONTEXT_OFFSETS),
    *[_NUM_WORD_BUCKETS] * len(_WORD_CONTEXT_OFFSETS),
]

FEATURE_COUNT = sum(_FEATURE_GROUP_SIZES)


class TokenFeatures(NamedTuple):
    """Token offsets and feature indices, with one row of indices per feature group.

    A token is an alphanumeric run, a single punctuation character or a newline.
    """

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


def extract_token_features(texts: TextBuffer) -> TokenFeatures:
    """Tokenize texts and extract features. Each text ends with a newline that no feature crosses."""
    byte_classes = texts.classes(_BYTE_CLASSES)[: texts.ends[-1] + 2].copy()
    byte_classes[[0, -1]] = 0
    in_word = byte_classes - 1 < _FOREIGN
    is_boundary = ~(in_word[1:] & in_word[:-1])
    starts = np.flatnonzero(is_boundary & (byte_classes[1:] != 0)) + 1
    ends = np.flatnonzero(is_boundary & (byte_classes[:-1] != 0)) + 1

    alphabets = texts.classes(_ALPHABETS)[: len(byte_classes)]
    switch_positions = np.flatnonzero(~is_boundary & (alphabets[1:] != alphabets[:-1]))
    switch_counts = np.bincount(
        np.searchsorted(ends, switch_positions, side="right"), minlength=len(starts)
    )
    class_masks = np.bitwise_or.reduceat(byte_classes, starts).astype(np.int64)
    token_buckets = _bucket_length_and_switches(ends - starts, switch_counts)

    # Tokens with no whitespace between them form a cluster, such as a hyphenated API key.
    is_attached = np.append(False, starts[1:] == ends[:-1])
    is_newline = texts.data[starts] == ord("\n")
    is_attached &= ~is_newline & ~np.roll(is_newline, 1)
    cluster_starts = np.flatnonzero(~is_attached)
    cluster_ids = np.cumsum(~is_attached) - 1
    cluster_bounds = np.append(cluster_starts, len(starts))
    cluster_masks = np.bitwise_or.reduceat(class_masks, cluster_starts)[cluster_ids]
    cluster_buckets = _bucket_length_and_switches(
        ends[cluster_bounds[1:] - 1] - starts[cluster_starts],
        segment_sums(switch_counts, cluster_bounds),
    )[cluster_ids]

    bounds = texts.bounds(starts)
    shapes = class_masks * 32 + token_buckets
    lowercased = TextBuffer([value.lower() for value in texts.values])
    word_buckets = (
        hash_spans(lowercased, starts, ends).view(np.int64) & _NUM_WORD_BUCKETS - 1
    )
    features = np.stack(
        [
            shapes,
            cluster_masks * 32 + cluster_buckets,
            class_masks * 4 + is_attached * 2 + np.roll(is_attached, -1),
            token_buckets * 32 + cluster_buckets,
            cluster_buckets * _NUM_FILE_KINDS
            + _classify_file_kinds(texts, class_masks, bounds).repeat(np.diff(bounds)),
            *(
                _shift_within_text(shapes, bounds, offset)
                for offset in _SHAPE_CONTEXT_OFFSETS
            ),
            *(
                _shift_within_text(word_buckets, bounds, offset)
                for offset in _WORD_CONTEXT_OFFSETS
            ),
        ]
    )
    features += np.cumsum([0, *_FEATURE_GROUP_SIZES[:-1]])[:, None]
    return TokenFeatures(starts, ends, features)


def _bucket_length_and_switches(
    lengths: np.ndarray, switch_counts: np.ndarray
) -> np.ndarray:
    """Assign one of 32 buckets by length and by case/digit switches, which are typical of keys."""
    return _LENGTH_BUCKETS.take(lengths, mode="clip") * 4 + _SWITCH_BUCKETS.take(
        switch_counts, mode="clip"
    )


def _shift_within_text(
    values: np.ndarray, bounds: np.ndarray, offset: int
) -> np.ndarray:
    """Return the value ``offset`` tokens away from each token, or 0 if that is outside its text."""
    shifted = np.roll(values, -offset)
    for distance in range(abs(offset)):
        edge_indices = (
            bounds[:-1] + distance if offset < 0 else bounds[1:] - 1 - distance
        )
        shifted[np.clip(edge_indices, bounds[:-1], bounds[1:] - 1)] = 0
    return shifted


def _classify_file_kinds(
    texts: TextBuffer, class_masks: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Classify each text by punctuation density, line length and whether it is a key file."""
    punctuation_ratios = segment_sums(class_masks > 2 * _FOREIGN - 1, bounds) / np.diff(
        bounds
    )
    has_short_lines = [
        len(text) < 60 * (text.count(b"\n") + 1) for text in texts.values
    ]
    is_key_file = [b"PRIVATE KEY" in text for text in texts.values]
    return (
        np.searchsorted([0.2, 0.35, 0.5], punctuation_ratios) * 4
        + np.array(has_short_lines) * 2
        + is_key_file
    )
