"""Minimizer-based sampling of a small set of suffixes sufficient to find every repeated window.

A *window* is any substring of the minimum repeat length. Its *anchor* (minimizer) is the short
substring in it with the smallest hash, so equal windows have equal anchors at the same offset.
Consecutive windows usually share an anchor, and those that do form a *segment*.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from daytally.llm.texts import TextBuffer, find_group_starts

_POSITION_BITS = 17
_WINDOWS_PER_BATCH = 1 << 15
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

MAX_WINDOW = 1 << 14


class Segments(NamedTuple):
    """Start, anchor and end offsets for a batch of segments, with their anchor hashes."""

    start: np.ndarray
    anchor: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def anchor_length(window_size: int) -> int:
    """Return the largest power of two that fits in a third of the window.

    This is long enough to make chance matches rare, yet short enough for many windows to share.
    """
    return 1 << max(window_size // 3, 1).bit_length() - 1


def iter_segments(texts: TextBuffer, window_size: int) -> Iterator[Segments]:
    """Yield bounded batches of segments, in order, that cover every window exactly once."""
    anchor_size = anchor_length(window_size)
    fits_window = texts.sizes >= window_size
    range_starts = texts.starts[fits_window]
    range_ends = texts.ends[fits_window] - window_size + 1
    range_bounds = np.column_stack([range_starts, range_ends]).ravel()
    for batch_start in range(0, range_ends.max(initial=0), _WINDOWS_PER_BATCH):
        batch_end = min(batch_start + _WINDOWS_PER_BATCH, range_ends[-1])
        hashes = _rolling_hashes(
            texts.data[batch_start : batch_end + window_size - 1], anchor_size
        )
        packed_keys = hashes >> _POSITION_BITS << _POSITION_BITS
        packed_keys |= np.arange(len(packed_keys))
        minimizers = _sliding_minima(packed_keys, window_size - anchor_size + 1)

        bounds_in_batch = range_bounds[
            slice(*np.searchsorted(range_bounds, [batch_start, batch_end]))
        ]
        run_starts = np.unique(
            np.concatenate(
                [find_group_starts(minimizers) + batch_start, bounds_in_batch]
            )
        )
        run_ends = np.append(run_starts[1:], batch_end)
        in_range = np.searchsorted(range_bounds, run_starts, side="right") % 2 == 1
        run_starts = run_starts[in_range]
        run_ends = run_ends[in_range]
        anchors = minimizers[run_starts - batch_start] & (1 << _POSITION_BITS) - 1
        yield Segments(
            run_starts,
            anchors + batch_start,
            run_ends - 1 + window_size,
            hashes[anchors],
        )


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute the polynomial hash of every substring of ``length`` (a power of two) by doubling."""
    hashes = (data.astype(np.uint64) + 1) * _HASH_MULTIPLIER
    current_length = 1
    while current_length < length:
        combined = hashes[:-current_length] * pow(
            _HASH_MULTIPLIER, current_length, 1 << 64
        )
        combined += hashes[current_length:]
        hashes = combined
        current_length = 2 * current_length
    return hashes.view(np.int64)


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
