"""Vectorised hashing of byte spans, and a hash table for batch lookups."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import xxhash

from daytally.llm.texts import TextBuffer

# The seed of Spark's xxhash64, and the five primes of the XXH64 specification.
SEED = 42
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5
_STRIPE_BYTES = 32
_SPANS_PER_BATCH = 1 << 13


def hash_spans(texts: TextBuffer, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the unsigned XXH64 hash of each span, bit-identical to Spark's ``xxhash64``."""
    lanes = np.ndarray(len(texts.raw) - 7, "<u8", texts.raw, strides=(1,))
    sizes = ends - starts
    hashes = np.empty(len(starts), np.uint64)
    for offset in range(0, len(starts), _SPANS_PER_BATCH):
        batch = slice(offset, offset + _SPANS_PER_BATCH)
        hashes[batch] = _hash_short_spans(lanes, starts[batch], sizes[batch])
    long_idx = np.flatnonzero(sizes >= _STRIPE_BYTES)
    spans = texts.slices(starts[long_idx], ends[long_idx])
    hashes[long_idx] = np.array(
        [xxhash.xxh64_intdigest(span, SEED) for span in spans], np.uint64
    )
    return hashes


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash per row from unsigned integer columns."""
    state = np.full(len(columns[0]), _P5, np.uint64)
    for column in columns:
        state += column
        _avalanche(state)
    return state


def _hash_short_spans(
    lanes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute XXH64 in bulk for spans shorter than a stripe, where call overhead would dominate."""
    state = sizes.astype(np.uint64) + (SEED + _P5)
    for offset in range(0, _STRIPE_BYTES - 8, 8):
        idx = np.flatnonzero(sizes >= offset + 8)
        lane = _rotate_left(lanes[starts[idx] + offset] * _P2, 31) * _P1
        state[idx] = _rotate_left(state[idx] ^ lane, 27) * _P1 + _P4

    tail = lanes[starts + (sizes & ~7)]
    idx = np.flatnonzero(sizes & 4 != 0)
    word = tail[idx]
    state[idx] = _rotate_left(state[idx] ^ (word & 0xFFFFFFFF) * _P1, 23) * _P2 + _P3
    tail[idx] = word >> 32

    remaining_bytes = sizes & 3
    for byte_idx in range(3):
        idx = np.flatnonzero(remaining_bytes > byte_idx)
        state[idx] = (
            _rotate_left(state[idx] ^ (tail[idx] >> 8 * byte_idx & 0xFF) * _P5, 11)
            * _P1
        )
    return _avalanche(state)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)


def _avalanche(state: np.ndarray) -> np.ndarray:
    state ^= state >> 33
    state *= _P2
    state ^= state >> 29
    state *= _P3
    state ^= state >> 32
    return state


class HashTable(NamedTuple):
    """Linear-probing map from hashes to int32 values, held in two arrays to serialise cheaply."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def with_room_for(cls, num_entries: int) -> HashTable:
        """Create an empty table that holds ``num_entries`` at a load factor of at most 0.5."""
        num_slots = 2 << max(num_entries - 1, 0).bit_length()
        return cls(np.zeros(num_slots, np.uint64), np.full(num_slots, -1, np.int32))

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value for each hash, or -1 if it is missing."""
        mask = len(self.keys) - 1
        slots = hashes.view(np.int64) & mask
        result = self.values[slots]
        pending = np.flatnonzero((result >= 0) & (self.keys[slots] != hashes))
        slots = slots[pending]
        while len(pending):
            slots = (slots + 1) & mask
            result[pending] = values = self.values[slots]
            is_collision = (values >= 0) & (self.keys[slots] != hashes[pending])
            pending = pending[is_collision]
            slots = slots[is_collision]
        return result

    def put(self, hashes: np.ndarray, values: np.ndarray) -> None:
        """Insert entries. The hashes must be distinct and not already in the table."""
        mask = len(self.keys) - 1
        slots = hashes.view(np.int64) & mask
        while len(hashes):
            is_free = self.values[slots] < 0
            self.keys[slots[is_free]] = hashes[is_free]
            inserted = is_free & (self.keys[slots] == hashes)
            self.values[slots[inserted]] = values[inserted]
            hashes = hashes[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) & mask
