"""Sharded lookup tables stored as sorted hash arrays and memory-mapped by workers."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from daytally.llm.hashing import hash_rows
from daytally.llm.shared_files import memory_map_table, write_table
from daytally.llm.texts import find_group_starts

_MAX_DICTIONARY_CODES = 1 << 16
_MAX_MAPPED_SHARDS = 4096


def argsort_keys(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort unsigned keys, optimised for keys with distinct high bits.

    Sorting values is several times faster than argsort, so each index is packed into the low bits
    of its key. A stable sort of the nearly sorted keys then resolves ties in the high bits.
    """
    index_bits = len(keys).bit_length()
    packed = keys >> index_bits << index_bits | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = packed.view(np.int64) & (1 << index_bits) - 1
    return order[np.argsort(keys[order], kind="stable")]


def get_shard_ids(hashes: np.ndarray, shard_bits: int) -> np.ndarray:
    """Return the shard id of each hash, taken from its leading ``shard_bits`` bits."""
    return hashes >> 1 >> 63 - shard_bits


def write_shard(
    folder: str,
    shard_bits: int,
    hashes: np.ndarray,
    values: Sequence[np.ndarray],
    compact: bool,
) -> None:
    """Write one shard's distinct hashes and their value columns.

    A ``compact`` shard dictionary-encodes its value rows and stores the code in the low 16 bits of
    each key. An entry then takes 8 bytes, with a false positive about once in 2**48 / entries
    lookups. Shards with too many distinct rows fall back to plain encoding.
    """
    keys = hashes << shard_bits
    encoded = pa.array(hash_rows(values)).dictionary_encode() if compact else None
    if compact := compact and len(encoded.dictionary) <= _MAX_DICTIONARY_CODES:
        codes = encoded.indices.to_numpy()
        order = np.empty(len(encoded.dictionary), np.int64)
        order[codes] = np.arange(len(codes))
        keys = np.sort(
            keys // _MAX_DICTIONARY_CODES * _MAX_DICTIONARY_CODES
            | codes.astype(np.uint64)
        )
    else:
        order = argsort_keys(keys)
        keys = keys[order]
    flat_values = np.column_stack([column[order] for column in values]).ravel()
    arrays = {
        "keys": keys,
        "values": flat_values.astype(np.min_scalar_type(flat_values.max())),
    }
    row = {
        name: pa.LargeListArray.from_arrays([0, len(a)], a)
        for name, a in arrays.items()
    }
    shard_id = get_shard_ids(hashes[:1], shard_bits)[0]
    write_table(f"{folder}/{shard_id}.arrow", pa.table({**row, "compact": [compact]}))


class _Shard(NamedTuple):
    keys: np.ndarray
    values: np.ndarray
    compact: bool


class ShardedHashTable:
    """Reader for memory-mapped shards. Pages are off-heap and shared by all workers on a host."""

    def __init__(self, folder: str, shard_bits: int, columns: int) -> None:
        self._folder = folder
        self._shard_bits = shard_bits
        self._columns = columns
        self._mapped: dict[int, _Shard | None] = {}

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Look up values as an array of shape (columns, hashes), with zeros for missing hashes."""
        order = argsort_keys(hashes)
        sorted_hashes = hashes[order]
        starts = find_group_starts(sorted_hashes)
        distinct = sorted_hashes[starts]
        shard_ids = get_shard_ids(distinct, self._shard_bits)
        keys = distinct << self._shard_bits

        result = np.zeros((len(distinct), self._columns), np.int64)
        bounds = [*find_group_starts(shard_ids).tolist(), len(distinct)]
        for start, end in zip(bounds, bounds[1:]):
            if (shard := self._shard(int(shard_ids[start]))) is None:
                continue
            code_range = _MAX_DICTIONARY_CODES if shard.compact else 1
            search_keys = keys[start:end] // code_range * code_range
            positions = np.minimum(
                np.searchsorted(shard.keys, search_keys), len(shard.keys) - 1
            )
            codes = shard.keys[positions] ^ search_keys
            hits = np.flatnonzero(codes < code_range)
            row_indices = (codes.view(np.int64) if shard.compact else positions)[hits]
            result[start + hits] = shard.values.take(row_indices, axis=0)

        inverse = np.empty(len(hashes), np.int64)
        inverse[order] = np.repeat(
            np.arange(len(starts)), np.diff(starts, append=len(hashes))
        )
        return result.take(inverse, axis=0).T

    def _shard(self, shard_id: int) -> _Shard | None:
        if shard_id not in self._mapped:
            if len(self._mapped) >= _MAX_MAPPED_SHARDS:
                self._mapped.popitem()
            self._mapped[shard_id] = self._map(shard_id)
        return self._mapped[shard_id]

    def _map(self, shard_id: int) -> _Shard | None:
        try:
            table = memory_map_table(f"{self._folder}/{shard_id}.arrow")
        except FileNotFoundError:
            # Empty shards have no file.
            return None
        keys, values = (
            table[name].chunk(0).values.to_numpy() for name in ("keys", "values")
        )
        return _Shard(
            keys, values.reshape(-1, self._columns), table["compact"][0].as_py()
        )
