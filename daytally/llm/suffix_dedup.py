"""Exact substring deduplication using a distributed merge sort of the corpus's suffixes.

The corpus is partitioned into blocks once, and three passes reuse that shuffle:

1. Each block counts its anchors (see ``suffix_anchors``). An anchor that occurs only once in the
   corpus cannot be part of a duplicate, so its suffix does not need to be sorted.
2. Each block sorts the suffixes at the remaining anchors and sends them, front-coded, to an owner
   partition chosen by their leading bytes. Each owner merges its runs with a loser tree, which also
   yields the longest common prefix (LCP) of adjacent suffixes, and uses the LCPs to find duplicates.
3. Each block receives its duplicate spans and removes them.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64

from daytally.errors import DataError
from daytally.llm.frames import (
    MAX_ID,
    group_by_partition,
    hash_partition_id,
    spread,
    with_salted_hash,
)
from daytally.llm.hashing import HashTable, hash_rows
from daytally.llm.suffix_anchors import MAX_WINDOW, anchor_length, iter_segments
from daytally.llm.suffix_runs import (
    Item,
    front_encode,
    front_decode,
    merge_runs,
    split_by_sizes,
)
from daytally.llm.texts import TextBuffer, to_utf8_bytes
from daytally.session import arrow_schema, register_pickle_by_value

MIN_REPEAT_BYTES = 100
BLOCK_BYTES = 8 << 20
HOT_ANCHOR_THRESHOLD = 10_000

_ROW_BYTES = 64
_TAG_BYTES = 2
_ANCHOR_SCHEMA = "anchor long, block int, occurrences int"
_RUN_SCHEMA = "owner int, block int, suffixes binary, rests binary, contexts binary, settled binary"
_SPAN_SCHEMA = "block int, spans binary"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, "
    "kept binary"
)
_SUFFIX_DTYPE = np.dtype(
    [
        ("shared", "<u2"),
        ("rest", "<u2"),
        ("context", "<u2"),
        ("doc", "<i8"),
        ("anchor", "<u4"),
    ]
)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    block_bytes: int = BLOCK_BYTES,
    hot_anchor_threshold: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    The corpus is ordered by ``doc_id``, then by offset. Substrings may overlap but never cross
    document boundaries. Each output row has ``doc_id, n_bytes, n_removed``, the maximal removed
    ``spans`` as byte offsets, and the ``kept`` bytes, which may begin or end mid-character.

    ``block_bytes`` bounds the work per task; the result is exact for any value. To limit skew, an
    anchor with more than ``hot_anchor_threshold`` occurrences has its individual windows
    distributed across all owner partitions.

    Null text is treated as empty, and null ids sort last. Rows with the same id are ordered by a
    hash, so one copy of a duplicated row is left intact. Heavily duplicated rows are distributed
    across all blocks. Empty input produces empty output.
    """
    if not 1 <= min_bytes <= MAX_WINDOW:
        raise DataError(f"repeats can be 1 to {MAX_WINDOW} bytes long at least")
    rows = docs.select(col("doc_id").cast("long"), to_utf8_bytes())
    row_bytes = F.length("text").cast("long") + _ROW_BYTES
    rows, num_partitions = with_salted_hash(
        rows, xxhash64("doc_id", "text"), row_bytes, block_bytes
    )
    block_id = hash_partition_id(col("draw"), num_partitions)
    tiebreaker = shiftrightunsigned("draw", 1)
    block_rows = rows.select(
        block_id.alias("block"), tiebreaker.alias("draw"), "doc_id", "text"
    )
    blocks = group_by_partition(block_rows, "block", num_partitions)
    anchor_schema, run_schema, span_schema, result_schema = map(
        arrow_schema, (_ANCHOR_SCHEMA, _RUN_SCHEMA, _SPAN_SCHEMA, _RESULT_SCHEMA)
    )

    def count_anchors(table: pa.Table) -> pa.Table:
        return pa.table(_DocumentBlock(table, min_bytes).anchor_counts(), anchor_schema)

    def sort_suffixes(table: pa.Table, repeated_anchors: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            _DocumentBlock(table, min_bytes).runs(repeated_anchors, num_partitions),
            run_schema,
        )

    def find_duplicate_spans(runs: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(_repeats(runs.to_pylist(), min_bytes), span_schema)

    def remove_spans(table: pa.Table, spans: pa.Table) -> pa.Table:
        return pa.table(
            _DocumentBlock(table, min_bytes).without(spans["spans"].to_pylist()),
            result_schema,
        )

    register_pickle_by_value()
    # Counts are pre-aggregated per block, so a window partition has at most one row per block.
    total_occurrences = F.sum("occurrences").over(Window.partitionBy("anchor"))
    repeated_anchors = (
        spread(
            blocks.applyInArrow(count_anchors, _ANCHOR_SCHEMA), num_partitions, "anchor"
        )
        .select("block", "anchor", total_occurrences.alias("occurrences"))
        .filter(col("occurrences") > 1)
        .select(
            "block",
            "anchor",
            (col("occurrences") > hot_anchor_threshold).alias("crowded"),
        )
    )
    runs = blocks.cogroup(
        group_by_partition(repeated_anchors, "block", num_partitions)
    ).applyInArrow(sort_suffixes, _RUN_SCHEMA)
    spans = group_by_partition(runs, "owner", num_partitions).applyInArrow(
        find_duplicate_spans, _SPAN_SCHEMA
    )
    return blocks.cogroup(
        group_by_partition(spans, "block", num_partitions)
    ).applyInArrow(remove_spans, _RESULT_SCHEMA)


class _DocumentBlock:
    """A block's documents in one buffer, in corpus order so offsets are stable across passes."""

    def __init__(self, table: pa.Table, window: int) -> None:
        ids = table["doc_id"].fill_null(MAX_ID).to_numpy()
        order = np.lexsort([table["draw"].to_numpy(), ids])
        values = table["text"].to_pylist()
        self.number = table["block"][0].as_py()
        self.doc_ids = table["doc_id"].take(order)
        self.ranks = ids[order]
        self.texts = TextBuffer([values[row] for row in order])
        self.window = window

    def anchor_counts(self) -> list[np.ndarray]:
        """Return columns of distinct anchor hashes, the block id and counts within this block."""
        hashes = [segments.hash for segments in iter_segments(self.texts, self.window)]
        anchors, counts = np.unique(
            np.concatenate([np.empty(0, np.int64), *hashes]), return_counts=True
        )
        return [anchors, np.full(len(anchors), self.number), counts]

    def runs(self, repeated_anchors: pa.Table, num_owners: int) -> list[dict]:
        """Build one sorted, front-coded run per owner, plus a row of duplicates found locally."""
        first_offsets, local_duplicates = self._distinct_suffixes(repeated_anchors)
        by_owner = defaultdict(list)
        for (suffix, context), anchor in first_offsets.items():
            partition_key = suffix[: _TAG_BYTES + int.from_bytes(suffix[:_TAG_BYTES])]
            by_owner[zlib.crc32(partition_key) % num_owners].append(
                (suffix, context, anchor)
            )

        runs = [
            {
                "owner": self.number,
                "block": self.number,
                "settled": local_duplicates.tobytes(),
            }
        ]
        for owner, entries in by_owner.items():
            suffixes, contexts, anchors = zip(*sorted(entries))
            records = np.empty(len(entries), _SUFFIX_DTYPE)
            records["shared"], records["rest"], tails = front_encode(suffixes)
            records["context"] = [len(context) for context in contexts]
            records["doc"] = self.ranks[
                np.searchsorted(self.texts.ends, anchors, side="right")
            ]
            records["anchor"] = anchors
            run = {
                "suffixes": records.tobytes(),
                "rests": tails,
                "contexts": b"".join(contexts),
            }
            runs.append({"owner": owner, "block": self.number, **run})
        return runs

    def without(self, packed_spans: list[bytes]) -> list:
        """Remove the given spans from this block's documents and return the result columns."""
        spans = _merge_spans(np.frombuffer(b"".join(packed_spans), np.int64))
        bounds = self.texts.bounds(spans[:, 0]).tolist()
        removed_spans, kept_texts = [], []
        for row, text in enumerate(self.texts.values):
            doc_spans = (
                spans[bounds[row] : bounds[row + 1]] - self.texts.starts[row]
            ).tolist()
            offsets = [0, *(offset for span in doc_spans for offset in span), len(text)]
            removed_spans.append([tuple(span) for span in doc_spans])
            kept_texts.append(
                b"".join(
                    text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
                )
            )
        sizes = self.texts.sizes
        return [
            self.doc_ids,
            sizes,
            sizes - [len(kept) for kept in kept_texts],
            removed_spans,
            kept_texts,
        ]

    def _distinct_suffixes(self, repeated_anchors: pa.Table) -> tuple[dict, np.ndarray]:
        """Deduplicate the segments at repeated anchors within this block.

        Returns the first offset of each distinct segment and the spans of its later duplicates.

        A segment consists of the suffix starting at the anchor and the context preceding it. Each
        suffix is tagged with the prefix length that another suffix must share to be compared with
        it. At a hot anchor, each window becomes a separate segment whose anchor is the full window.
        """
        hot_lookup = HashTable.with_room_for(len(repeated_anchors))
        hot_lookup.put(
            hash_rows([repeated_anchors["anchor"].to_numpy().view(np.uint64)]),
            repeated_anchors["crowded"].to_numpy(),
        )
        raw, window = self.texts.raw, self.window
        anchor_tag, window_tag = (
            size.to_bytes(_TAG_BYTES) for size in (anchor_length(window), window)
        )
        first_offsets: dict[tuple[bytes, bytes], int] = {}
        hot_offsets: dict[tuple[bytes, bytes], int] = {}
        local_duplicates = [_merge_spans([])]
        for segments in (
            iter_segments(self.texts, window) if len(repeated_anchors) else ()
        ):
            hot_flags = hot_lookup.get(hash_rows([segments.hash.view(np.uint64)]))
            candidates = np.column_stack(
                [segments.start, segments.anchor, segments.end, hot_flags]
            )[hot_flags >= 0]
            duplicate_spans = []
            for start, anchor, end, is_hot in candidates.tolist():
                segment = anchor_tag + raw[anchor:end], raw[start:anchor]
                if (hot_offsets if is_hot else first_offsets).setdefault(
                    segment, anchor
                ) != anchor:
                    duplicate_spans += start, end
                elif is_hot:
                    for offset in range(start, end - window + 1):
                        if (
                            first_offsets.setdefault(
                                (window_tag + raw[offset : offset + window], b""),
                                offset,
                            )
                            != offset
                        ):
                            duplicate_spans += offset, offset + window
            local_duplicates.append(_merge_spans(duplicate_spans))
        return first_offsets, np.concatenate(local_duplicates)


def _repeats(runs: list[dict], window: int) -> list[dict]:
    """Merge an owner's runs and return, per block, the spans that also occur earlier."""
    spans: defaultdict[int, list[int]] = defaultdict(list)
    for run in runs:
        if run["settled"]:
            spans[run["block"]] += np.frombuffer(run["settled"], np.int64).tolist()
    for group in _group_by_anchor(
        merge_runs([_read_run(run) for run in runs if run["suffixes"]])
    ):
        for (_, block, anchor), before, after in _find_duplicate_windows(group, window):
            spans[block] += anchor - before, anchor + after
    return [
        {"block": block, "spans": _merge_spans(offsets).tobytes()}
        for block, offsets in spans.items()
    ]


def _read_run(run: dict) -> Iterator[Item]:
    """Decode a run into ``(lcp, suffix, (context, position))``; positions sort in corpus order."""
    records = np.frombuffer(run["suffixes"], _SUFFIX_DTYPE)
    lcps, tail_sizes, context_sizes, doc_ids, anchors = (
        records[name].tolist() for name in _SUFFIX_DTYPE.names
    )
    positions = zip(doc_ids, repeat(run["block"]), anchors)
    contexts = split_by_sizes(run["contexts"], context_sizes)
    return zip(
        lcps, front_decode(lcps, tail_sizes, run["rests"]), zip(contexts, positions)
    )


def _group_by_anchor(merged: Iterable[Item]) -> Iterator[list[tuple]]:
    """Group adjacent suffixes by anchor as ``(lcp, length, context, position)``; skip singletons."""
    group: list[tuple] = []
    for lcp, suffix, (context, position) in merged:
        if lcp < _TAG_BYTES + int.from_bytes(suffix[:_TAG_BYTES]):
            if len(group) > 1:
                yield group
            group, lcp = [], 0
        group.append((lcp - _TAG_BYTES, len(suffix) - _TAG_BYTES, context, position))
    if len(group) > 1:
        yield group


def _find_duplicate_windows(
    group: list[tuple], window: int
) -> Iterator[tuple[tuple, int, int]]:
    """Yield each duplicate's position, with its extent in bytes before and after the anchor.

    Two windows that extend ``after`` bytes past the anchor are equal if their suffixes lie in the
    same interval of LCPs of at least ``after``, and their contexts end in the same ``before`` bytes.
    """
    distinct: list[list] = []
    by_context: dict[bytes, list] = {}
    for lcp, length, context, position in group:
        if lcp < length:
            by_context = {}
        if (existing := by_context.get(context)) is None:
            by_context[context] = [lcp, length, context, position]
            distinct.append(by_context[context])
        else:
            yield max(position, existing[3]), len(context), length
            existing[3] = min(position, existing[3])
    if len(distinct) == 1:
        return

    extents: dict[tuple, list[int]] = {}
    min_after = window - sorted(len(context) for _, _, context, _ in distinct)[-2]
    for after in range(min_after, max(lcp for lcp, *_ in distinct) + 1):
        before = window - after
        earliest: dict[bytes, tuple] = {}
        for lcp, length, context, position in distinct:
            if lcp < after:
                earliest = {}
            if after <= length and before <= len(context):
                context_tail = context[len(context) - before :]
                if (
                    other_position := earliest.setdefault(context_tail, position)
                ) is not position:
                    earliest[context_tail] = min(position, other_position)
                    extents.setdefault(max(position, other_position), [before, after])[
                        1
                    ] = after
    for position, (before, after) in extents.items():
        yield position, before, after


def _merge_spans(offsets: Iterable[int]) -> np.ndarray:
    """Merge overlapping or adjacent spans, given as alternating starts and ends, into sorted rows."""
    spans = np.asarray(offsets, np.int64).reshape(-1, 2)
    starts = np.sort(spans[:, 0])
    ends = np.sort(spans[:, 1])
    gaps = np.ones(len(spans) + 1, bool)
    gaps[1:-1] = starts[1:] > ends[:-1]
    return np.column_stack([starts[gaps[:-1]], ends[gaps[1:]]])
