"""Near-duplicate detection using SimHash fingerprints and pivot-based candidate pruning."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from daytally.errors import DataError
from daytally.llm.frames import (
    broadcast_if_small,
    join_groups,
    select_kept_documents,
    nulls_last_key,
    count_partitions,
    row_key,
    spread,
)
from daytally.llm.hashing import hash_rows, hash_spans
from daytally.llm.texts import TextBuffer, map_texts, concat_ranges
from daytally.operators.components import connected_components, union_pairs
from daytally.operators.joins import join_skewed
from daytally.session import register_pickle_by_value
from daytally.sources.scratch import write_scratch_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SLICE_FINGERPRINTS = 1024
TILE_ROWS_PER_TASK = 1 << 21

_FINGERPRINT_BITS = 64
_NUM_PIVOTS = 32
_EXTRA_BUCKET_BITS = 8


def simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    slice_fingerprints: int = SLICE_FINGERPRINTS,
) -> DataFrame:
    """Return ``doc_id``, the hex ``fingerprint`` and ``component_id`` for each row.

    Fingerprints match if their Hamming distance is at most ``max_distance``, and no match is
    missed. ``component_id`` is the smallest ``doc_id`` in the connected component of matches.

    A text with fewer than ``shingle_words`` words is treated as one shingle. Null or blank texts
    have a zero fingerprint and are matched like any other. Null ids sort last. Duplicate rows are
    preserved. Empty input produces empty output.
    """
    members = _assign_components(docs, shingle_words, max_distance, slice_fingerprints)
    return members.select(
        col("row_key.id").alias("doc_id"),
        lower(lpad(F.hex("fingerprint"), _FINGERPRINT_BITS // 4, "0")).alias(
            "fingerprint"
        ),
        col("keeper.id").alias("component_id"),
    )


def drop_simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns."""
    members = _assign_components(docs, shingle_words, max_distance, SLICE_FINGERPRINTS)
    return select_kept_documents(
        docs, members.withColumn("kept", col("keeper") == col("row_key"))
    )


def compute_fingerprints(values: list[bytes], shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in over half of its word shingles' XXH64 hashes."""
    texts = TextBuffer([b" ".join(value.lower().split()) for value in values])
    starts, ends = texts.words()
    bounds = texts.bounds(starts)
    word_counts = np.diff(bounds)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    first_word = concat_ranges(bounds[:-1], shingle_counts)
    last_word = first_word + np.minimum(word_counts, shingle_words)[text_indices] - 1
    hash_bytes = (
        hash_spans(texts, starts[first_word], ends[last_word])
        .view(np.uint8)
        .reshape(-1, 8)
    )

    bit_table = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        np.float64
    )
    fingerprint_bytes = np.empty((len(texts), 8), np.uint8)
    for byte_index in range(8):
        byte_counts = np.bincount(
            text_indices * 256 + hash_bytes[:, byte_index], minlength=256 * len(texts)
        )
        bit_counts = byte_counts.reshape(-1, 256) @ bit_table
        fingerprint_bytes[:, byte_index] = np.packbits(
            2 * bit_counts > shingle_counts[:, None], axis=1
        )[:, 0]
    return fingerprint_bytes.view(np.int64)[:, 0]


def find_fingerprint_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    slice_fingerprints: int = SLICE_FINGERPRINTS,
) -> DataFrame:
    """Return edges that give the same connected components as all matching ``fingerprint`` pairs.

    Matching fingerprints agree under at least one bit mask, so they share a bucket (``cell``).
    Skewed buckets are split into slices, and each pair of slices (``tile``) is processed by one
    task. The task prunes candidate pairs by pivot distance, verifies the rest and emits only a
    spanning forest. The number of partitions scales with the total rows across all tiles,
    including rows replicated from skewed buckets.
    """
    count = distinct_fingerprints.count()
    masks = build_bucket_masks(count, max_distance)
    bucket_keys = [
        xxhash64(lit(mask_index), col("fingerprint").bitwiseAND(lit(mask)))
        for mask_index, mask in enumerate(masks)
    ]
    bucketed = distinct_fingerprints.select(
        "fingerprint", explode(array(*bucket_keys)).alias("cell")
    )
    skewed_buckets = write_scratch_table(
        bucketed.groupBy("cell")
        .agg(ceil(F.count("*") / slice_fingerprints).alias("slices"))
        .filter(col("slices") > 1)
    )
    num_slices = coalesce("slices", lit(1))
    sliced = bucketed.join(broadcast_if_small(skewed_buckets), "cell", "left").select(
        "fingerprint",
        "cell",
        pmod(xxhash64("fingerprint"), num_slices).alias("own"),
        explode(sequence(lit(0), num_slices - 1)).alias("other"),
    )
    tile_id = xxhash64("cell", least("own", "other"), greatest("own", "other")).alias(
        "tile"
    )

    def find_partition_edges(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile_ids, fingerprints in _rebatch_by_tile(batches):
            nodes, roots = _build_spanning_forest(tile_ids, fingerprints, max_distance)
            yield pa.record_batch({"node": nodes, "root": roots})

    register_pickle_by_value()
    num_slice_pairs = (
        skewed_buckets.select(F.sum(col("slices") * col("slices"))).first()[0] or 0
    )
    num_partitions = count_partitions(
        count * len(masks) + num_slice_pairs * slice_fingerprints, TILE_ROWS_PER_TASK
    )
    tiled = spread(
        sliced.select(tile_id, "fingerprint"), num_partitions, "tile"
    ).sortWithinPartitions("tile")
    return tiled.mapInArrow(find_partition_edges, "node long, root long")


def build_bucket_masks(count: int, max_distance: int) -> list[int]:
    """Build bit masks such that any ``max_distance`` bits are all excluded by at least one mask.

    The bits are split into blocks, with one mask for each way of omitting ``max_distance`` blocks.
    More blocks give more and wider masks, so the number of blocks is chosen to keep buckets small
    for ``count`` fingerprints.
    """
    min_mask_bits = min(count.bit_length() - _EXTRA_BUCKET_BITS, _FINGERPRINT_BITS // 2)
    num_blocks = max_distance + 1
    while _FINGERPRINT_BITS * (num_blocks - max_distance) // num_blocks < min_mask_bits:
        num_blocks += 1
    block_bounds = [
        _FINGERPRINT_BITS * block // num_blocks for block in range(num_blocks + 1)
    ]
    block_masks = [
        (1 << high) - (1 << low) for low, high in zip(block_bounds, block_bounds[1:])
    ]
    masks = [
        sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, slice_fingerprints: int
) -> DataFrame:
    """Return each row's key and fingerprint, and the smallest key in its component (``keeper``)."""
    if shingle_words < 1 or not 0 <= max_distance <= _FINGERPRINT_BITS // 4:
        raise DataError(
            "shingles need a word at least, and the distance must be 0 to 16 bits"
        )
    fingerprinted = write_scratch_table(
        map_texts(
            docs,
            lambda values: [compute_fingerprints(values, shingle_words)],
            "fingerprint long",
            keep=[row_key().alias("row_key")],
        )
    )
    key = col("row_key")
    min_row_key = F.min(struct(nulls_last_key(key["id"]), isnull(key["id"]), key))[
        "row_key"
    ]
    distinct_fingerprints = write_scratch_table(
        fingerprinted.groupBy("fingerprint").agg(
            min_row_key.alias("row_key"), F.count("*").alias("rows")
        )
    )
    components = connected_components(
        find_fingerprint_edges(distinct_fingerprints, max_distance, slice_fingerprints)
    )
    fingerprint_roots = components.union(
        components.select("root", "root").distinct()
    ).toDF("fingerprint", "root")
    duplicates = write_scratch_table(
        distinct_fingerprints.join(fingerprint_roots, "fingerprint", "left")
        .filter(isnotnull("root") | (col("rows") > 1))
        .withColumn("root", coalesce("root", "fingerprint"))
    )
    representatives = join_skewed(
        duplicates,
        duplicates.groupBy("root").agg(min_row_key.alias("keeper")),
        ["root"],
    )
    representatives = representatives.select(
        "fingerprint", "keeper", col("rows").alias("group_size")
    )
    members = join_groups(
        fingerprinted, write_scratch_table(representatives), "fingerprint"
    )
    return members.withColumn("keeper", coalesce("keeper", "row_key"))


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows that are sorted by tile so that no tile is split across batches."""
    carryover = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack([carryover, [column.to_numpy() for column in batch.columns]])
        last_tile_start = np.searchsorted(rows[0], rows[0, -1])
        carryover = rows[:, last_tile_start:]
        yield rows[:, :last_tile_start]
    yield carryover


def _build_spanning_forest(
    tile_ids: np.ndarray, signed_fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a spanning forest over the matching fingerprints in each tile.

    By the triangle inequality, the difference between two fingerprints' distances to any pivot is
    a lower bound on their Hamming distance. Rows are sorted by distance to the first pivot, so each
    is compared only with a short window of following rows. The other pivots prune that window.
    """
    distinct_fingerprints, nodes = np.unique(signed_fingerprints, return_inverse=True)
    unsigned_fingerprints = distinct_fingerprints.view(np.uint64)
    pivots = hash_rows([np.arange(_NUM_PIVOTS, dtype=np.uint64)])
    pivot_distances = np.bitwise_count(unsigned_fingerprints[:, None] ^ pivots).astype(
        np.int8
    )

    order = np.lexsort([pivot_distances[nodes, 0], tile_ids])
    nodes = nodes[order]
    sort_keys = (
        np.unique(tile_ids[order], return_inverse=True)[1] * 2 * _FINGERPRINT_BITS
        + pivot_distances[nodes, 0]
    )
    window_sizes = np.searchsorted(
        sort_keys, sort_keys + max_distance, side="right"
    ) - np.arange(len(sort_keys))

    roots = np.arange(len(distinct_fingerprints))
    active_rows = np.arange(len(sort_keys))
    for offset in range(1, window_sizes.max(initial=0)):
        active_rows = active_rows[window_sizes[active_rows] > offset]
        left = nodes[active_rows]
        right = nodes[active_rows + offset]
        roots_differ = roots[left] != roots[right]
        left = left[roots_differ]
        right = right[roots_differ]
        is_candidate = (
            np.abs(pivot_distances[left] - pivot_distances[right]).max(axis=1)
            <= max_distance
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = (
            np.bitwise_count(unsigned_fingerprints[left] ^ unsigned_fingerprints[right])
            <= max_distance
        )
        union_pairs(roots, left[is_match], right[is_match])
    has_parent = roots != np.arange(len(roots))
    return distinct_fingerprints[has_parent], distinct_fingerprints[roots[has_parent]]
