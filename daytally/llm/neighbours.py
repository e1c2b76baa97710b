"""Nearest-neighbour search by inner product, as a block matrix join over int8-quantised vectors."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from daytally.errors import DataError
from daytally.llm.frames import hash_partition_id, count_partitions, spread
from daytally.session import arrow_schema, register_pickle_by_value
from daytally.sources.scratch import write_scratch_table

BLOCK_COMPONENTS = 1 << 19

_PAIRS_PER_BATCH = 1 << 19
_CODE_RANGE = 127
_ROUNDING_TOLERANCE = 1e-9
_LISTS_PER_BATCH = 1024
_NEIGHBOUR_LIST_SCHEMA = "query_id long, ids array<long>, scores array<double>"


class QuantisedVectors(NamedTuple):
    """Vectors approximated as ``scale * codes``, with their norms and quantisation error norms."""

    codes: np.ndarray
    scale: np.ndarray
    norm: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        """Quantise each vector to int8, scaling by its largest absolute component."""
        max_abs = np.abs(vectors).max(axis=1)
        scaled = vectors / max_abs[:, None] * _CODE_RANGE
        codes = np.rint(scaled)
        scale = max_abs / _CODE_RANGE
        norm = np.linalg.norm(scaled, axis=1)
        residual_norm = np.linalg.norm(scaled - codes, axis=1)
        error = residual_norm + _ROUNDING_TOLERANCE * norm
        return cls(codes.astype(np.int8), scale, scale * norm, scale * error)

    def product_bounds(self, other: QuantisedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on every pairwise inner product, using Cauchy-Schwarz.

        The integer codes are multiplied in a floating-point dtype wide enough to stay exact.
        """
        dtype = (
            np.float32 if self.codes.shape[1] * _CODE_RANGE**2 < 1 << 24 else np.float64
        )
        estimate = (
            self.codes.astype(dtype) @ other.codes.astype(dtype).T
        ) * other.scale
        estimate *= self.scale[:, None]
        error_terms = np.column_stack([self.error, self.norm + self.error])
        error_bound = error_terms @ np.vstack([other.norm, other.error])
        return estimate - error_bound, estimate + error_bound


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product: ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and ``embedding``, and are split into blocks of ``block_components``
    values. Each pair of blocks forms a tile, so neither side is broadcast. Each tile bounds its
    inner products from int8 codes and rescores, in double precision, only the pairs that could be
    in the top ``k``. The bounds always hold, so the result matches a brute-force search.

    Self-matches are excluded, and only vectors of equal dimension are compared. Ties go to the
    smaller id. Rows with a null id, or a null, empty, zero or non-finite vector, are dropped.
    Duplicate ids keep the lexicographically smallest vector. Empty input yields empty output.
    """
    if k < 1:
        raise DataError("ask for one neighbour at least")
    left, right = write_scratch_table(
        _filter_valid_vectors(queries)
    ), write_scratch_table(_filter_valid_vectors(candidates))
    row_blocks, col_blocks = (
        count_partitions(df.agg(F.sum("width")).first()[0], block_components)
        for df in (left, right)
    )
    schema = arrow_schema(_NEIGHBOUR_LIST_SCHEMA)

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        matches = (
            _search_tile(query_block, candidate_block, k)
            if len(query_block) and len(candidate_block)
            else ()
        )
        return pa.Table.from_batches(_lists_to_batches(matches, schema), schema)

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _lists_to_batches(_merge_top_k(batches, k), schema)

    tile_keys = ["row", "column", "width"]
    left = spread(
        _replicate_blocks(left, "row", row_blocks, "column", col_blocks),
        row_blocks * col_blocks,
        *tile_keys,
    )
    right = spread(
        _replicate_blocks(right, "column", col_blocks, "row", row_blocks),
        row_blocks * col_blocks,
        *tile_keys,
    )
    register_pickle_by_value()
    tile_top_k = (
        left.groupBy(*tile_keys)
        .cogroup(right.groupBy(*tile_keys))
        .applyInArrow(search, _NEIGHBOUR_LIST_SCHEMA)
    )
    return (
        tile_top_k.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge, _NEIGHBOUR_LIST_SCHEMA)
        .select(
            "query_id", posexplode(arrays_zip("ids", "scores")).alias("place", "found")
        )
        .select(
            "query_id",
            (col("place") + 1).alias("rank"),
            col("found.ids").alias("vec_id"),
            col("found.scores").alias("score"),
        )
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return (
        vectors.filter(
            isnotnull("vec_id") & is_finite & exists(vector, lambda value: value != 0)
        )
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(vector).alias("vector"))
        .withColumn("width", size("vector"))
    )


def _replicate_blocks(
    df: DataFrame, block_col: str, num_blocks: int, replica_col: str, num_replicas: int
) -> DataFrame:
    """Hash each vector into a block and replicate it for every block on the other join side."""
    return df.select(
        "*",
        hash_partition_id(xxhash64("vec_id"), num_blocks).alias(block_col),
        explode(sequence(lit(0), lit(num_replicas - 1))).alias(replica_col),
    )


def _block_to_matrix(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = pc.list_flatten(block["vector"]).to_numpy()
    return block["vec_id"].to_numpy(), values.reshape(len(block), -1)


def _search_tile(
    query_block: pa.Table, candidate_block: pa.Table, k: int
) -> Iterator[tuple]:
    """Yield each query id with the ids and scores of its top ``k`` in the tile, best first."""
    query_ids, queries = _block_to_matrix(query_block)
    ids, vectors = _block_to_matrix(candidate_block.sort_by("vec_id"))
    quantised = QuantisedVectors.of(vectors)
    batch_size = max(1, _PAIRS_PER_BATCH // len(ids))
    # Use k + 1 because the query itself may be among the top candidates.
    cutoff = -min(k + 1, len(ids))
    for start in range(0, len(queries), batch_size):
        with np.errstate(over="ignore", invalid="ignore"):
            lower, upper = QuantisedVectors.of(
                queries[start : start + batch_size]
            ).product_bounds(quantised)
        lower[~np.isfinite(lower)] = -np.inf
        prune_mask = upper < np.partition(lower, cutoff, axis=1)[:, [cutoff]]
        for query_index, is_pruned in enumerate(prune_mask, start):
            shortlist = np.flatnonzero(~is_pruned & (ids != query_ids[query_index]))
            # Sum in component order so that scores do not depend on the tile's shape.
            scores = np.cumsum(vectors[shortlist] * queries[query_index], axis=1)[:, -1]
            top_k = np.argsort(-scores, kind="stable")[:k]
            yield query_ids[query_index], ids[shortlist[top_k]], scores[top_k]


def _merge_top_k(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[tuple]:
    """Merge each query's per-tile neighbour lists by streaming them through a size-``k`` heap."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for query_id, query_rows in groupby(rows, itemgetter(0)):
        heap: list[tuple[float, int]] = []
        for _, ids, scores in query_rows:
            for vec_id, score in zip(ids, scores):
                if len(heap) < k:
                    heapq.heappush(heap, (score, -vec_id))
                elif (score, -vec_id) > heap[0]:
                    heapq.heapreplace(heap, (score, -vec_id))
                else:
                    break
        heap.sort(reverse=True)
        yield query_id, [-negated_id for _, negated_id in heap], [
            score for score, _ in heap
        ]


def _lists_to_batches(
    neighbour_lists: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    neighbour_lists = iter(neighbour_lists)
    while chunk := list(islice(neighbour_lists, _LISTS_PER_BATCH)):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)
