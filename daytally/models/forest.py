"""Histogram-based random forest, trained level-wise with one pass per level for all trees.

The source rows are read once and binned to one byte per feature. At each level, tasks build
partial histograms from their blocks, Spark reduces them by tree, and only the best splits are
collected. Each tree's bootstrap sample of all rows is regenerated from its seed rather than stored.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, spark_partition_id

from daytally.models.split_counts import (
    BLOCK_ROWS,
    SCORE_SCALE,
    BinnedBlock,
    LevelSplits,
    find_best_splits,
    derive_child_histograms,
    group_shared_nodes,
)
from daytally.session import arrow_schema, register_pickle_by_value, create_small_df
from daytally.sources.scratch import write_scratch_table

# Each task holds a histogram cell per node and bin of a level, and node indices must fit in a byte.
MAX_DEPTH = 9
MAX_BINS = 64

# A task's shuffle output does not depend on its row count, so each task streams several blocks.
BLOCKS_PER_TASK = 20
_MIN_BLOCKS_PER_TASK = 3

# Trees are aggregated in groups to share work on common nodes, up to this histogram size.
_MAX_HISTOGRAM_CELLS_PER_TASK = 1 << 23

# Trees are evaluated in chunks small enough for their node bitmaps to fit in a core's cache.
_CHUNK_BYTES = 1 << 20

_QUANTILE_SAMPLE_SIZE = 10_000
_ENCODED_BLOCK_SCHEMA = "seed array<int>, row_count int, inputs binary, scores binary"
_BINNED_BLOCK_SCHEMA = "seed array<int>, bins binary, scores binary"
_TREE_SCHEMA = (
    "tree int, inputs array<bigint>, thresholds array<double>, gains array<double>, "
    "leaves array<double>"
)


class SubForest(NamedTuple):
    """A group of trees that share a seed, with the same accessors as MLlib's forest models."""

    seed: int
    trees: int

    def getSeed(self) -> int:
        return self.seed

    @property
    def getNumTrees(self) -> int:
        return self.trees


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, stored one per array row with internal nodes in level order."""

    inputs: np.ndarray
    thresholds: np.ndarray
    gains: np.ndarray
    leaves: np.ndarray

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        """Return the mean prediction across all trees for each row of a feature matrix."""
        columns, (unique_splits, split_ids) = (
            np.ascontiguousarray(matrix.T),
            self._distinct_splits(),
        )
        goes_right = np.array(
            [np.packbits(columns[i] > threshold) for i, threshold in unique_splits]
        )
        chunk_size = max(
            1, _CHUNK_BYTES // max(1, self.leaves.shape[1] * goes_right.shape[1])
        )
        total = np.zeros(len(matrix))
        for start in range(0, len(split_ids), chunk_size):
            leaf_indices = _find_leaf_indices(
                goes_right, split_ids[start : start + chunk_size], len(matrix)
            )
            for leaf_values, tree_leaf_indices in zip(
                self.leaves[start:], leaf_indices
            ):
                total += leaf_values.take(tree_leaf_indices)
        return total / len(self.leaves)

    def _distinct_splits(self) -> tuple[list[tuple[int, float]], np.ndarray]:
        """Return the distinct (feature, threshold) splits and each node's index into them.

        All trees choose from the same small set of candidate splits.
        """
        thresholds, ranks = np.unique(self.thresholds.ravel(), return_inverse=True)
        split_keys, split_ids = np.unique(
            self.inputs.ravel() * len(thresholds) + ranks, return_inverse=True
        )
        features, ranks = divmod(split_keys, len(thresholds))
        return list(zip(features, thresholds[ranks])), split_ids.reshape(
            self.inputs.shape
        )

    def prediction(self, spark: SparkSession, matrix: Sequence[Column]) -> Column:
        """Return a prediction column computed from the given feature columns."""
        register_pickle_by_value()
        broadcast_forest = spark.sparkContext.broadcast(vars(self))

        @arrow_udf("double")
        def predict_udf(vectors: pa.Array) -> pa.Array:
            features = np.asarray(vectors.flatten()).reshape(len(vectors), -1)
            return pa.array(Forest(**broadcast_forest.value).predict(features))

        return predict_udf(array(*matrix).cast("array<double>"))

    def importances(self, num_features: int) -> np.ndarray:
        """Return each feature's share of a tree's squared-error reduction, summed over trees."""
        total_gains = self.gains.sum(axis=1, keepdims=True)
        normalised_gains = self.gains / np.where(total_gains > 0, total_gains, 1)
        return np.bincount(self.inputs.ravel(), normalised_gains.ravel(), num_features)

    def save(self, spark: SparkSession, folder: str) -> None:
        records = (
            {
                "tree": tree_idx,
                **{name: values[tree_idx] for name, values in vars(self).items()},
            }
            for tree_idx in range(len(self.leaves))
        )
        create_small_df(spark, records, _TREE_SCHEMA).write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, trees: int) -> Forest:
        columns = (
            spark.read.schema(_TREE_SCHEMA)
            .parquet(folder)
            .toArrow()
            .sort_by("tree")
            .to_pydict()
        )
        if columns.pop("tree") != list(range(trees)):
            raise ValueError(f"{folder} does not hold {trees} trees")
        return cls(**{name: np.array(values) for name, values in columns.items()})


def fit_forest(
    rows: DataFrame,
    groves: Sequence[SubForest],
    depth: int,
    min_leaf_rows: int,
    max_bins: int,
) -> Forest:
    """Fit a forest on rows with an ``inputs`` array and a ``score`` from 0 to 100.

    Bootstrap sampling depends on the partitioning and order of the rows.
    """
    register_pickle_by_value()
    sc = rows.sparkSession.sparkContext
    encoded_df = write_scratch_table(_encode_blocks(rows))
    row_count = encoded_df.agg(F.sum("row_count")).first()[0]
    bin_edges = _compute_bin_edges(encoded_df, row_count, max_bins)
    bin_counts = [len(edges) for edges in bin_edges]
    num_partitions = _choose_partition_count(row_count, sc.defaultParallelism)
    blocks_rdd = (
        write_scratch_table(_bin_blocks(encoded_df, bin_edges))
        .coalesce(num_partitions)
        .rdd
    )
    tree_keys = [
        (subforest.seed, i) for subforest in groves for i in range(subforest.trees)
    ]
    num_groups = min(
        math.ceil(
            (len(tree_keys) * sum(bin_counts) << depth - 1)
            / _MAX_HISTOGRAM_CELLS_PER_TASK
        ),
        len(tree_keys),
    )
    tree_groups = [tuple(tree_keys[i::num_groups]) for i in range(num_groups)]
    group_blocks_rdd = sc.parallelize(tree_groups, num_groups).cartesian(blocks_rdd)
    num_reducers = min(math.ceil(num_partitions * num_groups / 2), len(tree_keys))

    levels_by_tree: dict[tuple[int, int], list[LevelSplits]] = {
        key: [] for key in tree_keys
    }
    histograms_rdd = None
    for _ in range(depth):
        histograms_rdd = _aggregate_level_histograms(
            group_blocks_rdd, histograms_rdd, levels_by_tree, bin_counts, num_reducers
        )
        for key, level in histograms_rdd.mapValues(
            lambda hist: find_best_splits(hist, min_leaf_rows)
        ).collect():
            levels_by_tree[key].append(level)

    trees = levels_by_tree.values()
    splits = np.array(
        [np.hstack([level.splits for level in levels]) for levels in trees]
    )
    return Forest(
        inputs=np.repeat(np.arange(len(bin_counts)), bin_counts)[splits],
        thresholds=np.hstack(bin_edges)[splits],
        gains=np.array(
            [np.hstack([level.gains for level in levels]) for levels in trees]
        ),
        leaves=np.array([levels[-1].child_means for levels in trees]),
    )


def _find_leaf_indices(
    goes_right: np.ndarray, split_ids: np.ndarray, rows: int
) -> np.ndarray:
    """Return the leaf index of each row in each tree.

    ``split_ids`` maps each node to a bitmap in ``goes_right``, packed eight rows per byte. At each
    level, a row's earlier decisions select its next one by repeatedly halving the candidate nodes.
    """
    leaf_indices = np.zeros(
        (len(split_ids), rows), np.min_scalar_type(split_ids.shape[1])
    )
    decisions = []
    nodes = np.zeros(1, np.intp)
    for _ in range(split_ids.shape[1].bit_length()):
        candidates = goes_right.take(split_ids.T[nodes], axis=0)
        for decision in reversed(decisions):
            left_half = candidates[: len(candidates) // 2]
            candidates = candidates[len(candidates) // 2 :]
            candidates ^= left_half
            candidates &= decision
            candidates ^= left_half
        decisions.append(candidates[0])
        leaf_indices += leaf_indices
        leaf_indices += np.unpackbits(candidates[0], axis=1, count=rows)
        nodes = np.concatenate([2 * nodes + 1, 2 * nodes + 2])
    return leaf_indices


def _choose_partition_count(row_count: int, num_cores: int) -> int:
    """Return the number of partitions: at least one per core if there are enough rows."""
    num_blocks = row_count / BLOCK_ROWS
    return math.ceil(
        max(
            num_blocks / BLOCKS_PER_TASK,
            min(num_cores, num_blocks / _MIN_BLOCKS_PER_TASK),
        )
    )


def _aggregate_level_histograms(
    work: RDD,
    parents: RDD | None,
    levels_by_tree: dict,
    bin_counts: Sequence[int],
    num_reducers: int,
) -> RDD:
    """Compute each tree's node histograms for the next level, given the parent histograms."""
    broadcast_levels = work.context.broadcast(
        {key: list(map(tuple, tree)) for key, tree in levels_by_tree.items()}
    )

    def get_levels(key: tuple[int, int]) -> list[LevelSplits]:
        return [LevelSplits(*level) for level in broadcast_levels.value[key]]

    def build_partial_histograms(pairs: Iterable[tuple]) -> Iterator[tuple]:
        for tree_group, group_pairs in groupby(pairs, itemgetter(0)):
            trees = [get_levels(key) for key in tree_group]
            shared_nodes = group_shared_nodes(trees)
            num_nodes = len(trees[0][-1].splits) if trees[0] else 1
            histograms = np.zeros(
                (len(tree_group), 2, num_nodes, sum(bin_counts)), np.int64
            )
            for _, (seed, bins, scores) in group_pairs:
                bin_matrix = np.frombuffer(bins, np.uint8).reshape(len(bin_counts), -1)
                block = BinnedBlock(
                    bin_matrix, np.frombuffer(scores, "<i4"), bin_counts
                )
                block.add_totals(
                    histograms,
                    trees,
                    [[*key, *seed] for key in tree_group],
                    shared_nodes,
                )
            yield from ((key, (0, hist)) for key, hist in zip(tree_group, histograms))

    def finalise_histograms(item: tuple) -> tuple:
        key, (parent_hist, hist) = item
        levels = get_levels(key)
        return key, (
            derive_child_histograms(parent_hist, hist, levels[-1]) if levels else hist
        )

    partials_rdd = work.mapPartitions(build_partial_histograms)
    if parents is not None:
        partials_rdd = partials_rdd.union(
            parents.mapValues(lambda parent_hist: (parent_hist, 0))
        )
    return partials_rdd.reduceByKey(
        lambda a, b: (a[0] + b[0], a[1] + b[1]), num_reducers
    ).map(finalise_histograms)


def _encode_blocks(rows: DataFrame) -> DataFrame:
    """Pack rows into blocks with a unique seed, dictionary-encoded features and scaled scores.

    Scores are stored in millionths. Tasks read blocks much faster than individual rows, so all
    later passes use the blocks.
    """
    schema = arrow_schema(_ENCODED_BLOCK_SCHEMA)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        partition = pa.Table.from_batches(batches)
        for offset in range(0, len(partition), BLOCK_ROWS):
            block = partition.slice(offset, BLOCK_ROWS)
            buffer = io.BytesIO()
            flat_features = block["inputs"].combine_chunks().flatten().to_numpy()
            for column in flat_features.reshape(len(block), -1).T:
                encoded = pa.array(column).dictionary_encode()
                values = encoded.dictionary.to_numpy()
                np.save(buffer, values)
                np.save(
                    buffer,
                    encoded.indices.to_numpy().astype(np.min_scalar_type(len(values))),
                )
            seed = [block["partition"][0].as_py(), offset]
            scores = np.rint(block["score"].to_numpy() * SCORE_SCALE).astype("<i4")
            row = [[seed], [len(block)], [buffer.getvalue()], [scores.tobytes()]]
            yield pa.record_batch(row, schema=schema)

    return rows.withColumn("partition", spark_partition_id()).mapInArrow(
        encode_partition, _ENCODED_BLOCK_SCHEMA
    )


def _decode_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[list, list, bytes]]:
    """Yield each encoded block's seed, per-feature (distinct values, codes) pairs and scores."""
    for batch in batches:
        for block in batch.to_pylist():
            buffer, features = io.BytesIO(block["inputs"]), []
            while buffer.tell() < len(block["inputs"]):
                features.append((np.load(buffer), np.load(buffer)))
            yield block["seed"], features, block["scores"]


def _compute_bin_edges(
    encoded_df: DataFrame, row_count: int, max_bins: int
) -> list[np.ndarray]:
    """Compute each feature's upper bin edges from a bounded sample of per-block quantiles."""
    stride = math.ceil(row_count / _QUANTILE_SAMPLE_SIZE)

    def sample_quantiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for seed, features, _ in _decode_blocks(batches):
            ranks = slice(np.random.default_rng(seed).integers(stride), None, stride)
            quantiles = np.column_stack(
                [np.sort(values[codes])[ranks] for values, codes in features]
            )
            yield pa.record_batch(
                {"line": pa.array(quantiles.tolist(), pa.list_(pa.float64()))}
            )

    samples = (
        encoded_df.mapInArrow(sample_quantiles, "line array<double>")
        .toArrow()["line"]
        .combine_chunks()
    )
    bin_edges = []
    for column in samples.flatten().to_numpy().reshape(len(samples), -1).T:
        values, counts = np.unique(column, return_counts=True)
        cut_indices = np.arange(len(values) - 1)
        if len(values) > max_bins:
            target_ranks = np.arange(1, max_bins)[:, None] * len(column) / max_bins
            cut_indices = np.unique(
                np.abs(counts.cumsum()[:-1] - target_ranks).argmin(axis=1)
            )
        bin_edges.append(
            np.append((values[cut_indices] + values[cut_indices + 1]) / 2, np.inf)
        )
    return bin_edges


def _bin_blocks(encoded_df: DataFrame, bin_edges: Sequence[np.ndarray]) -> DataFrame:
    """Replace each feature value in the encoded blocks with its one-byte bin index."""
    schema = arrow_schema(_BINNED_BLOCK_SCHEMA)

    def bin_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for seed, features, scores in _decode_blocks(batches):
            bins = b"".join(
                np.searchsorted(edges[:-1], values).astype(np.uint8)[codes].tobytes()
                for edges, (values, codes) in zip(bin_edges, features)
            )
            yield pa.record_batch([[seed], [bins], [scores]], schema=schema)

    return encoded_df.mapInArrow(bin_partition, _BINNED_BLOCK_SCHEMA)
