"""Per-task histogram aggregation for forest training: totals to the left of each candidate split.

Trees are complete: level ``n`` has ``2**n`` nodes, and a node with no useful split sends all its
rows left. Histograms are cumulative, with shape (2, nodes, splits): the sampled row count and the
score sum in millionths. Integer sums are order-independent, so reruns are bit-for-bit identical.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

SCORE_SCALE = 1_000_000

# A block's count and score sum (scores up to 100) are packed into one int64, which limits its size.
BLOCK_ROWS = 1 << 17
_COUNT_BITS = 18

_MAX_JOINT_CELLS = 1 << 10
_DRAW_RANGE = 1 << 16
_POISSON_CDF_THRESHOLDS = [
    round(_DRAW_RANGE * sum(1 / math.factorial(k) for k in range(weight + 1)) / math.e)
    for weight in range(8)
]

# For this many rows, each sampled at most 8 times, the packed count and sum stay exact in a double.
_MATMUL_ROWS = 1_023
_MATMUL_COUNT_BITS = 13
_LOOKUP_BATCH_ROWS = 8 * _MATMUL_ROWS

# With at least this many trees per distinct node, aggregating by node is faster than by tree.
_MIN_TREES_PER_NODE = 30

# The branches from the root to a node, as (split index, goes right) pairs.
Path = frozenset[tuple[int, bool]]
NodeLocations = dict[Path, tuple[list[int], list[int]]]


class LevelSplits(NamedTuple):
    """The chosen split, squared error reduction and child statistics for each node in a level."""

    splits: np.ndarray
    gains: np.ndarray
    right_is_smaller: np.ndarray
    child_means: np.ndarray


class BinnedBlock:
    """A block of binned rows, prepared once and reused for the histograms of every tree.

    ``bins`` has shape (features, rows), and ``num_bins`` gives each feature's bin count. There is a
    candidate split after every bin. Features with few bins share a joint histogram to save passes.
    """

    def __init__(
        self, bins: np.ndarray, scores: np.ndarray, num_bins: Sequence[int]
    ) -> None:
        self._bins = bins
        self._scores = scores
        self._sizes = num_bins
        self._amounts = (scores.astype(np.int64) << _COUNT_BITS) + 1
        self._times = np.searchsorted(
            _POISSON_CDF_THRESHOLDS, np.arange(_DRAW_RANGE), "right"
        ).astype(np.uint8)
        self._goes_right = np.array(
            [
                np.packbits(feature > split_bin)
                for feature, size in zip(bins, num_bins)
                for split_bin in range(size)
            ]
        )
        self._joints: list[tuple[list[int], np.ndarray]] = []
        for feature, size in zip(bins, num_bins):
            if (
                self._joints
                and math.prod(self._joints[-1][0]) * size <= _MAX_JOINT_CELLS
            ):
                shape, joint_bins = self._joints.pop()
                self._joints.append(([*shape, size], joint_bins * size + feature))
            else:
                self._joints.append(([size], feature.astype(np.int32)))

    def times_drawn(self, seed: Sequence[int]) -> np.ndarray:
        """Return each row's Poisson bootstrap weight."""
        draws = self._draws(seed)
        weights = np.zeros(len(self._scores), np.uint8)
        for threshold in _POISSON_CDF_THRESHOLDS:
            weights += (draws >= threshold).view(np.uint8)
        return weights

    def totals(self, levels: Sequence[LevelSplits], seed: Sequence[int]) -> np.ndarray:
        """Compute histograms for the root, or for the smaller child of each node in the last level."""
        draws = self._draws(seed)
        node_ids, in_smaller_child = self._route(levels)
        rows = np.flatnonzero(in_smaller_child & (draws >= _POISSON_CDF_THRESHOLDS[0]))
        packed_stats = self._amounts.take(rows) * self._times.take(draws.take(rows))
        offsets = node_ids.take(rows).astype(np.int32) * _MAX_JOINT_CELLS
        num_nodes = len(levels[-1].splits) if levels else 1

        left_by_feature = []
        for shape, joint_bins in self._joints:
            sums = np.zeros((num_nodes, _MAX_JOINT_CELLS), np.int64)
            np.add.at(
                sums.ravel(),
                (offsets + joint_bins.take(rows)).astype(np.intp),
                packed_stats,
            )
            sums = sums[:, : math.prod(shape)]
            for size in shape:
                sums = sums.reshape(num_nodes, size, -1)
                left_by_feature.append(np.einsum("nbr->nb", sums).cumsum(axis=1))
                sums = np.einsum("nbr->nr", sums)
        left = np.hstack(left_by_feature)
        return np.stack([left & (1 << _COUNT_BITS) - 1, left >> _COUNT_BITS])

    def add_totals(
        self,
        histograms: np.ndarray,
        trees: Sequence[Sequence[LevelSplits]],
        seeds: Sequence[Sequence[int]],
        node_locations: NodeLocations,
    ) -> None:
        """Add each tree's :meth:`totals` to its entry in ``histograms``, in place.

        ``node_locations`` comes from :func:`group_shared_nodes`. Trees share more nodes as the
        training set grows. The rows of a widely shared node are looked up once, and a matrix product
        aggregates them using each tree's bootstrap weights.
        """
        if len(trees) * histograms.shape[2] < _MIN_TREES_PER_NODE * len(node_locations):
            for tree_histograms, levels, seed in zip(histograms, trees, seeds):
                tree_histograms += self.totals(levels, seed)
            return

        weights = [self.times_drawn(seed) for seed in seeds]
        offsets = np.cumsum(
            [0, *self._sizes[:-1]], dtype=np.min_scalar_type(histograms.shape[3])
        )
        bin_ids = np.ascontiguousarray(self._bins.T) + offsets
        feature_ids = np.repeat(np.arange(len(self._sizes)), self._sizes)
        packed_stats = self._scores * float(1 << _MATMUL_COUNT_BITS) + 1
        for path, (tree_ids, parent_ids) in node_locations.items():
            rows = self._rows_on(path)
            left = np.zeros((len(tree_ids), histograms.shape[3]), np.int64)
            for start in range(0, len(rows), _LOOKUP_BATCH_ROWS):
                batch = rows[start : start + _LOOKUP_BATCH_ROWS]
                batch_weights = np.array(
                    [weights[tree_id].take(batch) for tree_id in tree_ids]
                )
                _accumulate_histograms(
                    left,
                    batch_weights,
                    bin_ids.take(batch, axis=0),
                    packed_stats.take(batch),
                )
            # The cumulative sum includes the node total once per preceding feature, so subtract it.
            left = left.cumsum(axis=1)
            left -= left[:, self._sizes[0] - 1, None] * feature_ids
            histograms[tree_ids, 0, parent_ids] += left & (1 << _COUNT_BITS) - 1
            histograms[tree_ids, 1, parent_ids] += left >> _COUNT_BITS

    def _rows_on(self, path: Path) -> np.ndarray:
        bitmap = np.full(self._goes_right.shape[1], 0xFF, np.uint8)
        for split, is_right in path:
            bitmap &= self._goes_right[split] if is_right else ~self._goes_right[split]
        return np.flatnonzero(np.unpackbits(bitmap, count=len(self._scores)).view(bool))

    def _draws(self, seed: Sequence[int]) -> np.ndarray:
        num_rows = len(self._amounts)
        return (
            np.random.SFC64(seed)
            .random_raw(num_rows // 4 + 1)
            .view(np.uint16)[:num_rows]
        )

    def _route(self, levels: Sequence[LevelSplits]) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's node in the last level and whether the row goes to the smaller child."""
        num_rows = len(self._amounts)
        node_ids, bitmaps, order = route_rows(
            self._goes_right, [level.splits for level in levels[:-1]], num_rows
        )
        if levels:
            goes_to_smaller = self._goes_right.take(levels[-1].splits[order], axis=0)
            goes_to_smaller ^= ~levels[-1].right_is_smaller[order, None] * np.uint8(
                0xFF
            )
            bitmaps &= goes_to_smaller
        return node_ids, np.unpackbits(
            np.bitwise_or.reduce(bitmaps), count=num_rows
        ).view(bool)


def group_shared_nodes(trees: Sequence[Sequence[LevelSplits]]) -> NodeLocations:
    """Group the next nodes to aggregate by path, listing each one's tree index and parent index."""
    node_locations: NodeLocations = defaultdict(lambda: ([], []))
    for tree_id, levels in enumerate(trees):
        paths: list[tuple] = [()]
        for level in levels:
            path_splits = zip(paths, level.splits.tolist())
            paths = [
                (*path, (split, side))
                for path, split in path_splits
                for side in (False, True)
            ]
        for parent_id, is_right in enumerate(
            levels[-1].right_is_smaller.tolist() if levels else [0]
        ):
            tree_ids, parent_ids = node_locations[
                frozenset(paths[2 * parent_id + is_right])
            ]
            tree_ids.append(tree_id)
            parent_ids.append(parent_id)
    return node_locations


def route_rows(
    goes_right: np.ndarray, levels: Sequence[np.ndarray], num_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Route rows down a tree using bitmaps. Each level holds one ``goes_right`` index per node.

    Returns the node that each row reaches, a row membership bitmap for each node at that depth, and
    the node index of each bitmap.
    """
    node_ids = np.zeros(num_rows, np.min_scalar_type((1 << len(levels)) - 1))
    bitmaps = np.empty((1 << len(levels), goes_right.shape[1]), np.uint8)
    bitmaps[0], order = 0xFF, np.zeros(1, np.intp)
    for splits in levels:
        left = bitmaps[: len(order)]
        right = bitmaps[len(order) : 2 * len(order)]
        np.bitwise_and(goes_right.take(splits[order], axis=0), left, out=right)
        left ^= right
        node_ids += node_ids + np.unpackbits(
            np.bitwise_or.reduce(right), count=num_rows
        )
        order = np.concatenate([2 * order, 2 * order + 1])
    return node_ids, bitmaps, order


def derive_child_histograms(
    parents: np.ndarray, smaller: np.ndarray, level: LevelSplits
) -> np.ndarray:
    """Return a level's child histograms, computing each larger child as parent minus sibling."""
    left = np.where(level.right_is_smaller[:, None], parents - smaller, smaller)
    return np.stack([left, parents - left], axis=2).reshape(2, -1, parents.shape[2])


def find_best_splits(histograms: np.ndarray, min_leaf_rows: int) -> LevelSplits:
    """Find the split that most reduces each node's squared error, or else the last (no-op) split."""
    left = histograms
    right = histograms[:, :, -1:] - histograms
    left_mean, right_mean = (side[1] / np.maximum(side[0], 1) for side in (left, right))
    gains = (
        (left_mean - right_mean) ** 2
        * left[0]
        * right[0]
        / np.maximum(left[0, :, -1:], 1)
    )
    gains *= np.minimum(left[0], right[0]) >= min_leaf_rows
    splits = np.where(gains.any(axis=1), gains.argmax(axis=1), gains.shape[1] - 1)
    best = np.arange(len(splits)), splits
    means = np.column_stack([left_mean[best], right_mean[best]]).ravel() / SCORE_SCALE
    return LevelSplits(
        splits, gains[best] / SCORE_SCALE**2, right[0][best] < left[0][best], means
    )


def _accumulate_histograms(
    sums: np.ndarray, weights: np.ndarray, bin_ids: np.ndarray, packed_stats: np.ndarray
) -> None:
    """Add the weighted count and score sum per tree and bin to ``sums``, packed into one integer."""
    total_bins = sums.shape[1]
    for start in range(0, len(bin_ids), _MATMUL_ROWS):
        batch = slice(start, start + _MATMUL_ROWS)
        dense_stats = np.zeros((len(bin_ids[batch]), total_bins))
        flat_indices = (
            bin_ids[batch] + np.arange(0, dense_stats.size, total_bins)[:, None]
        )
        dense_stats.ravel()[flat_indices.ravel()] = packed_stats[batch].repeat(
            bin_ids.shape[1]
        )
        product = (weights[:, batch].astype(np.float64) @ dense_stats).astype(np.int64)
        sums += product & (1 << _MATMUL_COUNT_BITS) - 1
        sums += product >> _MATMUL_COUNT_BITS << _COUNT_BITS
    return sums
