"""Local (union-find) and distributed connected components."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from daytally.operators.joins import join_skewed
from daytally.session import register_pickle_by_value
from daytally.sources.scratch import write_scratch_table

_MAX_BUFFERED_BATCHES = 50


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each ``left``/``right`` pair in place using vectorized union-find.

    On entry and on return, ``roots`` maps each element to the smallest member of its set.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column numeric edge list to its component's smallest node.

    That ``root`` has no row of its own. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until every component is a star, in a number of iterations polylogarithmic in the
    node count. Adjacency lists are never collected: each step is a min aggregation and a skew
    join, so high-degree nodes can be split across tasks.
    """
    edges = _contract_within_partitions(
        _orient_edges(input_edges, *input_edges.columns)
    )
    while not _has_converged(edges):
        edges = _contract_within_partitions(_small_star(_large_star(edges)))
    return edges


def _orient_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    endpoints = [greatest(src, dst).alias("node"), least(src, dst).alias("root")]
    return edges.filter(col(src) != col(dst)).select(*endpoints).distinct()


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars, buffering a bounded number of batches."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _MAX_BUFFERED_BATCHES)):
            endpoints = np.hstack(
                [[column.to_numpy() for column in batch.columns] for batch in chunk]
            )
            nodes, node_indices = np.unique(endpoints, return_inverse=True)
            roots = np.arange(len(nodes))
            union_pairs(roots, *node_indices.reshape(2, -1))
            is_child = nodes != nodes[roots]
            yield pa.record_batch(
                {"node": nodes[is_child], "root": nodes[roots[is_child]]}
            )

    register_pickle_by_value()
    return write_scratch_table(
        edges.mapInArrow(contract_batches, "node bigint, root bigint")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined_df = join_skewed(edges, min_neighbours_df, ["root"], "left")
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = join_skewed(edges, _min_neighbours(edges), ["node"])
    endpoints_df = joined_df.select(
        explode(array("node", "root")).alias("end"), "lowest"
    )
    return _orient_edges(endpoints_df, "end", "lowest")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, meaning that each child node has degree 1."""
    endpoints_df = edges.select(posexplode(array("root", "node")).alias("hangs", "end"))
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("hangs").alias("hangs"), count("*").alias("edges")
    )
    return degrees_df.filter("hangs = 1 and edges > 1").isEmpty()
