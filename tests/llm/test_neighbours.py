"""Tests that quantised nearest-neighbour search exactly matches full-precision brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from daytally.llm import queries
from daytally.llm.neighbours import QuantisedVectors, find_nearest_neighbours
from daytally.llm.sql import EMBEDDING_NEIGHBOURS_SQL
from tests.llm.corpora import run_duckdb_query
from tests.support.rows import assert_same_rows, to_sorted_tuples


def create_vectors_df(spark, rows):
    schema = "vec_id long, embedding array<double>, score string, width string"
    return spark.createDataFrame([(*row, "theirs", "theirs") for row in rows], schema)


def brute_force_knn(query_rows, candidate_rows, k):
    def dot_product(left, right):
        return float(np.cumsum(np.multiply(left, right))[-1])

    for query_id, query in query_rows:
        ranked = sorted(
            (-dot_product(query, v), i) for i, v in candidate_rows if i != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(ranked[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize("width", [1, 64, 1_500])
def test_dot_product_bounds_are_valid_and_tight(width):
    rng = np.random.default_rng(width)
    vectors = rng.normal(size=(60, width)) * 10.0 ** rng.integers(-30, 30, (60, 1))
    lower, upper = QuantisedVectors.of(vectors).product_bounds(
        QuantisedVectors.of(vectors)
    )
    norms = np.linalg.norm(vectors, axis=1)

    assert ((lower <= vectors @ vectors.T) & (vectors @ vectors.T <= upper)).all()
    assert (upper - lower < 0.06 * np.outer(norms, norms)).all()


def test_full_recall_across_tiles_with_ties_and_near_duplicates(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(600, 16)) * rng.uniform(0.5, 2, (600, 1))
    matrix[::3] = matrix[0] + rng.normal(size=(200, 16)) * 1e-6
    matrix[1::10] = matrix[1]
    rows = list(enumerate(matrix.tolist()))

    neighbours_df = find_nearest_neighbours(
        create_vectors_df(spark, rows[::7]), create_vectors_df(spark, rows), 9, 800
    )

    assert to_sorted_tuples(neighbours_df) == sorted(
        brute_force_knn(rows[::7], rows, 9)
    )


def test_ignores_invalid_vectors_and_duplicate_ids(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [-1.0, 2.0]), (3, [1.0, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    ignored_rows = [
        *enumerate(invalid_vectors, 10),
        (None, [5.0, 5.0]),
        valid_rows[0],
        (3, [9.0, 9.0]),
    ]
    vectors_df = create_vectors_df(spark, valid_rows + ignored_rows)

    neighbours_df = find_nearest_neighbours(vectors_df, vectors_df, 20)
    assert to_sorted_tuples(neighbours_df) == sorted(
        brute_force_knn(valid_rows, valid_rows, 20)
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = create_vectors_df(spark, [(1, [1.0])])
    empty_df = create_vectors_df(spark, [])
    assert to_sorted_tuples(find_nearest_neighbours(vectors_df, empty_df, 3)) == []
    assert to_sorted_tuples(find_nearest_neighbours(empty_df, vectors_df, 3)) == []


def test_query_matches_reference_sql(spark, sample):
    expected = run_duckdb_query(sample, "embeddings", EMBEDDING_NEIGHBOURS_SQL)

    assert expected
    assert_same_rows(queries.embedding_neighbours(spark, sample), expected)
