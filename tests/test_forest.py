"""Check the distributed forest against trees fitted individually on the same bootstrap samples."""

from __future__ import annotations

import numpy as np
from pyspark.sql.functions import array, col, getbit, lit, udf
from pytest import approx

from daytally.models import FOREST, PLANNING, forest, split_counts, trees
from daytally.models.split_counts import BLOCK_ROWS, SCORE_SCALE, BinnedBlock
from daytally.models.training import fit_each, predict_with_models
from daytally.queries._shared import load_labelled_days
from tests.support.rows import days_ago, to_sorted_tuples, write_export


def times_drawn(num_rows, seed):
    return BinnedBlock(
        np.zeros((1, num_rows), np.uint8), np.zeros(num_rows), [1]
    ).times_drawn(seed)


def reference_tree_predictions(x_train, y_train, x_test, depth):
    """Fit a tree by exhaustive split search over integer features and predict on ``x_test``."""

    def squared_error(split):
        left = x_train[:, split[0]] <= split[1]
        return sum(y_train[mask].var() * mask.sum() for mask in (left, ~left))

    splits = [
        (feature, threshold)
        for feature in range(x_train.shape[1])
        for threshold in range(20)
        if depth
    ]
    splits = [
        (f, t) for f, t in splits if 5 <= (x_train[:, f] <= t).sum() <= len(y_train) - 5
    ]
    predictions = np.full(len(x_test), y_train.mean())
    if splits:
        feature, threshold = min(splits, key=squared_error)
        for compare in (np.less_equal, np.greater):
            train_mask = compare(x_train[:, feature], threshold)
            test_mask = compare(x_test[:, feature], threshold)
            predictions[test_mask] = reference_tree_predictions(
                x_train[train_mask], y_train[train_mask], x_test[test_mask], depth - 1
            )
    return predictions


def test_forest_aggregated_over_blocks_and_tasks_matches_reference_trees(
    spark, monkeypatch
):
    monkeypatch.setattr(forest, "BLOCK_ROWS", 50)
    monkeypatch.setattr(forest, "BLOCKS_PER_TASK", 2)
    rng = np.random.default_rng(0)
    matrix = rng.integers(0, [20, 20, 2, 7, 1], (200, 5)).astype(float)
    scores = (
        matrix[:, 0] * matrix[:, 1] / 5 + 9 * matrix[:, 2] + rng.random(200)
    ).round(6)
    rdd = spark.sparkContext.parallelize(list(zip(matrix.tolist(), scores.tolist())), 2)
    train_df = spark.createDataFrame(rdd, "inputs array<double>, score double")

    model = forest.fit_forest(
        train_df, [forest.SubForest(1, 2), forest.SubForest(2, 1)], 5, 5, 32
    )

    expected = []
    for tree_seed in [(1, 0), (1, 1), (2, 0)]:
        weights = [
            times_drawn(50, [*tree_seed, partition, offset])
            for partition in (0, 1)
            for offset in (0, 50)
        ]
        sample_indices = np.repeat(np.arange(200), np.hstack(weights))
        expected.append(
            reference_tree_predictions(
                matrix[sample_indices], scores[sample_indices], matrix, depth=5
            )
        )
    assert model.predict(matrix) == approx(np.mean(expected, axis=0), rel=1e-12)


def test_full_block_of_max_scores_has_poisson_weights_and_exact_totals():
    block = BinnedBlock(
        np.zeros((1, BLOCK_ROWS), np.uint8), np.full(BLOCK_ROWS, 100 * SCORE_SCALE), [1]
    )
    weights = block.times_drawn([7])

    assert (weights.mean(), weights.var(), (weights == 0).mean()) == approx(
        (1, 1, 1 / np.e), abs=0.02
    )
    assert block.totals([], [7]).ravel().tolist() == [
        weights.sum(),
        weights.sum() * 100 * SCORE_SCALE,
    ]


def test_default_forest_does_not_cache_rows_per_subforest(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(trees, "RandomForestRegressor")
    days = [
        {
            "log_date": days_ago(n),
            "energy_level": 1 + n % 2,
            "productivity_score": 90.0 * (n % 2),
        }
        for n in range(200)
    ]
    data = load_labelled_days(spark, write_export(tmp_path, daily_records=days))

    [fitted_models] = fit_each([data], PLANNING, [FOREST])

    assert fitted_models[FOREST].settings == trees.TREE_SETTINGS[FOREST]
    pairs = to_sorted_tuples(
        predict_with_models(data.held_out, fitted_models), "actual", "predicted"
    )
    assert set(pairs) == {(0, 0), (90, 90)}


def test_batched_totals_for_shared_nodes_match_per_tree_totals(monkeypatch):
    rng = np.random.default_rng(0)
    bin_counts = [32, 32, 7, 2, 1] * 4
    bins = rng.integers(0, bin_counts, (BLOCK_ROWS - 3, len(bin_counts))).T.astype(
        np.uint8
    )
    scores = 100 * SCORE_SCALE - rng.integers(0, SCORE_SCALE, bins.shape[1])
    block = BinnedBlock(bins, scores, bin_counts)
    distinct_trees = [[], []]
    seeds = [[tree] for tree in range(60)]

    for num_nodes, num_parents in [(1, 1), (2, 1), (4, 2), (8, 4)]:
        tree_levels, totals = distinct_trees * 30, np.ones(
            (60, 2, num_parents, sum(bin_counts)), np.int64
        )
        expected = [
            1 + block.totals(levels, seed) for levels, seed in zip(tree_levels, seeds)
        ]
        with monkeypatch.context() as patch:
            patch.delattr(BinnedBlock, "totals")
            block.add_totals(
                totals, tree_levels, seeds, split_counts.group_shared_nodes(tree_levels)
            )
        assert np.array_equal(totals, expected)
        for levels in distinct_trees:
            splits = rng.integers(0, sum(bin_counts), num_nodes)
            sides = rng.random(num_nodes) < 0.5
            levels.append(split_counts.LevelSplits(splits, None, sides, None))


def test_predict_evaluates_each_distinct_split_once_across_trees(monkeypatch):
    rng = np.random.default_rng(0)
    packbits = np.packbits
    packbits_calls = []
    split_features = rng.integers(0, 3, (20, 511))
    thresholds = rng.choice([1, 2, np.inf], (20, 511))
    model = forest.Forest(
        split_features, thresholds, np.zeros((20, 511)), rng.random((20, 512))
    )
    matrix = rng.integers(0, 4, (51, 3)).astype(float)
    monkeypatch.setattr(
        np, "packbits", lambda bits: packbits_calls.append(bits) or packbits(bits)
    )

    def predict_row(tree, row):
        node = 0
        while node < 511:
            node = (
                2 * node
                + 1
                + int(row[split_features[tree, node]] > thresholds[tree, node])
            )
        return model.leaves[tree, node - 511]

    expected = [
        np.mean([predict_row(tree, row) for tree in range(20)]) for row in matrix
    ]
    assert model.predict(matrix) == approx(expected, rel=1e-12)
    assert len(packbits_calls) == 9


def test_fit_forest_reads_each_row_once(spark):
    read_count = spark.sparkContext.accumulator(0)
    score_udf = udf(lambda row_id: read_count.add(1) or 90.0 * (row_id % 2), "double")
    features_col = array(col("id") % 2, "id").cast("array<double>").alias("inputs")
    train_df = spark.range(600, numPartitions=2).select(
        features_col, score_udf("id").alias("score")
    )

    model = forest.fit_forest(train_df, [forest.SubForest(1, 2)], 1, 5, 32)

    assert read_count.value == 600
    assert model.predict(np.array([[0.0, 7.0], [1.0, 7.0]])).tolist() == [0, 90]


def test_predict_vectorizes_each_level_across_trees_for_small_batches(
    spark, monkeypatch
):
    leaves = np.tile(np.arange(8.0), (300, 1))
    unpackbits = np.unpackbits
    unpackbits_calls = []
    split_features = np.tile([0, 1, 1, 2, 2, 2, 2], (300, 1))
    model = forest.Forest(
        split_features, np.full((300, 7), 0.5), np.zeros((300, 7)), leaves
    )
    bit_cols = [getbit("id", lit(position)) for position in (2, 1, 0)]
    predictions_df = spark.range(8).withColumn(
        "predicted", model.prediction(spark, bit_cols)
    )
    assert to_sorted_tuples(predictions_df) == [(i, i) for i in range(8)]

    monkeypatch.setattr(
        np,
        "unpackbits",
        lambda *a, **k: unpackbits_calls.append(a) or unpackbits(*a, **k),
    )

    assert model.predict(np.array([[1.0, 0.0, 1.0]])).tolist() == [5]
    assert len(unpackbits_calls) == 3
