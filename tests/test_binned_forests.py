"""Tests for random forests trained on label counts per cell of binned features."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewmill.operators.binned_forests import (
    BinnedForestConfig,
    _find_best_splits,
    fit_and_score_forests,
)
from viewmill.operators.learning import feature_vector


def create_grid_df(spark, num_rows):
    """Create points on a 10x10 grid, with label 1 in one corner region and 0 elsewhere."""
    x = F.col("id") % 10
    y = F.floor(F.col("id") / 10) % 10
    label = ((x > 6) & (y > 3)).cast("int")
    return spark.range(num_rows).select(
        "id", label.alias("label"), feature_vector([x, y]).alias("features")
    )


@pytest.mark.parametrize(("weight", "min_leaf"), [(1, 1), (5, 12), (1, 1000)])
def test_split_minimises_gini_impurity_subject_to_min_leaf_size(weight, min_leaf):
    rng = np.random.default_rng(weight)
    cells = rng.integers(1024, size=90)
    node_ids = np.arange(90) % 3
    label_counts = rng.integers(1, 4, (2, 90)).astype(float)
    shifts, thresholds, child_counts = _find_best_splits(
        cells,
        node_ids,
        label_counts,
        np.array([[0, 5, 0], [5, 0, 5]]),
        weight,
        min_leaf,
    )

    def count_labels_per_side(node_id, shift, threshold):
        goes_right = (cells >> shift) % 32 > threshold
        return np.array(
            [
                label_counts[:, (node_ids == node_id) & (goes_right == side)].sum(
                    axis=1
                )
                for side in (False, True)
            ]
        )

    def gini(counts):
        return sum(
            side.sum() - np.square(side).sum() / side.sum()
            for side in counts * [1, weight]
            if side.any()
        )

    for node_id in range(3):
        splits = [
            count_labels_per_side(node_id, shift, threshold)
            for shift in (0, 5)
            for threshold in range(32)
        ]
        min_impurity = min(
            map(
                gini,
                [
                    splits[-1],
                    *(split for split in splits if split.sum(axis=1).min() >= min_leaf),
                ],
            )
        )
        best_split = count_labels_per_side(
            node_id, shifts[node_id], thresholds[node_id]
        )
        assert gini(best_split) == pytest.approx(min_impurity)
        assert np.array_equal(
            best_split.T, child_counts[:, 2 * node_id : 2 * node_id + 2]
        )


def test_forests_learn_rule_independently_of_partitioning_and_joint_fitting(spark):
    train_df = create_grid_df(spark, 5000)
    test_df = create_grid_df(spark, 100)
    deep_config = BinnedForestConfig(10, 30, all_features=True)
    stump_config = replace(deep_config, max_depth=1)
    joint_rows = sorted(
        fit_and_score_forests(
            train_df, test_df, "id", [deep_config, stump_config], 1
        ).collect()
    )
    assert [row.scores[0] for row in joint_rows] == [row.label for row in joint_rows]
    assert [row.scores[1] for row in joint_rows] == pytest.approx(
        [0.6 * (row.id % 10 > 6) for row in joint_rows], abs=0.02
    )
    standalone_rows = sorted(
        stump_config.learner("id", 1)(train_df.repartition(3), test_df).collect()
    )
    assert [row.score for row in standalone_rows] == [
        row.scores[1] for row in joint_rows
    ]
