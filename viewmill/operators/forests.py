"""Isolation forests (Liu, Ting and Zhou, 2008), which MLlib does not provide."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmill.functions.arrow import to_matrix
from viewmill.operators.frames import project
from viewmill.operators.ordering import with_row_number

_NODE_FIELDS = ("tree", "node", "feature", "threshold", "left", "length")
_NODES_SCHEMA = (
    "tree long, node long, feature long, threshold double, left long, length double"
)
_VISITS_PER_STEP = 60_000


def isolation_score(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    *,
    num_trees: int = 200,
    sample_size: int = 256,
    seed: int,
) -> Column:
    """Fit an isolation forest and return a column of anomaly scores between 0 and 1.

    As in the paper, each tree samples its own `sample_size` rows from the full table. Trees are built on the executors.
    """
    feature_vector = F.array(*features).cast("array<double>")
    row_count = df.count()
    rows_per_tree = min(sample_size, row_count)
    num_features = len(features)
    if rows_per_tree < 2:
        return F.lit(0.5)
    max_depth = math.ceil(math.log2(rows_per_tree))

    def fit_tree(sample: pa.Table) -> pa.Table:
        tree_id = sample["tree"][0].as_py()
        nodes = _build_isolation_tree(
            to_matrix(sample["point"], num_features),
            max_depth,
            np.random.default_rng([seed, tree_id]),
        )
        return pa.Table.from_pylist(
            [dict(zip(_NODE_FIELDS, (tree_id, *node))) for node in nodes]
        )

    rng = np.random.default_rng(seed)
    row_numbers = np.concatenate(
        [
            rng.choice(row_count, rows_per_tree, replace=False) + 1
            for _ in range(num_trees)
        ]
    )
    assignments_df = df.sparkSession.createDataFrame(
        pa.table(
            {
                "tree": np.repeat(np.arange(num_trees), rows_per_tree),
                "place": row_numbers,
            }
        )
    )
    samples_df = with_row_number(
        project(df, key, point=feature_vector), [], [key], "place"
    ).join(F.broadcast(assignments_df), "place")
    forest = samples_df.groupBy("tree").applyInArrow(fit_tree, _NODES_SCHEMA).toArrow()
    forest = forest.sort_by([("tree", "ascending"), ("node", "ascending")])
    _, node_ids, split_features, thresholds, left_children, path_lengths = (
        forest[name].to_numpy() for name in _NODE_FIELDS
    )
    roots, left_children = (
        np.flatnonzero(node_ids == 0),
        left_children + np.arange(len(node_ids)) - node_ids,
    )

    @F.arrow_udf("double")
    def mean_path_length(points: pa.Array) -> pa.Array:
        means = []
        for chunk in np.array_split(
            to_matrix(points, num_features),
            1 + len(points) * num_trees // _VISITS_PER_STEP,
        ):
            node_idx = np.tile(roots, (len(chunk), 1))
            for _ in range(max_depth):
                node_idx = left_children[node_idx] + (
                    np.take_along_axis(chunk, split_features[node_idx], axis=1)
                    > thresholds[node_idx]
                )
            means.append(path_lengths[node_idx].mean(axis=1))
        return pa.array(np.concatenate(means))

    return F.round(
        2 ** (-mean_path_length(feature_vector) / _average_path_length(rows_per_tree)),
        12,
    )


def _average_path_length(num_points: int) -> float:
    """Return the expected number of additional random splits needed to isolate one of `num_points` points."""
    return 2 * math.fsum(1 / count for count in range(2, num_points + 1))


def _build_isolation_tree(
    sample: np.ndarray, max_depth: int, rng: np.random.Generator
) -> list[tuple]:
    """Build a tree's node list. Rows go to `left`, or `left + 1` if above the threshold. Leaves point to themselves."""
    queue, nodes = [(sample, 0)], []
    for index, (points, depth) in enumerate(queue):
        splittable_features = (
            np.flatnonzero(np.ptp(points, axis=0))
            if depth < max_depth and len(points) > 1
            else []
        )
        if len(splittable_features):
            feature = splittable_features[rng.integers(len(splittable_features))]
            values = points[:, feature]
            threshold = rng.uniform(values.min(), values.max())
            nodes.append((index, feature, threshold, len(queue), 0.0))
            queue += [
                (points[values <= threshold], depth + 1),
                (points[values > threshold], depth + 1),
            ]
        else:
            nodes.append(
                (index, 0, math.inf, index, depth + _average_path_length(len(points)))
            )
    return nodes
