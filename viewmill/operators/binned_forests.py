"""Random forests for large datasets with a few numeric features, with trees trained independently in Spark tasks.

As in MLlib, features are discretized into 32 bins, each tree uses a Poisson bootstrap sample, and splits minimize Gini
impurity. Rows with identical bins form a cell that no tree can split, so Spark first aggregates the rows into label
counts per cell. There are at most 2**20 cells regardless of table size. Tasks train trees on those counts and return
only per-cell votes, which Spark sums and joins back to the rows. Trees stay local to their task, whereas MLlib keeps
the forest on the driver and resends it to the executors for every level.

Input DataFrames need a `features` vector column and, for training, a 0/1 `label` column.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmill.functions.arrow import from_matrix, to_matrix
from viewmill.operators.frames import project, summarise
from viewmill.operators.joins import lookup_join
from viewmill.operators.learning import Learner
from viewmill.operators.sampling import sample_rows
from viewmill.session import get_task_slots

MAX_FEATURES = 4

_BITS_PER_BIN = 5
_NUM_BINS = 2**_BITS_PER_BIN

# Matches MLlib's sample size. The sample is only used for bin edges; trees are trained on all rows.
_BIN_EDGE_SAMPLE_SIZE = 10_000

# Votes are fixed-point integers with this scale, so scores do not depend on summation order.
_VOTE_SCALE = 2**32

# Minimum work (cells * trees) that justifies the overhead of a task.
_MIN_TASK_WORK = 500_000


@dataclass(frozen=True)
class BinnedForestConfig:
    """Hyperparameters for a binned random forest.

    `positive_weight` is the class weight for label 1; None balances the classes. Each split considers every feature if
    `all_features` is set, and otherwise a random subset of size ceil(sqrt(number of features)).
    """

    trees: int
    max_depth: int
    min_leaf: int = 1
    positive_weight: float | None = 1.0
    all_features: bool = False

    def learner(self, key: str, seed: int) -> Learner:
        """Return a learner for rows identified by the `key` column."""

        def fit_predict(train_df: DataFrame, predict_df: DataFrame) -> DataFrame:
            scored_df = fit_and_score_forests(train_df, predict_df, key, [self], seed)
            score = F.col("scores")[0]
            return project(
                scored_df, *predict_df.columns, score=score, predicted=score > 0.5
            )

        return fit_predict


def fit_and_score_forests(
    train_df: DataFrame,
    predict_df: DataFrame,
    key: str,
    configs: Sequence[BinnedForestConfig],
    seed: int,
) -> DataFrame:
    """Fit a forest per config on `train_df`, and add `scores` to `predict_df`: each forest's probability of label 1.

    Forests that differ only in depth share their trees, since the shallower trees are truncations of the deepest.
    """
    spark = predict_df.sparkSession
    sample = project(
        sample_rows(train_df, key, _BIN_EDGE_SAMPLE_SIZE, seed + 2),
        point=vector_to_array("features"),
    ).toArrow()
    if not len(sample):
        return predict_df.withColumn("scores", F.lit([0.0] * len(configs)))
    width = len(sample["point"][0])
    if width > MAX_FEATURES:
        raise ValueError(f"A binned forest takes at most {MAX_FEATURES} features")
    bin_edges = [
        _compute_bin_edges(values) for values in to_matrix(sample["point"], width).T
    ]
    binned_df = _with_cell_id(predict_df, bin_edges)
    combined_df = (
        _with_cell_id(train_df, bin_edges)
        .select("_cell", "label")
        .unionByName(binned_df.select("_cell"), True)
    )
    counts_df = summarise(
        combined_df,
        "_cell",
        no=F.count_if(F.col("label") == 0),
        yes=F.count_if(F.col("label") == 1),
    )
    histogram = np.array(
        [column.to_numpy() for column in counts_df.toArrow().sort_by("_cell").columns],
        np.int32,
    )
    broadcast_histogram = spark.sparkContext.broadcast(histogram)

    depths = sorted({config.max_depth for config in configs})
    fit_configs = [replace(config, max_depth=depths[-1]) for config in configs]
    unique_configs = list(dict.fromkeys(fit_configs))
    work = histogram.shape[1] * max(config.trees for config in unique_configs)
    n_shards = min(
        math.ceil(get_task_slots(spark) / len(unique_configs)),
        math.ceil(work / _MIN_TASK_WORK),
    )

    def fit_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = broadcast_histogram.value[0]
        counts = broadcast_histogram.value[1:]
        for config_idx, shard in (
            divmod(task_id, n_shards)
            for batch in batches
            for task_id in batch["id"].to_pylist()
        ):
            votes = np.zeros((len(depths), len(cells)), np.int64)
            for tree_idx in range(shard, unique_configs[config_idx].trees, n_shards):
                rng = np.random.default_rng([seed % 2**64, tree_idx])
                votes += _fit_and_predict_tree(
                    cells, counts, width, unique_configs[config_idx], depths, rng
                )
            yield pa.record_batch(
                {
                    "_cell": cells,
                    "kind": np.full(len(cells), config_idx),
                    "votes": from_matrix(votes.T),
                }
            )

    n_tasks = len(unique_configs) * n_shards
    votes_df = spark.range(0, n_tasks, 1, n_tasks).mapInArrow(
        fit_trees, "_cell int, kind bigint, votes array<bigint>"
    )
    scores_sql = ", ".join(
        f"sum(if(kind = {unique_configs.index(fit_config)}, votes[{depths.index(config.max_depth)}], 0)) / {fit_config.trees * _VOTE_SCALE}"
        for config, fit_config in zip(configs, fit_configs)
    )
    return lookup_join(
        binned_df,
        summarise(votes_df, "_cell", scores=F.expr(f"array({scores_sql})")),
        "_cell",
    ).drop("_cell")


def _compute_bin_edges(values: np.ndarray) -> list[float]:
    """Return midpoint edges for roughly equal-frequency bins, or one bin per distinct value if there are few enough."""
    distinct, counts = np.unique(values, return_counts=True)
    lower_idx = np.arange(len(distinct) - 1)
    if len(distinct) > _NUM_BINS:
        lower_idx = np.intersect1d(
            lower_idx,
            np.searchsorted(
                counts.cumsum(), np.arange(1, _NUM_BINS) * len(values) / _NUM_BINS
            ),
        )
    return ((distinct[lower_idx] + distinct[lower_idx + 1]) / 2).tolist()


def _with_cell_id(df: DataFrame, bin_edges: Sequence[Sequence[float]]) -> DataFrame:
    """Add a `_cell` column that bit-packs the row's bin indices into one integer."""

    def build_bin_sql(feature: int, low: int, high: int) -> str:
        if low == high:
            return str(low << _BITS_PER_BIN * feature)
        mid = (low + high) // 2
        upper_sql = build_bin_sql(feature, mid + 1, high)
        lower_sql = build_bin_sql(feature, low, mid)
        return f"if(_cell[{feature}] > {bin_edges[feature][mid]!r}D, {upper_sql}, {lower_sql})"

    cell_id_sql = " + ".join(
        build_bin_sql(feature, 0, len(edges)) for feature, edges in enumerate(bin_edges)
    )
    return df.withColumn("_cell", vector_to_array("features")).withColumn(
        "_cell", F.expr(cell_id_sql)
    )


def _fit_and_predict_tree(
    cells: np.ndarray,
    counts: np.ndarray,
    width: int,
    config: BinnedForestConfig,
    depths: Sequence[int],
    rng: np.random.Generator,
) -> np.ndarray:
    """Fit one tree level by level, and return its per-cell votes at each of the given depths."""
    total_neg, total_pos = counts.sum(axis=1).clip(1)
    pos_weight = (
        total_neg / total_pos
        if config.positive_weight is None
        else config.positive_weight
    )
    bag_counts = rng.poisson(counts)
    bag_counts = bag_counts if bag_counts.any() else counts
    # Track the cells of splittable nodes. In-bag cells come first; out-of-bag cells are only routed through the splits.
    in_bag = bag_counts.any(axis=0)
    cell_idx = np.argsort(~in_bag, kind="stable")
    bag_counts = bag_counts.compress(in_bag, axis=1).astype(float)
    cells = cells[cell_idx].astype(np.int64)
    node_ids = np.zeros(len(cell_idx), np.int64)
    n_nodes = 1
    n_candidates = width if config.all_features else math.ceil(math.sqrt(width))
    votes = np.zeros(len(cell_idx), np.int64)
    votes_by_depth = []
    for depth in range(1, config.max_depth + 1):
        if n_nodes:
            shifts = (
                _BITS_PER_BIN
                * rng.random((width, n_nodes)).argsort(axis=0)[:n_candidates]
            )
            n_in_bag = bag_counts.shape[1]
            shift, threshold, (neg, pos) = _find_best_splits(
                cells[:n_in_bag],
                node_ids[:n_in_bag],
                bag_counts,
                shifts,
                pos_weight,
                config.min_leaf,
            )
            child_ids = 2 * node_ids + (
                (cells >> shift[node_ids]) & (_NUM_BINS - 1) > threshold[node_ids]
            )
            probabilities = (
                pos_weight * pos / np.maximum(neg + pos_weight * pos, 1e-300)
            )
            votes[cell_idx] = np.rint(probabilities * _VOTE_SCALE).astype(np.int64)[
                child_ids
            ]
            can_split = (
                np.repeat(threshold < _NUM_BINS - 1, 2)
                & (neg * pos > 0)
                & (neg + pos >= 2 * config.min_leaf)
            )
            active = can_split[child_ids]
            cell_idx = cell_idx[active]
            cells = cells[active]
            bag_counts = bag_counts.compress(active[:n_in_bag], axis=1)
            node_ids = (can_split.cumsum() - 1)[child_ids[active]]
            n_nodes = can_split.sum()
        if depth in depths:
            votes_by_depth.append(votes.copy())
    return np.array(votes_by_depth)


def _find_best_splits(
    cells: np.ndarray,
    node_ids: np.ndarray,
    bag_counts: np.ndarray,
    shifts: np.ndarray,
    pos_weight: float,
    min_leaf: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best feature (as a bit shift) and threshold bin, and the label counts of all child nodes.

    Bins up to and including the threshold go to the left child. If no split reduces impurity, every bin goes left.
    """
    n_candidates, n_nodes = shifts.shape
    left_counts = np.empty((2, _NUM_BINS, n_candidates, n_nodes))
    for candidate, shift in enumerate(shifts):
        flat_idx = ((cells >> shift[node_ids]) & (_NUM_BINS - 1)) * n_nodes + node_ids
        for label, counts in enumerate(bag_counts):
            left_counts[label, :, candidate] = np.bincount(
                flat_idx, counts, _NUM_BINS * n_nodes
            ).reshape(_NUM_BINS, n_nodes)
    is_nonempty = left_counts[0] + left_counts[1] > 0
    for bin_idx in range(1, _NUM_BINS):
        left_counts[:, bin_idx] += left_counts[:, bin_idx - 1]
    node_counts = left_counts[:, -1, 0]
    left_sizes = left_counts[0] + left_counts[1]
    valid_splits = np.flatnonzero(
        is_nonempty
        & (left_sizes >= min_leaf)
        & (left_sizes <= left_sizes[-1] - min_leaf)
    )
    left_counts = left_counts.reshape(2, -1)
    split_nodes = valid_splits % n_nodes

    def impurity(neg: np.ndarray, pos: np.ndarray) -> np.ndarray:
        return neg * pos / (neg + pos_weight * pos)

    parent_impurity = impurity(*node_counts)
    valid_left_counts = left_counts.take(valid_splits, axis=1)
    split_impurity = impurity(*valid_left_counts) + impurity(
        *(node_counts.take(split_nodes, axis=1) - valid_left_counts)
    )
    min_impurity = parent_impurity * (1 - 1e-12)
    best_idx = (_NUM_BINS - 1) * n_candidates * n_nodes + np.arange(n_nodes)
    np.minimum.at(min_impurity, split_nodes, split_impurity)
    is_best = split_impurity == min_impurity[split_nodes]
    np.minimum.at(best_idx, split_nodes[is_best], valid_splits[is_best])
    child_counts = np.stack(
        [left_counts[:, best_idx], node_counts - left_counts[:, best_idx]], axis=2
    ).reshape(2, -1)
    return shifts.ravel()[best_idx % shifts.size], best_idx // shifts.size, child_counts
