"""Multinomial logistic regression on sparse features, with coefficients sharded across the cluster.

MLlib collects a model-sized gradient to the driver in every iteration. Here, examples are partitioned into blocks and
features into shards, which own their columns and coefficients. In each iteration, blocks send residuals to the shards,
and shards return the margin deltas along the new search direction. The driver collects only a few aggregates, which it
uses to choose the direction, by preconditioned conjugate gradients (Polak-Ribiere), and the step size.

Feature columns are never reshuffled: the RDDs share a partitioner, so Spark uses a partitioner-aware union.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from viewmill.functions.columns import fill_null
from viewmill.operators.frames import project, summarise
from viewmill.operators.joins import lookup_join
from viewmill.sources.storage import materialize, get_working_root

_MIN_SHARDS = 8
_ENTRIES_PER_SHARD = 6_000_000
_ITERATIONS_PER_CHECKPOINT = 10

# Candidate step sizes at which the line search evaluates the slope, as multiples of the previous step size.
_LINE_SEARCH_STEPS = np.array([0, 0.05, 0.25, 0.5, 0.75, 1, 1.4, 2, 3, 5, 10])

# Margins are summed as fixed-point integers, so identical rows get identical results regardless of summation order.
_MARGIN_SCALE = 1e12


@dataclass(frozen=True)
class ShardedSoftmax:
    """A fitted softmax model. `coefficients` has one row per feature `slot`, with a per-class `coefficients` array."""

    coefficients: DataFrame
    intercepts: list[float]

    def transform(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replace `features` with a per-class `probabilities` array. `keys` must uniquely identify each row."""
        entries = rows.select(
            *keys, F.inline(F.arrays_zip(*_sparse_entry_columns()))
        ).toDF(*keys, "slot", "value")
        products = [
            F.col("value") * F.col("coefficients")[label]
            for label in range(len(self.intercepts))
        ]
        sums = F.array(
            *[
                F.sum(F.rint(product * _MARGIN_SCALE).cast("bigint"))
                for product in products
            ]
        )
        dot_products = summarise(
            lookup_join(entries, self.coefficients, "slot", "inner"), *keys, _sums=sums
        )
        margins = [
            fill_null(F.col("_sums")[label], 0) / _MARGIN_SCALE + intercept
            for label, intercept in enumerate(self.intercepts)
        ]
        base_df = rows.drop("features")
        scored_df = base_df.join(dot_products, list(keys), "left").withColumn(
            "_margins", F.array(*margins)
        )
        odds_df = scored_df.withColumn(
            "_odds",
            F.transform("_margins", lambda x: F.exp(x - F.array_max("_margins"))),
        )
        total = F.aggregate("_odds", F.lit(0.0), lambda acc, x: acc + x)
        return project(
            odds_df,
            *base_df.columns,
            probabilities=F.transform("_odds", lambda x: x / total),
        )


def fit_sharded_softmax(
    train_df: DataFrame,
    keys: Sequence[str],
    classes: int,
    *,
    penalty: float,
    max_iterations: int,
    tolerance: float,
) -> ShardedSoftmax:
    """Fit a model on rows with `features`, a 0-based `label` and a `weight`, uniquely identified by `keys`.

    Minimises the total weighted log loss plus `penalty` times half the squared L2 norm of the coefficients, excluding
    intercepts. Stops early when an iteration's relative improvement falls below `tolerance`.
    """
    spark = train_df.sparkSession
    num_features = train_df.first().features.size
    get_working_root(spark)
    rows = train_df.select(*keys, "label", "weight", *_sparse_entry_columns())
    num_partitions = max(
        _MIN_SHARDS,
        rows.agg(F.sum(F.size("slots"))).first()[0] // _ENTRIES_PER_SHARD + 1,
    )
    partitioned_rdd = (
        rows.repartition(num_partitions, *keys).sortWithinPartitions(*keys).rdd
    )
    tiles_and_blocks = partitioned_rdd.mapPartitionsWithIndex(
        partial(_split_into_tiles, parts=num_partitions, classes=classes)
    ).partitionBy(num_partitions)
    tiles = _persist_state(tiles_and_blocks.filter(lambda kv: isinstance(kv[1], _Tile)))
    blocks = _persist_state(
        tiles_and_blocks.filter(lambda kv: isinstance(kv[1], _ExampleBlock))
    )
    init_shard = partial(
        _CoefficientShard.start,
        parts=num_partitions,
        classes=classes,
        width=num_features,
        penalty=penalty,
    )
    shards = _persist_state(_cogroup_and_apply(init_shard, tiles))

    step = 0.0
    scale = 1.0
    beta = 0.0
    grad_norm_sq = np.inf
    curvature = (classes - 1) / classes**2
    stale_rdds = []
    for iteration in range(1, max_iterations + 1):
        should_checkpoint = iteration % _ITERATIONS_PER_CHECKPOINT == 0
        prev_grad_norm_sq = grad_norm_sq
        stale_rdds += [blocks, shards]
        residuals = (
            blocks.values()
            .flatMap(partial(_ExampleBlock.residuals, step=step))
            .partitionBy(num_partitions)
        )
        update_shard = partial(
            _CoefficientShard.advance, turn=beta, step=step, curvature=curvature
        )
        shards = _persist_state(
            _cogroup_and_apply(update_shard, shards, tiles, residuals),
            should_checkpoint,
        )
        grad_norm_sq, grad_dot_prev, *penalty_sums = sum(
            shards.values().map(_CoefficientShard.sums).collect()
        )
        beta = max(0.0, (grad_norm_sq - grad_dot_prev) / prev_grad_norm_sq)
        margin_deltas = _cogroup_and_apply(
            partial(_CoefficientShard.changes, turn=beta), shards, tiles, stays=False
        ).partitionBy(num_partitions)
        blocks = _persist_state(
            _cogroup_and_apply(
                partial(_ExampleBlock.advance, step=step), blocks, margin_deltas
            ),
            should_checkpoint,
        )

        trial_steps = scale * _LINE_SEARCH_STEPS
        losses, slopes, curvatures, weights = sum(
            blocks.values()
            .map(partial(_ExampleBlock.survey, trials=trial_steps))
            .collect()
        )
        while stale_rdds:
            stale_rdds.pop().unpersist()
        penalty_gram = np.reshape(penalty_sums, (3, 3))
        direction_weights = np.array([0, beta, -1])
        slopes += penalty_gram[0] @ direction_weights + trial_steps * (
            direction_weights @ penalty_gram @ direction_weights
        )
        step = scale = (
            float(np.interp(0, slopes, trial_steps)) if slopes[0] < 0 else 0.0
        )
        curvature = float(np.interp(step, trial_steps, curvatures / weights))
        if not step and beta:
            scale, grad_norm_sq = 1.0, np.inf
        elif -slopes[0] * step / 2 <= tolerance * (losses[0] + penalty_gram[0, 0] / 2):
            break

    coefficients_rdd = shards.values().flatMap(
        partial(_CoefficientShard.listed, turn=beta, step=step)
    )
    coefficients_df = materialize(
        spark.createDataFrame(
            coefficients_rdd, "slot int, coefficients array<double>", verifySchema=False
        )
    )
    for rdd in (tiles, blocks, shards):
        rdd.unpersist()
    return ShardedSoftmax(
        coefficients_df.filter("slot >= 0"),
        coefficients_df.filter("slot < 0").collect()[0].coefficients,
    )


def _sparse_entry_columns() -> list[Column]:
    vector = F.unwrap_udt("features")
    indices = F.coalesce(
        vector["indices"], F.sequence(F.lit(0), F.size(vector["values"]) - 1)
    )
    return [indices.alias("slots"), vector["values"].alias("amounts")]


def _persist_state(rdd: RDD, should_checkpoint: bool = False) -> RDD:
    rdd.persist(StorageLevel.MEMORY_AND_DISK)
    if should_checkpoint:
        rdd.checkpoint()
    return rdd


def _cogroup_and_apply(
    func: Callable[..., Iterable[tuple]], *rdds: RDD, stays: bool = True
) -> RDD:
    """Call `func` with each partition's index and its values grouped by type.

    `stays` sets `preservesPartitioning`; pass False if `func` changes the keys.
    """

    def process_partition(
        partition_id: int, records: Iterator[tuple]
    ) -> Iterable[tuple]:
        by_type = defaultdict(list)
        for _, value in sorted(records, key=lambda kv: kv[1].source):
            by_type[type(value)].append(value)
        return func(partition_id, by_type) if by_type else ()

    return reduce(RDD.union, rdds).mapPartitionsWithIndex(
        process_partition, preservesPartitioning=stays
    )


@dataclass(frozen=True)
class _Tile:
    """The entries of block `source` in one shard, in COO format. Row indices refer to its `height` non-empty rows."""

    source: int
    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class _Message:
    """Residuals or margin deltas sent between a block and a shard, with one value per class and tile row."""

    source: int
    numbers: np.ndarray


def _split_into_tiles(
    block: int, rows: Iterator[Row], parts: int, classes: int
) -> Iterator[tuple]:
    """Yield a partition's tiles and example block. Intercepts use feature index -1, whose value is always 1."""
    examples = [
        (
            row.label,
            row.weight,
            np.int32([-1, *row.slots]),
            np.float32([1, *row.amounts]),
        )
        for row in rows
    ]
    if not examples:
        return
    labels, weights, slots, values = zip(*examples)
    examples.clear()
    row_ids = np.repeat(np.arange(len(labels), dtype=np.int32), list(map(len, slots)))
    slots = np.concatenate(slots) + 1
    values = np.concatenate(values)
    rows_by_shard = []
    for shard in range(parts):
        entry_ids = np.flatnonzero(slots % parts == shard)
        block_rows, tile_rows = np.unique(row_ids[entry_ids], return_inverse=True)
        rows_by_shard.append(block_rows)
        yield shard, _Tile(
            block,
            len(block_rows),
            tile_rows.astype(np.int32),
            slots[entry_ids] // parts,
            values[entry_ids],
        )
    zeros = np.zeros((classes, len(labels)))
    yield block, _ExampleBlock(
        block,
        np.array(labels, int),
        np.array(weights, float),
        rows_by_shard,
        zeros,
        zeros,
    )


@dataclass(frozen=True)
class _ExampleBlock:
    """A partition of training examples with their per-class `margins`.

    `change` holds the margin deltas per unit step, and `members` the indices of the rows with entries in each shard.
    """

    source: int
    labels: np.ndarray
    weights: np.ndarray
    members: list[np.ndarray]
    margins: np.ndarray
    change: np.ndarray

    def _after(self, step: float) -> tuple[float, np.ndarray, float]:
        """Return the loss, its gradient with respect to the margins, and its class-averaged curvature after `step`."""
        margins = self.margins + step * self.change
        label_index = (self.labels, np.arange(len(self.labels)))
        margins -= margins.max(axis=0)
        odds = np.exp(margins)
        total = odds.sum(axis=0)
        probs = odds / total
        curvature = (probs * (1 - probs) * self.weights).sum() / len(probs)
        probs[label_index] -= 1
        return (
            ((np.log(total) - margins[label_index]) * self.weights).sum(),
            probs * self.weights,
            curvature,
        )

    def residuals(self, step: float) -> Iterator[tuple]:
        """Return the residuals each shard needs to compute its gradient after `step`."""
        residuals = self._after(step)[1].astype(np.float32)
        return (
            (shard, _Message(self.source, residuals[:, rows]))
            for shard, rows in enumerate(self.members)
        )

    def survey(self, trials: np.ndarray) -> np.ndarray:
        """Evaluate the loss, slope, curvature and total weight at each step size in `trials`."""
        results = [
            (loss, (residuals * self.change).sum(), curvature)
            for loss, residuals, curvature in map(self._after, trials)
        ]
        return np.array([*zip(*results), np.full(len(trials), self.weights.sum())])

    @staticmethod
    def advance(partition_id: int, by_type: dict, step: float) -> Iterator[tuple]:
        """Apply the previous step to the margins, and sum the shards' margin deltas for the next step."""
        for block in by_type[_ExampleBlock]:
            margin_delta = np.zeros_like(block.change)
            for message in by_type[_Message]:
                margin_delta[:, block.members[message.source]] += message.numbers
            yield partition_id, replace(
                block, margins=block.margins + step * block.change, change=margin_delta
            )


@dataclass(frozen=True)
class _CoefficientShard:
    """A feature shard's per-class coefficients, previous search `direction` and preconditioned gradient (`ascent`)."""

    source: int
    slots: np.ndarray
    penalties: np.ndarray
    squares: np.ndarray
    coefficients: np.ndarray
    direction: np.ndarray
    ascent: np.ndarray
    slopes: tuple[float, float] = (0.0, 0.0)

    @staticmethod
    def start(
        partition_id: int,
        by_type: dict,
        parts: int,
        classes: int,
        width: int,
        penalty: float,
    ) -> Iterator[tuple]:
        """Initialise a shard with all coefficients set to zero."""
        slots = np.arange(partition_id - 1, width, parts)
        sum_squares = sum(
            np.bincount(tile.columns, tile.values**2, len(slots))
            for tile in by_type[_Tile]
        )
        zeros = np.zeros((classes, len(slots)))
        yield partition_id, _CoefficientShard(
            partition_id,
            slots,
            penalty * (slots >= 0),
            sum_squares,
            zeros,
            zeros,
            zeros,
        )

    @staticmethod
    def advance(
        partition_id: int, by_type: dict, turn: float, step: float, curvature: float
    ) -> Iterator[tuple]:
        """Apply the previous step to the coefficients, and recompute the gradient from the blocks' residuals."""
        (shard,) = by_type[_CoefficientShard]
        direction = shard.heading(turn)
        coefficients = shard.coefficients + step * direction
        gradient = shard.penalties * coefficients
        for tile, message in zip(by_type[_Tile], by_type[_Message], strict=True):
            for class_gradient, residuals in zip(
                gradient, message.numbers.astype(float)
            ):
                np.add.at(
                    class_gradient, tile.columns, tile.values * residuals[tile.rows]
                )
        preconditioned = gradient / np.maximum(
            curvature * shard.squares + shard.penalties, 1e-12
        )
        slopes = (gradient * preconditioned).sum(), (gradient * shard.ascent).sum()
        yield partition_id, replace(
            shard,
            coefficients=coefficients,
            direction=direction,
            ascent=preconditioned,
            slopes=slopes,
        )

    @staticmethod
    def changes(partition_id: int, by_type: dict, turn: float) -> Iterator[tuple]:
        """Yield each block's margin deltas for a unit step in the next search direction."""
        direction = by_type[_CoefficientShard][0].heading(turn)
        for tile in by_type[_Tile]:
            deltas = [
                np.bincount(
                    tile.rows, tile.values * class_direction[tile.columns], tile.height
                )
                for class_direction in direction
            ]
            yield tile.source, _Message(partition_id, np.array(deltas, np.float32))

    def heading(self, turn: float) -> np.ndarray:
        """Return the next search direction, where `turn` is the Polak-Ribiere beta."""
        return turn * self.direction - self.ascent

    def sums(self) -> np.ndarray:
        """Return the dot products the driver needs to choose a direction and step size.

        The first two are the gradient dotted with the current and previous preconditioned gradients. The rest are the
        flattened Gram matrix used to evaluate the L2 penalty along any search direction.
        """
        vectors = self.coefficients, self.direction, self.ascent
        products = [
            np.einsum("ij,ij,j", left, right, self.penalties)
            for left in vectors
            for right in vectors
        ]
        return np.array([*self.slopes, *products])

    def listed(self, turn: float, step: float) -> Iterator[tuple]:
        """Return (slot, coefficients) pairs after applying the final step."""
        final_coefficients = self.coefficients + step * self.heading(turn)
        return (
            (int(slot), by_class.tolist())
            for slot, by_class in zip(self.slots, final_coefficients.T)
        )
