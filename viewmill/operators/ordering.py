"""Order-dependent calculations for groups of any size.

A window function sends each group to a single task. These prefix scans instead range-partition the sorted rows into
evenly sized blocks, process the blocks in parallel, and carry only aggregates across block boundaries. Even a heavily
skewed group, up to the whole table, is distributed across the cluster. A segment is one group's rows within one block.

`order_by` should define a total order within each group; tied rows stay in the same block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from viewmill.functions.columns import (
    ColumnOrName,
    as_column,
    fill_null,
    integer_divide,
)
from viewmill.sources.storage import materialize

_SEGMENT_KEY = ["_block", "_group"]
_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
    *,
    ties: bool = False,
) -> DataFrame:
    """Return the first `k` rows of each group, ranked in `rank_col`. With `ties`, tied rows share a rank.

    Spark applies the limit in every task before the shuffle, so large groups are pruned map-side.
    """
    rank_expr = F.rank() if ties else F.row_number()
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(rank_col, rank_expr.over(window)).filter(F.col(rank_col) <= k)


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group in the given order."""
    return top_k_per_group(df, group_by, order_by, 1, "_first").drop("_first")


def with_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    position_col: str,
    size_col: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group and, optionally, the group size."""
    blocks = _sort_into_blocks(df, group_by, order_by)
    offsets = _summarise_segments(blocks).select(*_SEGMENT_KEY, "_shift", "_size")
    # Without grouping keys there is only one offset per block, so broadcast the offsets to avoid a shuffle.
    joined = blocks.join(offsets if group_by else F.broadcast(offsets), _SEGMENT_KEY)
    new_cols = [
        (F.col("_row") + F.col("_shift")).alias(position_col),
        *([F.col("_size").alias(size_col)] if size_col else []),
    ]
    return joined.select(*df.columns, *new_cols)


def ntile_from_position(
    position: ColumnOrName, group_size: ColumnOrName, parts: int
) -> Column:
    """Compute SQL NTILE from a 1-based position and group size. Buckets are contiguous, with the larger ones first."""
    index = as_column(position) - 1
    group_size = as_column(group_size)
    base_size = integer_divide(group_size, parts)
    remainder = group_size % parts
    in_larger_bucket = index < remainder * (base_size + 1)
    bucket = F.when(in_larger_bucket, integer_divide(index, base_size + 1)).otherwise(
        integer_divide(index - remainder, base_size)
    )
    return (bucket + 1).cast("int")


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **amounts: ColumnOrName,
) -> DataFrame:
    """For each amount, add its running total as `<name>` and its group total as `<name>_total`.

    Null amounts count as 0.
    """
    blocks = _sort_into_blocks(df, group_by, order_by)
    sums = {name: F.sum(fill_null(amount, 0)) for name, amount in amounts.items()}
    boundary_segments = _get_boundary_segments(
        _summarise_segments(blocks, **sums),
        **{
            f"_before_{name}": F.sum(name).over(
                _cross_block_window().rowsBetween(*_PRECEDING_ROWS_FRAME)
            )
            for name in sums
        },
        **{
            f"_whole_{name}": F.sum(name).over(Window.partitionBy("_group"))
            for name in sums
        },
    )
    new_cols = []
    for name, sum_expr in sums.items():
        running_sum = sum_expr.over(
            _within_segment_window().rowsBetween(Window.unboundedPreceding, 0)
        )
        segment_total = sum_expr.over(
            _within_segment_window().rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        new_cols.append((running_sum + fill_null(f"_before_{name}", 0)).alias(name))
        new_cols.append(
            F.coalesce(F.col(f"_whole_{name}"), segment_total).alias(f"{name}_total")
        )
    return (
        _repartition_by_block(blocks)
        .join(boundary_segments, _SEGMENT_KEY, "left")
        .select(*df.columns, *new_cols)
    )


def with_preceding_max(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value: ColumnOrName,
    output_col: str,
) -> DataFrame:
    """Add the maximum `value` over the group's preceding rows, or null for the group's first row."""
    blocks = _sort_into_blocks(df, group_by, order_by)
    boundary_segments = _get_boundary_segments(
        _summarise_segments(blocks, _largest=F.max(value)),
        _carried=F.max("_largest").over(
            _cross_block_window().rowsBetween(*_PRECEDING_ROWS_FRAME)
        ),
    )
    preceding_max = F.greatest(
        F.max(value).over(_within_segment_window().rowsBetween(*_PRECEDING_ROWS_FRAME)),
        "_carried",
    )
    return (
        _repartition_by_block(blocks)
        .join(boundary_segments, _SEGMENT_KEY, "left")
        .select(*df.columns, preceding_max.alias(output_col))
    )


def with_nearest_non_null(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_col: str,
) -> DataFrame:
    """Add the previous and next non-null values of `value_col` and their distances in rows.

    The new columns are `before`, `rows_before`, `after` and `rows_after`. A non-null row gets its own value
    in both directions, at distance 0.
    """
    blocks = _sort_into_blocks(df, group_by, order_by)

    def pack_non_null(position: Column, value: Column) -> Column:
        return F.when(
            value.isNotNull(), F.struct(position.alias("place"), value.alias("value"))
        )

    def apply_offset(struct_col: str) -> Column:
        return pack_non_null(
            F.col(f"{struct_col}.place") + F.col("_shift"), F.col(f"{struct_col}.value")
        )

    local_entry = pack_non_null(F.col("_row"), F.col(value_col))
    boundary_segments = _get_boundary_segments(
        _summarise_segments(
            blocks, _first=F.min(local_entry), _last=F.max(local_entry)
        ),
        _offset=F.col("_shift"),
        _before=F.max(apply_offset("_last")).over(
            _cross_block_window().rowsBetween(*_PRECEDING_ROWS_FRAME)
        ),
        _after=F.min(apply_offset("_first")).over(
            _cross_block_window(descending=True).rowsBetween(*_PRECEDING_ROWS_FRAME)
        ),
    )
    position = F.col("_row") + fill_null("_offset", 0)
    last_non_null = F.last(pack_non_null(position, F.col(value_col)), ignorenulls=True)
    before = F.coalesce(
        last_non_null.over(
            _within_segment_window().rowsBetween(Window.unboundedPreceding, 0)
        ),
        "_before",
    )
    after = F.coalesce(
        last_non_null.over(
            _within_segment_window(descending=True).rowsBetween(
                Window.unboundedPreceding, 0
            )
        ),
        "_after",
    )
    return (
        _repartition_by_block(blocks)
        .join(boundary_segments, _SEGMENT_KEY, "left")
        .select(
            *df.columns,
            before["value"].alias("before"),
            (position - before["place"]).alias("rows_before"),
            after["value"].alias("after"),
            (after["place"] - position).alias("rows_after"),
        )
    )


def with_linear_recurrence(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    factor: Column,
    **terms: Column,
) -> DataFrame:
    """For each term, add `<name>` computed as y[i] = term[i] + factor[i] * y[i - 1], with an initial state of 0.

    Each block is scanned once from a zero state while tracking the cumulative product of its factors. Applying the
    same recurrence to the blocks' final values gives each block's true initial state, which is scaled by that product
    and added back. The cost is linear in the row count. Factors and terms must not be null.
    """
    blocks = _repartition_by_block(_sort_into_blocks(df, group_by, order_by))
    local_scan = materialize(
        _scan_recurrence(
            blocks.withColumns({"_product": factor, **terms}),
            _SEGMENT_KEY,
            "_row",
            [*terms],
        )
    )
    final_states = local_scan.groupBy(*_SEGMENT_KEY).agg(
        *[F.max_by(name, "_row").alias(name) for name in ("_product", *terms)]
    )
    boundary_segments = final_states.withColumn(
        "_blocks", F.count("*").over(Window.partitionBy("_group"))
    ).filter("_blocks > 1")
    initial_states = _scan_recurrence(
        boundary_segments, ["_group"], "_block", [*terms]
    ).select(
        *_SEGMENT_KEY,
        *[
            F.lag(name).over(_cross_block_window()).alias(f"_start_{name}")
            for name in terms
        ],
    )
    new_cols = [
        (F.col(name) + F.col("_product") * fill_null(f"_start_{name}", 0.0)).alias(name)
        for name in terms
    ]
    # Safe to broadcast: only a block's first and last groups can span blocks, giving at most two rows per block.
    return local_scan.join(F.broadcast(initial_states), _SEGMENT_KEY, "left").select(
        *df.columns, *new_cols
    )


def _scan_recurrence(
    df: DataFrame, group_by: Sequence[str], order_col: str, term_cols: Sequence[str]
) -> DataFrame:
    """Per group, replace the factors in `_product` with their cumulative product and each term with its recurrence."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = dict.fromkeys(["_product", *term_cols], 0.0)
        for batch in batches:
            reset_flags, factors = (
                batch["_opens"].to_pylist(),
                batch["_product"].to_numpy().tolist(),
            )
            for name, value in state.items():
                initial = float(name == "_product")
                terms = (
                    [0.0] * len(batch)
                    if name == "_product"
                    else batch[name].to_numpy().tolist()
                )
                values = [
                    value := (initial if reset else value) * a + b
                    for reset, a, b in zip(reset_flags, factors, terms)
                ]
                batch = batch.set_column(
                    batch.column_names.index(name), name, pa.array(values, pa.float64())
                )
                state[name] = value
            yield batch

    double_cols = {
        name: F.col(name).cast("double") for name in ("_product", *term_cols)
    }
    is_group_start = (
        F.row_number().over(Window.partitionBy(*group_by).orderBy(order_col)) == 1
    )
    sorted_df = df.withColumns(
        {**double_cols, "_opens": is_group_start}
    ).sortWithinPartitions(*group_by, order_col)
    return sorted_df.mapInArrow(scan_batches, sorted_df.schema).drop("_opens")


def _sort_into_blocks(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition into sorted blocks. Boundaries are sampled, so a checkpoint keeps them stable across reuse."""
    sort_keys = [*group_by, *order_by]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    blocks = materialize(
        sorted_df.select(
            "*",
            (F.struct(*group_by) if group_by else F.lit(0)).alias("_group"),
            F.spark_partition_id().alias("_block"),
            F.monotonically_increasing_id().alias("_row"),
        )
    )
    # A small input ends up in one partition. coalesce(1) tells the planner this, which avoids all later shuffles.
    return blocks.coalesce(1) if blocks.rdd.getNumPartitions() == 1 else blocks


def _repartition_by_block(blocks: DataFrame) -> DataFrame:
    """Partition by block ID for windowing. Hashing a few large keys would skew partitions and leave tasks idle."""
    num_partitions = blocks.rdd.getNumPartitions()
    return (
        blocks.repartitionById(num_partitions, "_block")
        if num_partitions > 1
        else blocks
    )


def _summarise_segments(blocks: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate to one row per group and block. `_row + _shift` gives a row's position within its entire group."""
    segments = blocks.groupBy(*_SEGMENT_KEY).agg(
        F.count("*").alias("_rows"),
        F.min("_row").alias("_start"),
        *[agg_expr.alias(name) for name, agg_expr in aggregates.items()],
    )
    cumulative_count = F.sum("_rows").over(
        _cross_block_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    return segments.withColumns(
        {
            "_shift": cumulative_count - F.col("_rows") - F.col("_start") + 1,
            "_size": F.sum("_rows").over(Window.partitionBy("_group")),
        }
    )


def _get_boundary_segments(pieces: DataFrame, **carried: Column) -> DataFrame:
    """Return the `carried` columns for segments whose group spans multiple blocks, marked for broadcast.

    Only a block's first and last groups can span blocks, so the result has at most two rows per block.
    """
    boundary_segments = pieces.withColumns(carried).filter(
        F.col("_rows") < F.col("_size")
    )
    return F.broadcast(boundary_segments.select(*_SEGMENT_KEY, *carried))


def _within_segment_window(descending: bool = False) -> WindowSpec:
    return Window.partitionBy(*_SEGMENT_KEY).orderBy(
        F.desc("_row") if descending else "_row"
    )


def _cross_block_window(descending: bool = False) -> WindowSpec:
    return Window.partitionBy("_group").orderBy(
        F.desc("_block") if descending else "_block"
    )
