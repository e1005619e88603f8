"""Per-key trailing sums and event throttling. Timestamps are integers, such as microseconds."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewmill.functions.columns import fill_null
from viewmill.operators.frames import project
from viewmill.operators.joins import lookup_join
from viewmill.sources.storage import materialize

# Keys with more distinct timestamps than this are treated as hot keys and split into time buckets.
TIMES_PER_TASK = 100_000

# The bucket length grows by this factor at each recursion level, capped to avoid 64-bit overflow.
_FAN_IN = 32
_MAX_BUCKET_LENGTH = 2**57


def _time_bucket_start(time: Column, length: int) -> Column:
    return time - F.pmod(time, F.lit(length))


def with_trailing_sum(
    df: DataFrame, key: str, time_col: str, value_col: str, width: int, output_col: str
) -> DataFrame:
    """Add the per-key sum of `value_col` over the trailing window (time - width, time].

    Rows are partitioned into time buckets to spread hot keys across tasks. The last `width` time units of each bucket
    are replicated into the next, so windows that cross a boundary are complete.
    """
    own_bucket, overlap_bucket = (
        _time_bucket_start(F.col(time_col) + offset, 8 * width) for offset in (0, width)
    )
    bucket_window = Window.partitionBy(key, "_stretch").orderBy(time_col)

    def cumulative_sum(offset: int) -> Column:
        return fill_null(
            F.sum(value_col).over(
                bucket_window.rangeBetween(Window.unboundedPreceding, offset)
            ),
            0,
        )

    bucketed = df.withColumn(
        "_stretch", F.explode(F.array_distinct(F.array(own_bucket, overlap_bucket)))
    )
    return (
        bucketed.withColumn(output_col, cumulative_sum(0) - cumulative_sum(-width))
        .filter(F.col("_stretch") == own_bucket)
        .drop("_stretch")
    )


def throttle_events(
    df: DataFrame,
    key: str,
    time_col: str,
    min_gap: int,
    times_per_task: int = TIMES_PER_TASK,
) -> DataFrame:
    """Select each key's first timestamp, then repeatedly the earliest one at least `min_gap` after the last selected.

    This implements alert cooldowns and rate-limit windows. Each selection depends on the previous one, so it cannot
    be expressed as a window function.
    """
    candidates = project(
        df.select(key, time_col).distinct(),
        key,
        at=time_col,
        free_from=F.col(time_col) + min_gap,
    )
    return project(
        _select_throttled_times(
            candidates, key, min_gap, min_gap * _FAN_IN, times_per_task
        ),
        key,
        **{time_col: "at"},
    )


def _select_throttled_times(
    candidates: DataFrame,
    key: str,
    min_gap: int,
    bucket_length: int,
    times_per_task: int,
) -> DataFrame:
    """Throttle regular keys in a single scan, and split hot keys into time buckets to handle skew.

    The scan can enter a bucket only at one of its first few timestamps, so each bucket precomputes the exit time for
    every possible entry point. These transitions form a much shorter timeline, which is solved recursively to find
    the actual entry point of each bucket.
    """
    candidates = materialize(candidates)
    hot_keys = materialize(
        candidates.groupBy(key)
        .count()
        .filter(F.col("count") > times_per_task)
        .select(key)
    )
    if bucket_length >= _MAX_BUCKET_LENGTH or hot_keys.isEmpty():
        return _greedy_scan(candidates, [key])

    bucket_start = _time_bucket_start(F.col("at"), bucket_length)
    regular_df = lookup_join(candidates, hot_keys, key, "left_anti", match_nulls=True)
    hot_df = lookup_join(
        candidates, hot_keys, key, "left_semi", match_nulls=True
    ).withColumn("stretch", bucket_start)
    transitions = hot_df.groupBy(key, "stretch").applyInArrow(
        lambda bucket: _compute_bucket_transitions(bucket, min_gap), hot_df.schema
    )
    selected_transitions = _select_throttled_times(
        transitions.drop("stretch"),
        key,
        min_gap,
        bucket_length * _FAN_IN,
        times_per_task,
    )

    entry_points = project(
        selected_transitions, key, stretch=bucket_start, entered_at="at"
    )
    with_entry_df = lookup_join(
        hot_df, entry_points, [key, "stretch"], "inner", match_nulls=True
    )
    throttled_hot_df = _greedy_scan(
        with_entry_df.filter(F.col("at") >= F.col("entered_at")), [key, "stretch"]
    )
    return _greedy_scan(regular_df, [key]).unionByName(
        throttled_hot_df.select(*candidates.columns)
    )


def _compute_bucket_transitions(bucket: pa.Table, min_gap: int) -> pa.Table:
    """Return a bucket's possible entry timestamps, each with the `free_from` value at which the scan would exit."""
    bucket = bucket.sort_by("at")
    timestamps = bucket["at"].to_numpy()
    cooldown_ends = bucket["free_from"].to_numpy()
    next_index = np.searchsorted(timestamps, cooldown_ends)
    last_index = np.where(
        next_index < len(timestamps), next_index, np.arange(len(timestamps))
    )
    while not np.array_equal(last_index[last_index], last_index):
        last_index = last_index[last_index]
    num_entry_points = (
        np.searchsorted(timestamps, bucket["stretch"][0].as_py() + min_gap) + 1
    )
    return bucket.set_column(
        bucket.column_names.index("free_from"), "free_from", [cooldown_ends[last_index]]
    )[:num_entry_points]


def _greedy_scan(candidates: DataFrame, group_by: Sequence[str]) -> DataFrame:
    is_group_start = (
        F.row_number().over(Window.partitionBy(*group_by).orderBy("at")) == 1
    )
    sorted_df = candidates.withColumn(
        "opens_group", is_group_start
    ).sortWithinPartitions(*group_by, "at")

    def throttle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocked_until = 0
        for batch in batches:
            keep_mask = []
            for is_first, timestamp, cooldown_end in zip(
                *(
                    np.asarray(batch[name]).tolist()
                    for name in ("opens_group", "at", "free_from")
                )
            ):
                keep_mask.append(is_first or timestamp >= blocked_until)
                if keep_mask[-1]:
                    blocked_until = cooldown_end
            yield batch.filter(pa.array(keep_mask, pa.bool_()))

    return sorted_df.mapInArrow(throttle_batches, sorted_df.schema).drop("opens_group")
