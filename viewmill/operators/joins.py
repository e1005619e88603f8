"""Skew-tolerant joins, point-in-time joins and join cardinality checks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmill.errors import DataValidationError
from viewmill.functions.columns import (
    all_of,
    first_matching_label,
    is_true,
    all_not_null,
)
from viewmill.functions.timestamps import timestamp_literal
from viewmill.operators.frames import project, summarise, collect_aggregates
from viewmill.operators.ordering import with_preceding_max
from viewmill.session import get_shuffle_partitions


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join `df` to a lookup table that was just grouped or ranked by the join keys.

    Adaptive query execution (AQE) splits a skewed key across tasks only if both sides come directly from a shuffle.
    A plain join would reuse the lookup table's partitioning and prevent this; null-safe keys force a new shuffle.
    """
    aliases = {
        key: f"_lookup_{key}" for key in ([keys] if isinstance(keys, str) else keys)
    }
    right = (
        lookup_df if match_nulls else lookup_df.filter(all_not_null(*aliases))
    ).withColumnsRenamed(aliases)
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return df.join(right, join_condition, how).drop(*aliases.values())


def salted_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_task: int
) -> DataFrame:
    """Run a many-to-many inner join, salted so that no task outputs much more than `rows_per_task` rows.

    AQE detects skew from input sizes, so it misses keys with few input rows but high fan-out. Each key's left rows
    are hashed into as many salt buckets as its output size requires, and its right rows are replicated to each bucket.
    """
    bucket_counts = project(
        key_multiplicity(left, right, [key]),
        key,
        _piles=F.ceil(F.col("joined_rows") / rows_per_task),
    )
    salted_left = lookup_join(left, bucket_counts, key, "inner").withColumn(
        "_salt", F.pmod(F.xxhash64(*left.columns), "_piles")
    )
    salted_right = lookup_join(right, bucket_counts, key, "inner").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_piles") - 1))
    )
    salted_left, salted_right = (
        side.drop("_piles").repartition(
            get_shuffle_partitions(left.sparkSession), key, "_salt"
        )
        for side in (salted_left, salted_right)
    )
    return salted_left.join(salted_right, [key, "_salt"]).drop("_salt")


def with_membership_flag(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in `lookup_df`."""
    lookup_keys = lookup_df.select(key).distinct().withColumn(flag_col, F.lit(True))
    return lookup_join(df, lookup_keys, key).withColumn(flag_col, is_true(flag_col))


def outer_join_with_presence(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a full outer join and tag each row as both, left_only or right_only in `presence`."""
    joined = left.withColumn("_left", F.lit(True)).join(
        right.withColumn("_right", F.lit(True)), list(keys), "full"
    )
    presence = first_matching_label(
        {"right_only": F.col("_left").isNull(), "left_only": F.col("_right").isNull()},
        "both",
    )
    return joined.withColumn("presence", presence).drop("_left", "_right")


def key_multiplicity(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `left_rows`, `right_rows`, `presence` and `joined_rows` (the full outer join's row count) per key."""
    left_counts = summarise(left, *keys, left_rows=F.count("*"))
    right_counts = summarise(right, *keys, right_rows=F.count("*"))
    counts = outer_join_with_presence(left_counts, right_counts, keys).fillna(
        0, ["left_rows", "right_rows"]
    )
    return counts.withColumn(
        "joined_rows",
        F.greatest("left_rows", F.lit(1)) * F.greatest("right_rows", F.lit(1)),
    )


def validated_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    cardinality: str,
    how: str = "inner",
) -> DataFrame:
    """Join after validating that the keys have the declared cardinality: '1:1', '1:m' or 'm:1'."""
    if cardinality not in ("1:1", "1:m", "m:1"):
        raise ValueError(f"Unknown relation {cardinality!r}")
    duplicate_key_counts = collect_aggregates(
        key_multiplicity(left, right, keys),
        left=F.count_if(F.col("left_rows") > 1),
        right=F.count_if(F.col("right_rows") > 1),
    )
    for side, allowed in zip(("left", "right"), cardinality.split(":")):
        if allowed == "1" and duplicate_key_counts[side]:
            raise DataValidationError(
                f"Not a {cardinality} join: {duplicate_key_counts[side]} keys repeat on the {side} side"
            )
    return left.join(right, list(keys), how)


def point_in_time_join(
    facts: DataFrame,
    history: DataFrame,
    key: str,
    event_time_col: str,
    *,
    valid_from: str,
    valid_to: str,
    tie_break: str,
) -> DataFrame:
    """Left join each fact to the history row valid at its event time. If several are valid, the earliest start wins.

    Validity intervals are [valid_from, valid_to), and a null end is unbounded. Each interval is first trimmed to
    remove overlap with earlier ones. A fact then matches at most one row, so the large side needs no
    deduplication after the join.
    """
    start = F.col(valid_from).cast("timestamp_ntz")
    end = F.col(valid_to).cast("timestamp_ntz")
    intervals = history.withColumn(
        "_end", F.coalesce(end, timestamp_literal(datetime.max))
    ).filter(start < F.col("_end"))
    disjoint_intervals = (
        with_preceding_max(
            intervals, [key], [valid_from, tie_break], "_end", "_covered_until"
        )
        .withColumn("_start", F.greatest(start, "_covered_until"))
        .filter(F.col("_start") < F.col("_end"))
        .withColumnRenamed(key, "_key")
    )
    join_condition = (
        (F.col(key) == F.col("_key"))
        & (F.col("_start") <= F.col(event_time_col))
        & (F.col(event_time_col) < F.col("_end"))
    )
    return facts.join(disjoint_intervals, join_condition, "left").drop(
        "_key", "_start", "_end", "_covered_until"
    )
