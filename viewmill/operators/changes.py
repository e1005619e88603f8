"""Row-level DML and CDC operations, expressed as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmill.functions.columns import ColumnOrName, is_one_of, is_true
from viewmill.operators.frames import project, summarise, collect_aggregates
from viewmill.operators.joins import lookup_join
from viewmill.operators.ordering import first_per_group

CHANGE_OPERATIONS = ("insert", "update", "delete")


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Any]
) -> DataFrame:
    """Apply UPDATE ... SET ... WHERE. All assignments are evaluated against the original values."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Apply DELETE ... WHERE. As in SQL, rows where the condition is null are kept."""
    return df.filter(~is_true(condition))


def add_column(df: DataFrame, name: str, default: Any) -> DataFrame:
    """Apply ADD COLUMN IF NOT EXISTS ... DEFAULT."""
    return df if name in df.columns else df.withColumn(name, F.lit(default))


def get_first_row_per_new_key(
    source_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Return the first source row for each key missing from the target, so inserts keep the keys unique."""
    return (
        first_per_group(source_df, keys, order_by)
        .join(target_df, list(keys), "left_anti")
        .select(*source_df.columns)
    )


def get_unlogged_rows(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return source rows whose keys are not yet logged, for idempotent appends. Keys may repeat or be null."""
    return lookup_join(
        source_df,
        target_df.select(*keys).distinct(),
        keys,
        "left_anti",
        match_nulls=True,
    )


def upsert(
    target_df: DataFrame | None,
    changes_df: DataFrame,
    keys: Sequence[str],
    version_col: str,
    update_cols: Sequence[str],
) -> DataFrame:
    """Apply INSERT ... ON CONFLICT DO UPDATE for a batch of changes.

    For each key, `update_cols` and `version_col` come from the row with the highest version. Other columns come
    from the target row, or the earliest change for a new key. Target versions are compared too, so replays are safe.
    """
    combined_df = changes_df.withColumn("_stored", F.lit(False))
    if target_df is not None:
        combined_df = combined_df.unionByName(
            target_df.withColumn("_stored", F.lit(True))
        )

    def merge_column(name: str) -> Column:
        if name == version_col or name in update_cols:
            return F.max_by(name, version_col)
        target_value = F.min_by(name, F.when(F.col("_stored"), F.col(version_col)))
        return F.when(F.bool_or("_stored"), target_value).otherwise(
            F.min_by(name, version_col)
        )

    return summarise(
        combined_df,
        *keys,
        **{name: merge_column(name) for name in changes_df.columns if name not in keys},
    )


def is_applicable_change(key: str) -> Column:
    """Return true for change log entries with a non-null key and a supported operation."""
    return F.col(key).isNotNull() & is_one_of("op", CHANGE_OPERATIONS)


def apply_change_log(
    target_df: DataFrame | None, log_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Apply inserts, partial updates and deletes in `seq` order, returning the key, `columns` and `last_seq`.

    The log contains `seq`, `op`, the key, the columns, and `changed`, which lists the columns an update sets.
    Each column takes its value from the latest entry that set it; inserts and deletes set every column. This
    supports partial aggregation, so a key's full history is never collected in a single task.
    """
    changes_df = log_df.filter(is_applicable_change(key)).select(
        key, *columns, "seq", "op", "changed"
    )
    if target_df is not None:
        target_inserts_df = project(
            target_df, key, *columns, seq="last_seq", op=F.lit("insert")
        )
        changes_df = changes_df.unionByName(target_inserts_df, allowMissingColumns=True)
    is_delete = F.col("op") == "delete"

    def get_latest_value(name: str) -> Column:
        sets_column = (F.col("op") != "update") | F.array_contains("changed", name)
        return F.max_by(
            F.when(~is_delete, F.col(name)), F.when(sets_column, F.col("seq"))
        )

    latest_df = summarise(
        changes_df,
        key,
        **{name: get_latest_value(name) for name in columns},
        last_seq=F.max("seq"),
        _gone=F.max_by(is_delete, "seq"),
    )
    return latest_df.filter(~F.col("_gone")).drop("_gone")


def batch_range_filter(batch_df: DataFrame, column: str) -> Column:
    """Build a predicate from a column's min and max in the batch. Literal bounds enable file skipping on the target."""
    # Collect the bounds as strings so that timestamps without a time zone round-trip unchanged.
    bounds = collect_aggregates(
        batch_df, low=F.min(column).cast("string"), high=F.max(column).cast("string")
    )
    return F.col(column).between(
        *[
            F.lit(bound).cast(batch_df.schema[column].dataType)
            for bound in bounds.values()
        ]
    )
