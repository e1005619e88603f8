"""Counts, modes and cross-tabulations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmill.functions.columns import fill_null, safe_divide
from viewmill.operators.frames import project, summarise
from viewmill.operators.ordering import first_per_group
from viewmill.sources.storage import materialize


def value_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Return each distinct combination of values with its `count` and its `share` of all rows."""
    counts = materialize(df.groupBy(*columns).count())
    return counts.withColumn(
        "share", safe_divide("count", counts.agg(F.sum("count")).scalar())
    )


def mode_per_group(
    df: DataFrame, group_by: Sequence[str], value_col: str, weight: Column | None = None
) -> DataFrame:
    """Return the mode of `value_col` per group, optionally weighted. Ties resolve to the smallest value."""
    counts = summarise(
        df,
        *group_by,
        value_col,
        _frequency=F.count("*") if weight is None else F.sum(weight),
    )
    return first_per_group(counts, group_by, [F.desc("_frequency"), value_col]).drop(
        "_frequency"
    )


def crosstab(
    df: DataFrame,
    row_key: str,
    conditions: Mapping[str, Column],
    total_label: str = "All",
) -> DataFrame:
    """Count the rows matching each condition per `row_key`, and append a totals row flagged by `is_total`."""
    counts = materialize(
        summarise(
            df,
            row_key,
            **{name: F.count_if(condition) for name, condition in conditions.items()},
        )
    )
    totals = summarise(
        counts, **{name: fill_null(F.sum(name), 0) for name in conditions}
    )
    return project(counts, row_key, F.lit(False).alias("is_total"), *conditions).union(
        project(totals, F.lit(total_label), F.lit(True), *conditions)
    )
