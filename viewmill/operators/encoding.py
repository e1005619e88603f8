"""Feature scaling, binning and encoding. Fitted statistics are embedded as literals in the returned expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmill.functions.columns import (
    ColumnOrName,
    sum_columns,
    as_column,
    all_not_null,
)
from viewmill.operators.frames import collect_aggregates

MAX_LEVELS = 1000


def get_category_levels(
    df: DataFrame, column: str, max_levels: int = MAX_LEVELS
) -> list:
    """Return a column's distinct non-null values in ascending order. Raise if there are more than `max_levels`."""
    levels = (
        df.select(column)
        .filter(all_not_null(column))
        .distinct()
        .limit(max_levels + 1)
        .collect()
    )
    if len(levels) > max_levels:
        raise ValueError(
            f"{column} has more than {max_levels} values and cannot be one-hot encoded"
        )
    return sorted(level[0] for level in levels)


def one_hot_encode(df: DataFrame, *columns: str) -> dict[str, Column]:
    """Build a 0/1 indicator named `<column>_<value>` per level, dropping each column's first level as the baseline."""
    return {
        f"{name}_{level}": (F.col(name) == level).cast("int")
        for name in columns
        for level in get_category_levels(df, name)[1:]
    }


def rescale(value: ColumnOrName, centre: float | None, scale: float | None) -> Column:
    """Compute `(value - centre) / scale`, treating a scale of 0 or None as 1."""
    return (as_column(value) - F.lit(centre).cast("double")) / (scale or 1.0)


def standardise(df: DataFrame, features: Mapping[str, Column]) -> dict[str, Column]:
    """Scale each feature to mean 0 and population standard deviation 1 over `df`. Constant features become 0."""
    moments = collect_aggregates(
        df,
        **{
            f"_{index}": F.array(F.avg(value), F.stddev_pop(value))
            for index, value in enumerate(features.values())
        },
    )
    return {
        name: rescale(value, mean, stddev) if stddev else F.lit(0.0)
        for (name, value), (mean, stddev) in zip(features.items(), moments.values())
    }


def bucketize(value: ColumnOrName, inner_edges: Sequence[float]) -> Column:
    """Return the 1-based bin index for ascending edges. A value on an edge belongs to the lower bin."""
    return sum_columns(
        [F.lit(1), *[(as_column(value) > edge).cast("int") for edge in inner_edges]]
    )
