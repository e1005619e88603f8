"""Dropping and filling missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmill.functions.columns import ColumnOrName, safe_divide
from viewmill.operators.frames import project, collect_aggregates
from viewmill.operators.ordering import with_nearest_non_null


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark otherwise treats NaN as larger than any other number."""
    float_cols = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    return df.withColumns(
        {name: F.when(~F.isnan(name), F.col(name)) for name in float_cols}
    )


def drop_sparse_columns(df: DataFrame, max_null_fraction: float = 0.0) -> DataFrame:
    """Drop columns whose fraction of null values exceeds `max_null_fraction`."""
    null_fractions = collect_aggregates(
        df,
        **{
            name: safe_divide(F.count_if(F.col(name).isNull()), F.count("*"), 0)
            for name in df.columns
        },
    )
    return df.drop(
        *[
            name
            for name, fraction in null_fractions.items()
            if fraction > max_null_fraction
        ]
    )


def with_filled_values(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_col: str,
) -> DataFrame:
    """Add `forward_fill`, `backward_fill` and `interpolated` columns for `value_col` within each group.

    Interpolation is linear by row position. Leading nulls stay null and trailing nulls take the last non-null value.
    """
    prev_value = F.col("before").cast("double")
    next_value = F.col("after").cast("double")
    fraction = safe_divide("rows_before", F.col("rows_before") + F.col("rows_after"))
    return project(
        with_nearest_non_null(df, group_by, order_by, value_col),
        *df.columns,
        forward_fill="before",
        backward_fill="after",
        interpolated=F.coalesce(
            prev_value + (next_value - prev_value) * fraction, prev_value
        ),
    )
