"""Exact quantiles and distribution summaries.

Spark's `percentile` keeps all distinct values of a group in one task's memory. This module instead aggregates rows
to one count per value and computes cumulative counts with a distributed prefix scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmill.functions.columns import (
    ColumnOrName,
    as_column,
    all_not_null,
    safe_divide,
)
from viewmill.operators.frames import project, summarise
from viewmill.operators.joins import lookup_join
from viewmill.operators.ordering import with_running_totals
from viewmill.sources.storage import materialize

# Tukey's rule: values more than this many interquartile ranges below Q1 or above Q3 are outliers.
IQR_MULTIPLIER = 1.5

# Standard normal critical value for a two-sided 95% confidence interval.
Z_95 = 1.96


def value_frequencies(
    rows: DataFrame, group_by: Sequence[str], value: ColumnOrName
) -> DataFrame:
    """Return the `frequency` of each non-null `value` per group."""
    values = rows.select(*group_by, as_column(value).alias("value")).filter(
        all_not_null("value")
    )
    return summarise(values, *group_by, "value", frequency=F.count("*"))


def quantiles_from_frequencies(
    frequencies: DataFrame, group_by: Sequence[str], **probabilities: float
) -> DataFrame:
    """Compute quantiles from the output of `value_frequencies`."""
    cumulative_counts = with_running_totals(
        frequencies, group_by, ["value"], reached="frequency"
    )

    def value_at(index: Column) -> Column:
        return F.min(F.when(F.col("reached") > index, F.col("value").cast("double")))

    def interpolate_quantile(probability: float) -> Column:
        index = (F.col("reached_total") - 1) * float(probability)
        lower = value_at(F.floor(index))
        upper = value_at(F.ceil(index))
        return lower + (upper - lower) * F.max(index - F.floor(index))

    return summarise(
        cumulative_counts,
        *group_by,
        **{name: interpolate_quantile(p) for name, p in probabilities.items()},
    )


def quantiles(
    rows: DataFrame,
    group_by: Sequence[str],
    value: ColumnOrName,
    **probabilities: float,
) -> DataFrame:
    """Compute the named quantiles for each group with non-null values, interpolating linearly at index p * (n - 1)."""
    return quantiles_from_frequencies(
        value_frequencies(rows, group_by, value), group_by, **probabilities
    )


def collect_quantiles(
    rows: DataFrame, value: ColumnOrName, **probabilities: float
) -> dict[str, float | None]:
    """Collect quantiles of the entire column to the driver for use as constants."""
    return quantiles(rows, [], value, **probabilities).collect()[0].asDict()


def outlier_fences(
    rows: DataFrame, value: ColumnOrName
) -> tuple[float | None, float | None]:
    """Return the lower and upper Tukey fences for outliers, or (None, None) if there are no non-null values."""
    q1, q3 = collect_quantiles(rows, value, q1=0.25, q3=0.75).values()
    return (
        (None, None)
        if q1 is None
        else (q1 - IQR_MULTIPLIER * (q3 - q1), q3 + IQR_MULTIPLIER * (q3 - q1))
    )


def describe(
    rows: DataFrame, group_by: Sequence[str], value: ColumnOrName
) -> DataFrame:
    """Compute count, mean, standard deviation, range, quartiles, box-plot whiskers and the mean's 95% CI per group.

    The input is scanned once; all statistics are derived from the value counts.
    """
    frequencies = materialize(value_frequencies(rows, group_by, value))
    x, weight = F.col("value"), F.col("frequency")
    means = summarise(
        frequencies, *group_by, mean=F.sum(x.cast("double") * weight) / F.sum(weight)
    )
    quartiles = quantiles_from_frequencies(
        frequencies, group_by, q1=0.25, median=0.5, q3=0.75
    )
    group_stats = lookup_join(quartiles, means, group_by, match_nulls=True)
    fence_offset = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    is_inlier = x.between(F.col("q1") - fence_offset, F.col("q3") + fence_offset)
    summary = summarise(
        lookup_join(frequencies, group_stats, group_by, match_nulls=True),
        *group_stats.columns,
        count=F.sum(weight),
        stddev=F.sqrt(
            safe_divide(F.sum(weight * (x - F.col("mean")) ** 2), F.sum(weight) - 1)
        ),
        min=F.min(x),
        max=F.max(x),
        whisker_low=F.min(F.when(is_inlier, x)),
        whisker_high=F.max(F.when(is_inlier, x)),
        outliers=F.sum(F.when(is_inlier, 0).otherwise(weight)),
    )
    margin = Z_95 * F.col("stddev") / F.sqrt("count")
    return project(
        summary, "*", ci_low=F.col("mean") - margin, ci_high=F.col("mean") + margin
    )
