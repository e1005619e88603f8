"""Window calculations over series that are already aggregated to a time grain.

Each series has one row per period regardless of traffic volume, so it fits in a single task. For scans over
raw rows see `operators.ordering`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from viewmill.functions.columns import fill_null, percent, all_not_null, safe_divide
from viewmill.operators.ordering import with_linear_recurrence


def rolling_mean(
    value_col: str,
    window: WindowSpec,
    size: int,
    *,
    min_rows: int | None = None,
    centred: bool = False,
) -> Column:
    """Return the trailing or centred mean over `size` rows, or null if there are fewer than `min_rows` values."""
    end_offset = (size - 1) // 2 if centred else 0
    frame = window.rowsBetween(end_offset - size + 1, end_offset)
    return F.when(
        F.count(value_col).over(frame) >= (min_rows or size),
        F.avg(value_col).over(frame),
    )


def with_ewma(
    df: DataFrame,
    series_keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    span: float,
    output_col: str,
) -> DataFrame:
    """Add an exponentially weighted moving average with decay factor 1 - 2 / (span + 1).

    Nulls are skipped. The computation takes linear time and is distributed, so it handles series of any length.
    """
    if span <= 1:
        raise ValueError("span must exceed 1")
    decay = F.when(all_not_null(value_col), 1 - 2 / (span + 1)).otherwise(1.0)
    sums = with_linear_recurrence(
        df,
        series_keys,
        order_by,
        decay,
        _total=fill_null(value_col, 0),
        _weight=all_not_null(value_col),
    )
    return sums.select(*df.columns, safe_divide("_total", "_weight").alias(output_col))


def detrend(value_col: str, window: WindowSpec, size: int) -> Column:
    """Subtract the centred moving average, falling back to the series mean where the window is incomplete."""
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.col(value_col) - F.coalesce(
        rolling_mean(value_col, window, size, centred=True),
        F.avg(value_col).over(full_frame),
    )


def yearly_change_pct(
    value_col: str, series_keys: Sequence[str], date_col: str
) -> Column:
    """Return the year-over-year percent change, or null if the same date is missing from the prior year."""
    same_day_window = Window.partitionBy(
        *series_keys, F.month(date_col), F.dayofmonth(date_col)
    ).orderBy(date_col)
    prior_year_value = F.when(
        F.year(F.lag(date_col).over(same_day_window)) == F.year(date_col) - 1,
        F.lag(value_col).over(same_day_window),
    )
    return percent(F.col(value_col) - prior_year_value, prior_year_value)
