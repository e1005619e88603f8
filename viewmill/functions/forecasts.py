"""Forecasting methods for time series stored in array columns, so millions of series can be processed in parallel."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewmill.functions.columns import ColumnOrName, as_column, record


def array_mean(values: Column) -> Column:
    """Return the mean of an array's elements."""
    return F.try_divide(
        F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value), F.size(values)
    )


def array_stddev_pop(values: Column) -> Column:
    """Return the population standard deviation of an array's elements."""
    return F.sqrt(
        array_mean(F.transform(values, lambda value: (value - array_mean(values)) ** 2))
    )


def mean_absolute_error(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return the mean absolute error between arrays of actual and predicted values."""
    return array_mean(
        F.zip_with(actual, predicted, lambda y_true, y_pred: F.abs(y_true - y_pred))
    )


def _extrapolate_linear(intercept: Column, slope: Column, horizon: int) -> Column:
    return F.array(*[intercept + slope * step for step in range(1, horizon + 1)])


def last_value_forecast(series: ColumnOrName, horizon: int) -> Column:
    """Return a naive forecast that repeats the last observed value."""
    return F.array_repeat(F.element_at(series, -1), horizon)


def rolling_mean_forecast(
    series: ColumnOrName, horizon: int, window: int = 3
) -> Column:
    """Forecast each step as the mean of the last `window` values, including earlier predictions."""
    extended = F.aggregate(
        F.sequence(F.lit(1), F.lit(horizon)),
        as_column(series),
        lambda acc, _: F.array_append(
            acc, array_mean(F.slice(acc, -F.least(F.size(acc), F.lit(window)), window))
        ),
    )
    return F.slice(extended, -horizon, horizon)


def trend_forecast(series: ColumnOrName, horizon: int) -> Column:
    """Forecast by extrapolating the least-squares linear trend of the series."""
    values = as_column(series)
    length = F.size(values).cast("double")
    mean_index = (length - 1) / 2
    slope = F.try_divide(
        array_mean(
            F.transform(values, lambda value, index: value * (index - mean_index))
        )
        * 12,
        length**2 - 1,
    )
    return _extrapolate_linear(array_mean(values) + slope * mean_index, slope, horizon)


def holt_state(series: ColumnOrName, alpha: float = 0.5, beta: float = 0.2) -> Column:
    """Apply Holt's linear exponential smoothing to a series of at least two values.

    Returns a struct of the final `level` and `trend`, and the one-step-ahead `errors` from the second value onwards.
    """
    values = as_column(series)

    def update_state(state: Column, value: Column) -> Column:
        forecast = state["level"] + state["trend"]
        level = alpha * value + (1 - alpha) * forecast
        trend = beta * (level - state["level"]) + (1 - beta) * state["trend"]
        return record(
            level=level,
            trend=trend,
            errors=F.array_append(state["errors"], value - forecast),
        )

    first, second = F.get(values, 0), F.get(values, 1)
    initial_state = record(
        level=first, trend=second - first, errors=F.array().cast("array<double>")
    )
    return F.aggregate(F.slice(values, 2, F.size(values)), initial_state, update_state)


def holt_forecast(state: ColumnOrName, horizon: int) -> Column:
    """Forecast by extrapolating the level and trend returned by `holt_state`."""
    return _extrapolate_linear(
        as_column(state)["level"], as_column(state)["trend"], horizon
    )
