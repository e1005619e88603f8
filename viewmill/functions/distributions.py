"""P-values for test statistics, and standard normal distribution functions.

Spark lacks the required special functions, so t and chi-square p-values use Python UDFs. They are intended for
aggregated data with one row per test. The normal distribution functions use native column expressions and scale to
full tables.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewmill.functions.columns import ColumnOrName, as_column

# Smaller p-values are rounding noise and are reported as 0.
MIN_P_VALUE = 1e-12

# Constants from Abramowitz and Stegun, formulas 26.2.17 (error below 1e-7) and 26.2.23 (error below 5e-4).
_NORMAL_TAIL_SCALE = 0.2316419
_NORMAL_TAIL_COEFFICIENTS = (
    0.0,
    0.319381530,
    -0.356563782,
    1.781477937,
    -1.821255978,
    1.330274429,
)
_QUANTILE_NUMERATOR = (2.515517, 0.802853, 0.010328)
_QUANTILE_DENOMINATOR = (1.0, 1.432788, 0.189269, 0.001308)

_TOLERANCE = 1e-15


def _evaluate_continued_fraction(
    get_term: Callable[[int], tuple[float, float]],
) -> float:
    """Evaluate a1/(b1 + a2/(b2 + ...)) by backward recurrence, doubling the depth until it converges."""
    previous = math.inf
    for depth in (2**power for power in range(4, 24)):
        value = 0.0
        for index in range(depth, 0, -1):
            numerator, denominator = get_term(index)
            value = numerator / (denominator + value)
        if math.isclose(value, previous, rel_tol=10 * _TOLERANCE):
            break
        previous = value
    return value


def _regularised_beta(x: float, one_minus_x: float, a: float, b: float) -> float:
    """Compute I_x(a, b) using DLMF 8.17.22. `one_minus_x` is passed separately to preserve precision."""
    if x <= 0:
        return 0.0
    if x * (b + 1) > one_minus_x * (a + 1):
        return 1 - _regularised_beta(one_minus_x, x, b, a)

    def get_term(index: int) -> tuple[float, float]:
        if index == 1:
            return 1.0, 1.0
        m, is_odd = divmod(index - 1, 2)
        numerator = -(a + m) * (a + b + m) if is_odd else m * (b - m)
        return numerator * x / ((a + index - 2) * (a + index - 1)), 1.0

    log_prefactor = (
        a * math.log(x)
        + b * math.log(one_minus_x)
        + math.lgamma(a + b)
        - math.lgamma(a)
        - math.lgamma(b)
    )
    return math.exp(log_prefactor) / a * _evaluate_continued_fraction(get_term)


def _student_t_two_sided_p_value(t: float, dof: float) -> float:
    return _regularised_beta(dof / (dof + t * t), t * t / (dof + t * t), dof / 2, 0.5)


def _chi_square_upper_tail(statistic: float, dof: float) -> float:
    shape, x = dof / 2, statistic / 2
    if x <= 0:
        return 1.0
    prefactor = math.exp(shape * math.log(x) - x - math.lgamma(shape))
    if x > shape + 1:
        return prefactor * _evaluate_continued_fraction(
            lambda i: (
                1.0 if i == 1 else (i - 1) * (shape - i + 1),
                x - shape + 2 * i - 1,
            )
        )
    total = term = 1 / shape
    for step in itertools.count(1):
        term *= x / (shape + step)
        total += term
        if term < total * _TOLERANCE:
            return 1 - prefactor * total


def _compute_p_value(
    tail_fn: Callable[[float, float], float], statistic: ColumnOrName, dof: ColumnOrName
) -> Column:
    @F.udf("double", useArrow=True)
    def tail_probability(value: float | None, dof_value: float | None) -> float | None:
        is_valid = (
            value is not None
            and dof_value is not None
            and dof_value > 0
            and math.isfinite(value)
        )
        return tail_fn(value, dof_value) if is_valid else None

    return _zero_tiny_p_value(
        tail_probability(
            as_column(statistic).cast("double"), as_column(dof).cast("double")
        )
    )


def _zero_tiny_p_value(p_value: Column) -> Column:
    return F.when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)


def student_p_value(t: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the two-sided p-value under Student's t distribution."""
    return _compute_p_value(_student_t_two_sided_p_value, t, dof)


def chi_square_p_value(statistic: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the upper-tail p-value under the chi-square distribution."""
    return _compute_p_value(_chi_square_upper_tail, statistic, dof)


def kolmogorov_p_value(scaled_statistic: ColumnOrName) -> Column:
    """Return the upper-tail p-value under the asymptotic Kolmogorov distribution.

    Below 0.1 the p-value is 1 in double precision; otherwise 60 terms of the alternating series are sufficient.
    """
    x = as_column(scaled_statistic)
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(60)),
        F.lit(0.0),
        lambda acc, k: acc + 2 * F.pow(F.lit(-1.0), k - 1) * F.exp(-2 * k * k * x * x),
    )
    return _zero_tiny_p_value(
        F.when(x < 0.1, 1.0).when(x.isNotNull(), F.least(series, F.lit(1.0)))
    )


def normal_cdf(z: ColumnOrName) -> Column:
    """Evaluate the standard normal cumulative distribution function at `z`."""
    z = as_column(z)
    tail = _normal_pdf(z) * _evaluate_polynomial(
        _NORMAL_TAIL_COEFFICIENTS, 1 / (1 + _NORMAL_TAIL_SCALE * F.abs(z))
    )
    return F.when(z < 0, tail).otherwise(1 - tail)


def normal_pdf_at_quantile(probability: ColumnOrName) -> Column:
    """Evaluate the standard normal density at the quantile for the given cumulative probability."""
    tail = F.least(as_column(probability), 1 - as_column(probability))
    root = F.sqrt(-2 * F.log(tail))
    z = root - _evaluate_polynomial(_QUANTILE_NUMERATOR, root) / _evaluate_polynomial(
        _QUANTILE_DENOMINATOR, root
    )
    return F.when(tail > 0, _normal_pdf(z)).otherwise(0.0)


def _normal_pdf(z: Column) -> Column:
    return F.exp(-(z**2) / 2) / math.sqrt(2 * math.pi)


def _evaluate_polynomial(coefficients: Sequence[float], x: Column) -> Column:
    constant, *higher_order = coefficients
    return (
        constant + x * _evaluate_polynomial(higher_order, x)
        if higher_order
        else F.lit(constant)
    )
