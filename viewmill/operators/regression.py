"""Regressions that MLlib lacks or cannot fit per group. Models are solved from aggregates of the input rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from viewmill.errors import ConvergenceError
from viewmill.functions.columns import (
    ColumnOrName,
    as_column,
    all_not_null,
    safe_divide,
    record,
)
from viewmill.functions.vectors import weighted_sum
from viewmill.operators.frames import project, summarise, collect_aggregates
from viewmill.operators.joins import lookup_join
from viewmill.session import get_task_slots
from viewmill.sources.storage import materialize

# Iterations to run before checking convergence, so that the smoothing of the absolute loss is negligible.
_MIN_STEPS = 7

# Each IRLS step minimises a quadratic upper bound on the loss, so any factor below 2 still reduces the loss.
_OVER_RELAXATION_FACTOR = 1.6


def fit_lines(
    rows: DataFrame,
    group_by: Sequence[str],
    x: str,
    y: str,
    variance_ratio: float = 1.0,
    *,
    copies: str | None = None,
) -> DataFrame:
    """Fit least-squares and Deming regressions of `y` on `x` per group, with error metrics for the least-squares fit.

    `variance_ratio` is the error variance of y divided by that of x; 1 gives orthogonal regression.
    Integer inputs are summed exactly, so rounding cannot affect the detection of zero variance.
    `copies` optionally names a column of frequency weights.
    """
    count = F.sum(copies) if copies else F.count("*")
    points = materialize(
        summarise(rows.where(all_not_null(x, y)), *group_by, x, y, weight=count)
    )
    is_integral = {
        data_type for name, data_type in points.dtypes if name in (x, y)
    } <= {"tinyint", "smallint", "int"}
    weight = F.col("weight").cast("decimal(38,0)" if is_integral else "double")

    def scaled_covariance(a: str, b: str) -> Column:
        sum_ab = F.sum(weight * F.col(a) * F.col(b))
        sum_a = F.sum(weight * F.col(a))
        sum_b = F.sum(weight * F.col(b))
        return (F.sum(weight) * sum_ab - sum_a * sum_b).cast("double")

    xx = scaled_covariance(x, x)
    xy = scaled_covariance(x, y)
    yy = scaled_covariance(y, y)
    mean_x, mean_y = (
        safe_divide(F.sum(weight * F.col(name)), F.sum(weight)) for name in (x, y)
    )
    slope = safe_divide(xy, xx)
    deming_slope = _deming_slope(xx, xy, yy, variance_ratio)
    fits = summarise(
        points,
        *group_by,
        rows=F.sum("weight"),
        slope=slope,
        intercept=mean_y - slope * mean_x,
        r2=safe_divide(xy**2, xx * yy),
        deming_slope=deming_slope,
        deming_intercept=mean_y - deming_slope * mean_x,
    )
    residual = F.col(y) - F.col("intercept") - F.col("slope") * F.col(x)
    return summarise(
        lookup_join(points, fits, group_by, match_nulls=True),
        *fits.columns,
        mae=safe_divide(F.sum(F.abs(residual) * F.col("weight")), "rows"),
        rmse=F.sqrt(safe_divide(F.sum(residual**2 * F.col("weight")), "rows")),
    )


def _deming_slope(xx: Column, xy: Column, yy: Column, variance_ratio: float) -> Column:
    """Compute the Deming slope, using the form of the quadratic root that avoids catastrophic cancellation."""
    diff = yy - variance_ratio * xx
    root = F.sqrt(diff**2 + 4 * variance_ratio * xy**2)
    slope = F.when(diff >= 0, safe_divide(diff + root, 2 * xy)).otherwise(
        safe_divide(2 * variance_ratio * xy, root - diff)
    )
    return F.when(xy != 0, slope)


def polynomial_basis(position: Column, degree: int) -> Column:
    """Build a polynomial basis for a position in [0, 1], centred for a better-conditioned fit."""
    return F.array(*[(2 * position - 1) ** power for power in range(degree + 1)])


def spline_basis(position: Column, num_knots: int) -> Column:
    """Build a cubic B-spline basis on `num_knots` evenly spaced knots from 0 to 1."""

    def cubic_bspline(centre: Column) -> Column:
        distance = F.abs(position * (num_knots - 1) - centre)
        return (
            F.greatest(2 - distance, F.lit(0.0)) ** 3
            - 4 * F.greatest(1 - distance, F.lit(0.0)) ** 3
        ) / 6

    return F.transform(F.sequence(F.lit(-1), F.lit(num_knots)), cubic_bspline)


def fit_least_squares(
    rows: DataFrame,
    group_by: Sequence[str],
    basis: ColumnOrName,
    target: str,
    weight: ColumnOrName,
) -> DataFrame:
    """Fit `target` on a `basis` array by weighted least squares; return `coefficients` and `squared_error` per group.

    Each group is hashed into buckets, each bucket is reduced to its triangular QR factor, and the factors are stacked
    and solved (TSQR). Normal equations would square the condition number, losing precision on a nearly collinear basis.
    """
    weighted_equation = F.transform(
        F.array_append(basis, F.col(target)),
        lambda value: value * F.sqrt(as_column(weight)),
    )
    bucket = F.pmod(F.xxhash64(basis, target), F.lit(get_task_slots(rows.sparkSession)))
    equations = project(rows, *group_by, equation=weighted_equation, share=bucket)

    def compute_r_factor(pdf: pd.DataFrame) -> pd.DataFrame:
        factor = np.linalg.qr(np.stack(pdf["equation"]), mode="r")
        return pdf.head(len(factor)).assign(equation=list(factor))

    def solve(factors: pd.DataFrame) -> pd.DataFrame:
        system = np.stack(factors["equation"])
        coefficients = np.linalg.lstsq(system[:, :-1], system[:, -1], rcond=1e-12)[0]
        error = np.square(system[:, :-1] @ coefficients - system[:, -1]).sum()
        return (
            factors[list(group_by)]
            .head(1)
            .assign(coefficients=[coefficients], squared_error=error)
        )

    output_schema = (
        rows.select(*group_by)
        .schema.add("coefficients", ArrayType(DoubleType()))
        .add("squared_error", DoubleType())
    )
    factors = equations.groupBy(*group_by, "share").applyInPandas(
        compute_r_factor, equations.schema
    )
    return factors.groupBy(*group_by).applyInPandas(solve, output_schema)


def fit_michaelis_menten(
    points: DataFrame,
    group_by: Sequence[str],
    x: str,
    y: str,
    weight: str,
    km_range: tuple[float, float] = (0.001, 1000.0),
) -> DataFrame:
    """Fit y = vmax * x / (km + x) by weighted least squares; return `vmax`, `km` and `squared_error` per group.

    For a given km the optimal vmax has a closed form, so only km is searched, on a logarithmic grid that is refined
    twice around the best point. Unlike Gauss-Newton, grid search cannot diverge or leave the allowed range.
    """
    low, high = map(math.log, km_range)
    half_points, half_width = 128, (high - low) / 2
    saturation = F.col(x) / (F.col("km") + F.col(x))
    w = F.col(weight)
    fitted = points.withColumn("km", F.lit(math.exp(low + half_width)))
    for _ in range(3):
        half_width /= half_points
        grid = fitted.withColumn(
            "step", F.explode(F.sequence(F.lit(-half_points), F.lit(half_points)))
        ).withColumn(
            "km",
            F.least(
                F.greatest(
                    F.col("km") * F.exp(F.col("step") * half_width), F.lit(km_range[0])
                ),
                F.lit(km_range[1]),
            ),
        )
        sums = summarise(
            grid,
            *group_by,
            "step",
            "km",
            along=F.sum(w * saturation * F.col(y)),
            length=F.sum(w * saturation**2),
        )
        vmax = safe_divide("along", "length", 0)
        best = summarise(
            sums,
            *group_by,
            best=F.max(
                record(explained=vmax * F.col("along"), km=F.col("km"), vmax=vmax)
            ),
        )
        fitted = lookup_join(
            points,
            best.select(*group_by, "best.km", "best.vmax"),
            group_by,
            match_nulls=True,
        )
    return summarise(
        fitted,
        *group_by,
        "vmax",
        "km",
        squared_error=F.sum(w * (F.col(y) - F.col("vmax") * saturation) ** 2),
    )


@dataclass(frozen=True)
class RobustLoss:
    """A residual loss function and its weight function for iteratively reweighted least squares (IRLS)."""

    loss: Callable[[Column], Column]
    weight: Callable[[Column, int], Column]


def huber_loss(threshold: float) -> RobustLoss:
    """Return the Huber loss, which is quadratic up to `threshold` and linear beyond it."""
    return RobustLoss(
        lambda r: F.when(F.abs(r) <= threshold, r**2 / 2).otherwise(
            threshold * (F.abs(r) - threshold / 2)
        ),
        lambda r, _: F.when(F.abs(r) <= threshold, 1.0).otherwise(threshold / F.abs(r)),
    )


def absolute_loss(scale: float) -> RobustLoss:
    """Return the L1 loss for median regression. Smoothing at zero decays from `scale`, so early steps cannot stall."""
    return RobustLoss(
        F.abs,
        lambda r, step: 1
        / F.hypot(r, F.lit(max(scale * 0.25**step, scale * 1e-6, 1e-100))),
    )


class LinearProblem:
    """A linear model of `target` with an intercept. Coefficient vectors hold the intercept first."""

    def __init__(
        self, rows: DataFrame, features: Sequence[Column], target: ColumnOrName
    ):
        terms = {
            f"_x{index}": value for index, value in enumerate([F.lit(1.0), *features])
        }
        self.rows = project(rows, "*", **terms, _y=target)
        self.terms = list(terms)

    def residual(self, coefficients: np.ndarray) -> Column:
        """Return the observed value minus the fitted value."""
        return F.col("_y") - weighted_sum(self.terms, coefficients)

    def _moments(self, weight_col: str) -> Column:
        sums = ", ".join(
            f"sum({weight_col} * {' * '.join(sorted((a, b)))})"
            for a in self.terms
            for b in [*self.terms, "_y"]
        )
        return F.expr(f"array({sums})")

    def _as_matrix(self, sums: Sequence[float | None]) -> np.ndarray:
        return np.array([value or 0.0 for value in sums]).reshape(len(self.terms), -1)

    def normal_equations(self, weight: Column | float = 1.0) -> np.ndarray:
        """Compute the augmented matrix [X'WX | X'Wy] in a single pass."""
        return self._as_matrix(
            collect_aggregates(
                self.rows.withColumn("_w", F.lit(weight)), sums=self._moments("_w")
            )["sums"]
        )

    def minimise(
        self,
        losses: Mapping[str, RobustLoss],
        initial_coefficients: np.ndarray,
        tolerance: float = 5e-6,
        max_steps: int = 200,
    ) -> dict[str, np.ndarray]:
        """Run iteratively reweighted least squares, sharing one pass per iteration across all unconverged losses.

        Raises `ConvergenceError` if any fit has not converged after `max_steps`.
        """
        fits = dict.fromkeys(losses, initial_coefficients)
        unconverged = dict.fromkeys(losses, math.inf)
        for step in range(max_steps):
            results = self._reweighted(
                {name: losses[name] for name in unconverged}, fits, step
            )
            for name, (equations, loss) in results.items():
                if (
                    step >= _MIN_STEPS
                    and abs(unconverged[name] - loss) <= tolerance * loss + 1e-9
                ):
                    del unconverged[name]
                else:
                    fits[name] = fits[name] + _OVER_RELAXATION_FACTOR * (
                        solve_ridge(equations) - fits[name]
                    )
                    unconverged[name] = loss
            if not unconverged:
                return fits
        raise ConvergenceError(
            f"After {max_steps} steps these fits are still improving: {', '.join(unconverged)}"
        )

    def _reweighted(
        self,
        losses: Mapping[str, RobustLoss],
        fits: Mapping[str, np.ndarray],
        step: int,
    ) -> dict[str, tuple[np.ndarray, float]]:
        """Compute the weighted normal equations and the value of each loss at its current fit."""
        df, aggregates = self.rows, {}
        for name, robust_loss in losses.items():
            residual = F.col(f"_r_{name}")
            weight_col = f"_w_{name}"
            df = df.withColumn(f"_r_{name}", self.residual(fits[name])).withColumn(
                weight_col, robust_loss.weight(residual, step)
            )
            aggregates[name] = record(
                sums=self._moments(weight_col), loss=F.sum(robust_loss.loss(residual))
            )
        return {
            name: (self._as_matrix(result["sums"]), result["loss"] or 0.0)
            for name, result in collect_aggregates(df, **aggregates).items()
        }


def solve_ridge(equations: np.ndarray, penalty: float = 0.0) -> np.ndarray:
    """Minimise the squared error plus `penalty` times the squared slopes. Zero penalty gives ordinary least squares."""
    penalty_matrix = np.diag([0.0] + [penalty] * (len(equations) - 1))
    return np.linalg.lstsq(
        equations[:, :-1] + penalty_matrix, equations[:, -1], rcond=1e-13
    )[0]


def solve_lasso(equations: np.ndarray, penalty: float) -> np.ndarray:
    """Minimise half the mean squared error plus `penalty` times the L1 norm of the slopes, by coordinate descent."""
    means = equations / (equations[0, 0] or 1.0)
    gram, xty = means[:, :-1], means[:, -1]
    coefficients = np.zeros(len(gram))
    for _ in range(100_000):
        prev_coefficients = coefficients.copy()
        for index in np.flatnonzero(np.diag(gram)):
            rho = (
                xty[index]
                - gram[index] @ coefficients
                + gram[index, index] * coefficients[index]
            )
            coefficients[index] = (
                np.sign(rho)
                * max(abs(rho) - (penalty if index else 0.0), 0.0)
                / gram[index, index]
            )
        if np.allclose(prev_coefficients, coefficients, rtol=1e-11, atol=1e-13):
            return coefficients
    raise ConvergenceError(
        "The lasso's coefficients do not settle; its features may be nearly dependent"
    )
