"""Regression models of watch time."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.domain import has_valid_minutes
from viewmill.functions.columns import explode_records, fill_null, all_not_null, record
from viewmill.operators.encoding import standardise
from viewmill.operators.frames import project, summarise, collect_aggregates
from viewmill.operators.joins import lookup_join
from viewmill.operators.regression import (
    LinearProblem,
    absolute_loss,
    huber_loss,
    fit_least_squares,
    fit_lines,
    polynomial_basis,
    fit_michaelis_menten,
    solve_lasso,
    solve_ridge,
    spline_basis,
)
from viewmill.session import create_small_df
from viewmill.sources.raw import load, load_many
from viewmill.sources.storage import materialize

# Huber loss threshold, as a multiple of the OLS RMSE.
HUBER_EPSILON = 1.35
MIN_DISTINCT_TENURES = 12


def runtime_line_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit watched minutes against runtime per genre, using ordinary and orthogonal regression.

    Sessions are pre-aggregated by title and duration to avoid join skew, leaving at most a few hundred rows per title.
    """
    events, movies = load_many(spark, data_dir, "watch_events", "movies")
    session_counts = summarise(
        events.filter(has_valid_minutes()),
        "movie_id",
        "watch_minutes",
        sessions=F.count("*"),
    )
    views = session_counts.join(movies.filter(all_not_null("genre")), "movie_id")
    stat_cols = (
        "slope",
        "intercept",
        "mae",
        "rmse",
        "r2",
        "deming_slope",
        "deming_intercept",
    )
    fits = fit_lines(
        views, ["genre"], "runtime_min", "watch_minutes", copies="sessions"
    )
    return project(
        fits, "genre", sessions="rows", **{name: F.round(name, 9) for name in stat_cols}
    )


def robust_penalized_fits(
    spark: SparkSession, data_dir: str, *, ridge: float = 100.0, lasso: float = 0.2
) -> DataFrame:
    """Regress average watch time on tenure, idle days and tickets under six losses to check coefficient stability."""
    samples = load(spark, data_dir, "churn_samples")
    features = {
        name: F.col(name)
        for name in ("tenure_months", "days_since_last_watch", "support_tickets_count")
    }
    problem = LinearProblem(
        samples, list(standardise(samples, features).values()), "watch_minutes_avg"
    )
    recency_weight = 1 / F.greatest("days_since_last_watch", F.lit(1)) ** 2

    unweighted_equations = problem.normal_equations()
    fits = {
        "ols": solve_ridge(unweighted_equations),
        "weighted": solve_ridge(problem.normal_equations(recency_weight)),
        "ridge": solve_ridge(unweighted_equations, ridge),
        "lasso": solve_lasso(unweighted_equations, lasso),
    }
    ols_rmse = math.sqrt(
        collect_aggregates(
            problem.rows, mse=fill_null(F.avg(problem.residual(fits["ols"]) ** 2), 0.0)
        )["mse"]
    )
    robust_losses = {
        "median": absolute_loss(ols_rmse),
        "huber": huber_loss(HUBER_EPSILON * ols_rmse),
    }
    fits |= problem.minimise(robust_losses, fits["ols"])

    residuals = {
        name: problem.residual(coefficients) for name, coefficients in fits.items()
    }
    objectives = collect_aggregates(
        problem.rows,
        ols=F.sum(residuals["ols"] ** 2),
        weighted=F.sum(residuals["weighted"] ** 2 * recency_weight),
        ridge=F.sum(residuals["ridge"] ** 2)
        + ridge * float((fits["ridge"][1:] ** 2).sum()),
        lasso=F.avg(residuals["lasso"] ** 2) / 2
        + lasso * float(abs(fits["lasso"][1:]).sum()),
        **{
            name: F.sum(criterion.loss(residuals[name]))
            for name, criterion in robust_losses.items()
        },
    )
    return create_small_df(
        spark,
        [
            (name, *coefficients.tolist(), objectives[name])
            for name, coefficients in fits.items()
        ],
        "model string, intercept double, tenure_coef double, idle_coef double, tickets_coef double, objective double",
    )


def tenure_curve_fits(
    spark: SparkSession, data_dir: str, *, knots: int = 8
) -> DataFrame:
    """Fit cubic, spline and Michaelis-Menten saturation curves of watch time against tenure for each plan.

    Users with equal tenure are aggregated into one weighted point; the within-group sum of squares is added to every
    model's squared error.
    """
    samples = load(spark, data_dir, "churn_samples").filter(F.col("tenure_months") >= 0)
    x = F.col("tenure_months").cast("double").alias("x")
    y = "watch_minutes_avg"
    tenure_stats = materialize(
        summarise(
            samples,
            "plan",
            x,
            users=F.count("*"),
            y=F.avg(y),
            scatter=F.var_pop(y) * F.count("*"),
        )
    )
    plan_stats = summarise(
        tenure_stats,
        "plan",
        tenures=F.count("*"),
        low=F.min("x"),
        high=F.max("x"),
        fitted_rows=F.sum("users"),
        floor=F.sum("scatter"),
    ).filter(F.col("tenures") >= MIN_DISTINCT_TENURES)
    points = materialize(lookup_join(tenure_stats, plan_stats, "plan", "inner"))

    scaled_x = (F.col("x") - F.col("low")) / (F.col("high") - F.col("low"))
    bases = explode_records(
        [
            record(model="cubic", basis=polynomial_basis(scaled_x, 3)),
            record(model="spline", basis=spline_basis(scaled_x, knots)),
        ]
    )
    linear_fits = fit_least_squares(
        points.select("*", bases), ["plan", "model"], "basis", "y", "users"
    )
    saturation_fits = fit_michaelis_menten(
        points, ["plan"], "x", "y", "users"
    ).withColumn("model", F.lit("saturation"))
    return project(
        linear_fits.unionByName(saturation_fits, allowMissingColumns=True).join(
            plan_stats, "plan"
        ),
        "plan",
        "model",
        "fitted_rows",
        rmse=F.sqrt((F.col("squared_error") + F.col("floor")) / F.col("fitted_rows")),
        vmax="vmax",
        km="km",
    )
