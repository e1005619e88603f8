"""Check statistics and regressions against textbook values and NumPy reference implementations."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support.tables import read_dataset_rows
from viewmill.functions.distributions import (
    chi_square_p_value,
    kolmogorov_p_value,
    student_p_value,
)
from viewmill.operators.evaluation import (
    adjusted_rand_index,
    confusion_metrics,
    log_loss,
    regression_metrics,
)
from viewmill.operators.frames import collect_aggregates
from viewmill.operators.regression import fit_lines
from viewmill.plans.features.ranking import BEHAVIOUR_COLUMNS
from viewmill.session import create_small_df


@pytest.fixture(scope="module")
def samples(data_dir):
    return pd.DataFrame(read_dataset_rows(data_dir, "churn_samples"))


def standardise(pdf: pd.DataFrame) -> np.ndarray:
    values = pdf.to_numpy(float)
    return (values - values.mean(axis=0)) / values.std(axis=0)


def add_intercept(values: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(values)), values])


def random_search_minimum(objective, initial_guess: np.ndarray) -> float:
    """Return the lowest value found by random search, which approximates the minimum of a convex objective."""
    rng = np.random.default_rng(0)
    best = initial_guess
    for scale in np.repeat(np.logspace(0.5, -4, 10), 300):
        best = min(best, best + rng.normal(scale=scale, size=len(best)), key=objective)
    return objective(best)


@pytest.mark.parametrize(
    ("tail", "cases"),
    [
        (
            student_p_value,
            [
                (0, 5, 1),
                (1, 1, 0.5),
                (-2, 2, 1 - 2 / math.sqrt(6)),
                (2.228138852, 10, 0.05),
                (1.959964, 1e8, 0.05),
                (50, 99, 0),
            ],
        ),
        (
            chi_square_p_value,
            [
                (0, 3, 1),
                (3.841458821, 1, 0.05),
                (1, 2, math.exp(-0.5)),
                (40, 2, math.exp(-20)),
                (124.3421134, 100, 0.05),
            ],
        ),
        (
            lambda x, _: kolmogorov_p_value(x),
            [(0, 0, 1), (0.5, 0, 0.9639452437), (1.3580986393, 0, 0.05), (9, 0, 0)],
        ),
    ],
)
def test_tail_probabilities(spark, tail, cases):
    rows = (
        create_small_df(spark, cases, "x double, dof double, expected double")
        .withColumn("found", tail("x", "dof"))
        .collect()
    )
    assert [row.found for row in rows] == pytest.approx(
        [row.expected for row in rows], rel=1e-6, abs=0
    )


def test_evaluation_metrics(spark):
    outcomes = (
        [(False, False)] * 85
        + [(False, True)] * 5
        + [(True, False)] * 2
        + [(True, True)] * 8
    )
    metrics = collect_aggregates(
        create_small_df(spark, outcomes, "actual boolean, guess boolean"),
        **confusion_metrics("actual", "guess")
    )
    assert [
        round(metrics[name], 3) for name in ("accuracy", "precision", "recall", "f1")
    ] == [0.93, 0.615, 0.8, 0.696]
    scores_df = create_small_df(spark, zip([0.2, 0.3, 0.1, 0.7, 0.8, 0.6]), "p double")
    assert collect_aggregates(
        scores_df, loss=F.round(log_loss(F.col("p") > 0.5, "p"), 3)
    ) == {"loss": 0.296}
    predictions_df = create_small_df(
        spark, zip([10, 20, 30, 40, 50], [10, 20, 30, 40, 80]), "actual int, guess int"
    )
    errors = collect_aggregates(predictions_df, **regression_metrics("actual", "guess"))
    assert errors == pytest.approx(
        {"mae": 6, "mse": 180, "rmse": math.sqrt(180), "r2": 0.1, "mean_residual": -6}
    )
    assert adjusted_rand_index(
        create_small_df(
            spark, [(0, 0, 2), (1, 1, 1), (1, 2, 1)], "a int, b int, n int"
        ),
        "a",
        "b",
        "n",
    ) == pytest.approx(4 / 7)


def test_deming_regression_is_stable_across_extreme_scales(spark):
    points = [("flat", step * 10**9, step) for step in range(3)] + [
        ("steep", step, -step * 10**9) for step in range(3)
    ]
    fits = fit_lines(
        create_small_df(spark, points, "name string, x int, y int"), ["name"], "x", "y"
    ).collect()
    assert {fit.name: fit.deming_slope for fit in fits} == pytest.approx(
        {"flat": 1e-9, "steep": -1e9}, rel=1e-9, abs=0
    )


@pytest.mark.job("robust_penalized_fits")
def test_each_model_reaches_minimum_loss(run, samples):
    x = add_intercept(
        standardise(
            samples[["tenure_months", "days_since_last_watch", "support_tickets_count"]]
        )
    )
    y = samples.watch_minutes_avg.to_numpy()
    inactive_days = samples.days_since_last_watch.to_numpy().clip(1)
    delta = 1.35 * math.sqrt(np.linalg.lstsq(x, y)[1][0] / len(y))
    losses = {
        "ols": lambda r, b: r @ r,
        "weighted": lambda r, b: np.sum((r / inactive_days) ** 2),
        "ridge": lambda r, b: r @ r + 100 * b @ b,
        "lasso": lambda r, b: r @ r / (2 * len(r)) + 0.2 * abs(b).sum(),
        "median": lambda r, b: abs(r).sum(),
        "huber": lambda r, b: np.where(
            abs(r) <= delta, r**2 / 2, delta * (abs(r) - delta / 2)
        ).sum(),
    }
    assert {row.model for row in run.rows} == set(losses)
    for model, *coefficients, reported_loss in run.rows:

        def objective(candidate, loss=losses[model]):
            return loss(y - x @ candidate, candidate[1:])

        assert reported_loss == pytest.approx(
            objective(np.array(coefficients)), rel=1e-9
        )
        assert reported_loss == pytest.approx(
            random_search_minimum(objective, np.array(coefficients)), rel=1e-4
        )


@pytest.mark.job("tenure_curve_fits")
def test_curve_fits_reach_minimum_rmse_per_model_family(run, samples):
    assert len(run.rows) == 9
    for row in run.rows:
        users = samples[(samples.plan == row.plan) & (samples.tenure_months >= 0)]
        x = users.tenure_months.to_numpy(float)
        y = users.watch_minutes_avg.to_numpy()
        x_scaled = (x - x.min()) / np.ptp(x)
        cubic = np.vander(x_scaled, 4)
        designs = {
            "cubic": [cubic],
            "spline": [
                np.column_stack(
                    [
                        cubic,
                        *[(x_scaled - knot / 7).clip(0) ** 3 for knot in range(1, 7)],
                    ]
                )
            ],
            "saturation": [(x / (km + x))[:, None] for km in np.logspace(-3, 3, 3000)],
        }
        min_rmse = min(
            np.sqrt(np.mean((y - design @ np.linalg.lstsq(design, y)[0]) ** 2))
            for design in designs[row.model]
        )
        assert (row.fitted_rows, row.rmse) == pytest.approx(
            (len(users), min_rmse), rel=1e-6
        )
        if row.model == "saturation":
            assert row.rmse == pytest.approx(
                np.sqrt(np.mean((y - row.vmax * x / (row.km + x)) ** 2))
            )


@pytest.mark.job("churn_principal_components")
def test_principal_components(run, samples):
    scaled = standardise(samples[list(BEHAVIOUR_COLUMNS)])
    _, singular_values, components = np.linalg.svd(scaled, full_matrices=False)
    loadings = run.table.pivot(index="component", columns="feature", values="loading")[
        list(BEHAVIOUR_COLUMNS)
    ].to_numpy()
    np.testing.assert_allclose(abs(loadings @ components.T), np.eye(4), atol=1e-7)
    assert all(vector[abs(vector).argmax()] > 0 for vector in loadings)
    np.testing.assert_allclose(
        run.table.groupby("component").cumulative_ratio.max(),
        np.cumsum(singular_values**2) / np.sum(singular_values**2),
        atol=1e-8,
    )
    projections = (
        run.store.read("user_components")
        .toPandas()
        .set_index("user_id")
        .loc[samples.user_id]
    )
    np.testing.assert_allclose(projections, scaled @ loadings.T, atol=1e-6)


@pytest.mark.job("churn_logistic_baseline")
def test_logistic_baseline_matches_newtons_method(run, samples):
    design = pd.get_dummies(
        samples[[*BEHAVIOUR_COLUMNS, "country", "plan"]], drop_first=True
    )
    x = add_intercept(standardise(design))
    y = samples.churned.to_numpy()
    penalty = np.diag([0.0] + [1.0] * design.shape[1])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x + penalty, x.T @ (p - y) + penalty @ weights
        )
    assert {row.term: row.coefficient for row in run.rows} == pytest.approx(
        dict(zip(["intercept", *design], weights)), abs=1e-3
    )
    assert run.rows[0].objective == pytest.approx(
        np.logaddexp(0, (1 - 2 * y) * (x @ weights)).sum()
        + weights @ penalty @ weights / 2
    )
    report = run.store.latest_report("churn_logistic_baseline")
    assert report["accuracy"] > report["majority_accuracy"]
