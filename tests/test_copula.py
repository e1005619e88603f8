"""Tests that synthetic data preserves marginal distributions and pairwise correlations without copying real rows."""

from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from tests.support.tables import get_dataset_dir, read_dataset_rows, append_table_files
from viewmill.functions.distributions import normal_cdf, normal_pdf_at_quantile
from viewmill.operators.copula import GaussianCopula
from viewmill.plans.governance.synthetic_training import (
    OUTPUT_COLUMNS,
    NUMERIC_COLUMNS,
    generate_churn_samples,
    synthetic_churn_samples,
)
from viewmill.session import create_small_df


def to_pandas(df):
    return df.toArrow().to_pandas()


def ks_statistic(left, right):
    left = np.sort(left.dropna())
    right = np.sort(right.dropna())
    return max(
        abs(
            left.searchsorted(left, "right") / len(left)
            - right.searchsorted(left, "right") / len(right)
        )
    )


def test_synthetic_churn_samples_match_real_distributions(spark, store):
    real_pdf = pd.DataFrame(
        read_dataset_rows(get_dataset_dir("sf0.1"), "churn_samples")
    )
    synthetic_pdf = to_pandas(
        synthetic_churn_samples(spark, get_dataset_dir("sf0.1"), store.root)
    )
    assert sorted(synthetic_pdf.synthetic_id) == list(range(1, len(real_pdf) + 1))
    for column in ("country", "plan", "churned"):
        assert (
            real_pdf[column].value_counts(True)
            - synthetic_pdf[column].value_counts(True)
        ).abs().max() < 0.01
    for column in NUMERIC_COLUMNS:
        assert ks_statistic(real_pdf[column], synthetic_pdf[column]) < 0.02
        assert (
            real_pdf[column].min() <= synthetic_pdf[column].min()
            and synthetic_pdf[column].max() <= real_pdf[column].max()
        )
        assert synthetic_pdf[column].isna().mean() == pytest.approx(
            real_pdf[column].isna().mean(), rel=0.15
        )
    assert len(
        synthetic_pdf.merge(
            real_pdf.drop_duplicates(list(OUTPUT_COLUMNS)), on=list(OUTPUT_COLUMNS)
        )
    ) < 0.05 * len(real_pdf)

    real_corr, synthetic_corr = (
        pdf[[*NUMERIC_COLUMNS, "churned"]].corr("spearman")
        for pdf in (real_pdf, synthetic_pdf)
    )
    assert (real_corr - synthetic_corr).abs().max().max() < 0.04
    report_rows = store.read("synthetic_churn_correlations").collect()
    assert len(report_rows) == 15
    for a, b, *correlations in report_rows:
        assert correlations == pytest.approx([real_corr[a][b], synthetic_corr[a][b]])
    for plan, *rates in store.read("synthetic_churn_rates").collect():
        assert rates == pytest.approx(
            [real_pdf.churned[real_pdf.plan == plan].mean()] * 2, abs=0.01
        )
    assert generate_churn_samples(store, 25_000, seed=1).count() == 25_000


def test_preserves_strong_correlations_with_heavy_ties_without_leaking_singleton_row(
    spark,
):
    correlations = [[1, 0.7, -0.6], [0.7, 1, -0.3], [-0.6, -0.3, 1]]
    latent = np.random.default_rng(0).multivariate_normal([0] * 3, correlations, 8000)
    rows = [
        ("usual", float(np.exp(a)), int(b > 0.8), int(np.clip(c, 0, 2)), 5, None)
        for a, b, c in latent
    ]
    schema = (
        "kind string, amount double, flag int, few int, constant int, absent double"
    )
    real_df = create_small_df(spark, [*rows, (None, 1e9, 0, 0, 5, None)], schema)
    synthetic_pdf = to_pandas(
        GaussianCopula.fit(real_df, ["kind"], real_df.columns[1:], ["kind"]).sample(
            "id", 3, 30_000
        )
    )
    real_corr, synthetic_corr = (
        pdf[["amount", "flag", "few"]].corr("spearman")
        for pdf in (to_pandas(real_df), synthetic_pdf)
    )
    assert (real_corr - synthetic_corr).abs().max().max() < 0.03
    assert synthetic_pdf.kind.isna().any() and synthetic_pdf.amount.max() < 1e9
    assert (synthetic_pdf.constant == 5).all() and synthetic_pdf.absent.isna().all()


def test_empty_input_produces_no_synthetic_rows(spark, tmp_path):
    assert (
        synthetic_churn_samples(
            spark, append_table_files(tmp_path, churn_samples=[])
        ).collect()
        == []
    )


def test_normal_cdf_and_pdf_expressions_match_reference(spark):
    normal = NormalDist()
    points_df = create_small_df(
        spark,
        [(z, normal.cdf(z)) for z in np.linspace(-9, 9, 73).tolist()],
        "z double, p double",
    )
    for z, p, cdf, density in points_df.select(
        "*", normal_cdf("z"), normal_pdf_at_quantile("p")
    ).collect():
        assert abs(cdf - p) < 1e-7 and abs(density - normal.pdf(z)) < 2e-4
