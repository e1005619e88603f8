"""Synthetic churn training data that can be shared outside the data team."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.domain import SEED
from viewmill.operators.copula import GaussianCopula
from viewmill.operators.frames import union_all
from viewmill.operators.statistics import spearman_correlations
from viewmill.sources.raw import load
from viewmill.sources.warehouse import Warehouse

NUMERIC_COLUMNS = (
    "watch_minutes_avg",
    "days_since_last_watch",
    "tenure_months",
    "support_tickets_count",
    "monthly_spend_sgd",
)
OUTPUT_COLUMNS = ("country", "plan", *NUMERIC_COLUMNS, "churned")


def fit_churn_synthesizer(samples: DataFrame, store: Warehouse) -> None:
    """Fit and save a Gaussian copula, stratified by plan and churn to preserve how numeric columns relate to both."""
    model = GaussianCopula.fit(
        samples,
        ["plan", "churned", "country"],
        NUMERIC_COLUMNS,
        strata=["plan", "churned"],
    )
    model.save(store.table("churn_synthesizer"))


def generate_churn_samples(
    store: Warehouse, size: int | None = None, seed: int = SEED
) -> DataFrame:
    """Sample `size` rows from the saved model, defaulting to the training row count."""
    synthetic_df = GaussianCopula.load(store.table("churn_synthesizer")).sample(
        "synthetic_id", seed, size
    )
    return synthetic_df.select("synthetic_id", *OUTPUT_COLUMNS)


def synthetic_churn_samples(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    size: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Generate synthetic churn training data that preserves marginal distributions and correlations.

    The tables `synthetic_churn_correlations` (Spearman) and `synthetic_churn_rates` (per plan) compare the `real` and
    `synthetic` statistics. Rows are newly sampled, but every individual value occurs in the real data.
    """
    store = Warehouse(spark, warehouse)
    samples = load(spark, data_dir, "churn_samples")
    fit_churn_synthesizer(samples, store)
    synthetic_df = store.publish(
        "synthetic_churn_samples", generate_churn_samples(store, size, seed)
    )

    datasets = {"real": samples, "synthetic": synthetic_df}
    combined_df = union_all(
        df.select(*OUTPUT_COLUMNS, F.lit(origin).alias("origin"))
        for origin, df in datasets.items()
    )
    correlations_by_pair = spearman_correlations(
        combined_df, [*NUMERIC_COLUMNS, "churned"], ["origin"]
    ).groupBy("column_a", "column_b")
    store.publish(
        "synthetic_churn_correlations",
        correlations_by_pair.pivot("origin", [*datasets]).agg(F.first("strength")),
    )
    store.publish(
        "synthetic_churn_rates",
        combined_df.groupBy("plan").pivot("origin", [*datasets]).avg("churned"),
    )
    return synthetic_df
