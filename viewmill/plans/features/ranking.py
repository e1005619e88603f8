"""Feature selection and principal component analysis (PCA) for churn features."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewmill.functions.columns import explode_records, fill_null, safe_divide, record
from viewmill.functions.vectors import weighted_sum
from viewmill.operators.encoding import one_hot_encode, standardise
from viewmill.operators.frames import project, summarise, collect_aggregates
from viewmill.session import create_small_df
from viewmill.sources.raw import load
from viewmill.sources.warehouse import Warehouse

BEHAVIOUR_COLUMNS = (
    "watch_minutes_avg",
    "days_since_last_watch",
    "tenure_months",
    "support_tickets_count",
)


def behaviour_features() -> dict[str, Column]:
    """Return the four behavioural feature columns, keyed by name."""
    return {name: F.col(name) for name in BEHAVIOUR_COLUMNS}


def engagement_score() -> Column:
    """Return average session length discounted by the days since the last session."""
    return F.col("watch_minutes_avg") / (
        F.greatest("days_since_last_watch", F.lit(0)) + 1.0
    )


def candidate_features(samples: DataFrame) -> dict[str, Column]:
    """Return the feature selection candidates: behaviour, engagement, and one-hot encoded country and plan."""
    return {
        **behaviour_features(),
        "engagement_score": engagement_score(),
        **one_hot_encode(samples, "country", "plan"),
    }


def feature_anova_ranking(
    spark: SparkSession, data_dir: str, *, keep: int = 8
) -> DataFrame:
    """Rank candidate features by their one-way ANOVA F-score between churned and retained users."""
    samples = load(spark, data_dir, "churn_samples")
    features = candidate_features(samples)
    moments = {
        f"_{index}": record(feature=name, mean=F.avg(value), variance=F.var_pop(value))
        for index, (name, value) in enumerate(features.items())
    }
    class_stats = summarise(samples, "churned", size=F.count("*"), **moments).select(
        "size", explode_records(map(F.col, moments))
    )
    size = F.col("size")
    feature_window = Window.partitionBy("feature")
    centred_stats = class_stats.withColumn(
        "offset",
        F.col("mean")
        - F.sum(size * F.col("mean")).over(feature_window)
        / F.sum(size).over(feature_window),
    )
    mean_square_between = safe_divide(
        F.sum(size * F.col("offset") ** 2), F.count("*") - 1
    )
    mean_square_within = safe_divide(
        F.sum(size * F.col("variance")), F.sum(size) - F.count("*")
    )
    scores = dict.fromkeys(features) | dict(
        summarise(
            centred_stats,
            "feature",
            f_score=F.round(safe_divide(mean_square_between, mean_square_within), 9),
        ).collect()
    )
    ranked_features = sorted(
        scores, key=lambda name: (scores[name] is None, -(scores[name] or 0), name)
    )
    return create_small_df(
        spark,
        [
            (name, scores[name], rank, rank <= keep)
            for rank, name in enumerate(ranked_features, start=1)
        ],
        "feature string, f_score double, feature_rank int, selected boolean",
    )


def churn_principal_components(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Run PCA on standardised behavioural features, publish each user's component scores and return the loadings."""
    samples = load(spark, data_dir, "churn_samples")
    scaled_cols = list(standardise(samples, behaviour_features()).values())
    mean_products = [
        fill_null(F.avg(a * b), 0.0)
        for a, b in combinations_with_replacement(scaled_cols, 2)
    ]
    corr_matrix = np.zeros((len(scaled_cols), len(scaled_cols)))
    corr_matrix[np.triu_indices(len(scaled_cols))] = collect_aggregates(
        samples, products=F.array(*mean_products)
    )["products"]

    eigenvalues, eigenvectors = np.linalg.eigh(corr_matrix, UPLO="U")
    variance_ratios = eigenvalues[::-1].clip(0) / (np.trace(corr_matrix) or 1.0)
    components = [
        vector * np.sign(vector[np.abs(vector).argmax()])
        for vector in eigenvectors.T[::-1]
    ]

    component_scores = {
        f"component_{number}": weighted_sum(scaled_cols, vector)
        for number, vector in enumerate(components, start=1)
    }
    Warehouse(spark, warehouse).publish(
        "user_components", project(samples, "user_id", **component_scores)
    )
    loadings = [
        (
            index + 1,
            feature,
            *(
                np.round(
                    [
                        loading,
                        variance_ratios[index],
                        variance_ratios[: index + 1].sum(),
                    ],
                    9,
                )
                + 0.0
            ).tolist(),
        )
        for index, vector in enumerate(components)
        for feature, loading in zip(BEHAVIOUR_COLUMNS, vector)
    ]
    return create_small_df(
        spark,
        loadings,
        "component int, feature string, loading double, explained_ratio double, cumulative_ratio double",
    )
