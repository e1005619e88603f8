"""Baseline models on the churn samples, used to benchmark more complex models."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.domain import SEED
from viewmill.functions.columns import (
    non_null_elements,
    fill_null,
    collect_by_rank,
    sigmoid,
)
from viewmill.functions.vectors import weighted_sum
from viewmill.operators.encoding import one_hot_encode, standardise
from viewmill.operators.evaluation import regression_metrics
from viewmill.operators.frames import project, union_all, summarise, collect_aggregates
from viewmill.operators.learning import (
    feature_vector,
    fit_model,
    repartition_deterministically,
)
from viewmill.operators.sampling import stratified_split
from viewmill.operators.vector_index import VectorIndex
from viewmill.plans.features.ranking import behaviour_features
from viewmill.session import create_small_df
from viewmill.sources.raw import load
from viewmill.sources.warehouse import Warehouse

COEFFICIENTS_SCHEMA = "term string, coefficient double, objective double"


def churn_logistic_baseline(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Fit a logistic regression with weak L2 regularisation, standardising features so coefficients are comparable.

    Reports its accuracy alongside the majority-class baseline, which is hard to beat when churn is rare.
    """
    samples = load(spark, data_dir, "churn_samples")
    sample_count, churn_rate = collect_aggregates(
        samples, size=F.count("*"), rate=F.avg("churned")
    ).values()
    if churn_rate in (None, 0, 1):
        return create_small_df(spark, [], COEFFICIENTS_SCHEMA)
    features = standardise(
        samples, {**behaviour_features(), **one_hot_encode(samples, "country", "plan")}
    )
    # MLlib averages the loss, so regParam = 1/n is equivalent to adding half the squared L2 norm to the summed loss.
    estimator = LogisticRegression(
        regParam=1 / sample_count, standardization=False, tol=1e-9, maxIter=200
    )
    model = estimator.fit(
        project(samples, label="churned", features=feature_vector(features.values()))
    )
    coefs = model.coefficients.toArray()

    margin = F.col("margin")
    metrics = collect_aggregates(
        project(
            samples,
            margin=(weighted_sum(list(features.values()), coefs) + model.intercept)
            * (2 * F.col("churned") - 1),
        ),
        loss=F.sum(F.log1p(F.exp(-F.abs(margin))) + F.greatest(-margin, F.lit(0.0))),
        accuracy=F.avg((sigmoid(margin) > 0.5).cast("int")),
    )
    Warehouse(spark, warehouse).report(
        "churn_logistic_baseline",
        {
            "accuracy": metrics["accuracy"],
            "majority_accuracy": max(churn_rate, 1 - churn_rate),
        },
    )
    objective = metrics["loss"] + float(coefs @ coefs) / 2
    terms = {"intercept": model.intercept, **dict(zip(features, coefs.tolist()))}
    return create_small_df(
        spark,
        [(term, value, objective) for term, value in terms.items()],
        COEFFICIENTS_SCHEMA,
    )


def churn_nearest_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Predict churn by majority vote of each user's exact k nearest neighbours by behaviour, excluding the user."""
    samples = load(spark, data_dir, "churn_samples")
    features = F.array(*standardise(samples, behaviour_features()).values())
    index = VectorIndex.build(samples, "user_id", features, "euclidean", k + 1)
    neighbours = index.nearest_others(samples, "user_id", features, k)
    votes = summarise(
        neighbours.join(
            project(samples, neighbour="user_id", vote="churned"), "neighbour"
        ),
        "user_id",
        voters=collect_by_rank("rank", "neighbour"),
        votes=F.sum("vote").cast("int"),
    )
    neighbour_ids = non_null_elements("voters")
    churn_votes = fill_null("votes", 0)
    return project(
        samples.join(votes, "user_id", "left"),
        "user_id",
        neighbour_ids=neighbour_ids,
        churn_votes=churn_votes,
        predicted=(2 * churn_votes > F.size(neighbour_ids)).cast("int"),
        churned="churned",
    )


def watch_time_forest_regression(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Compare ridge regression and a random forest at predicting average watch time.

    If the forest performs better on the test set, that indicates non-linear effects.
    """
    samples = load(spark, data_dir, "churn_samples")
    target = "watch_minutes_avg"
    features = {
        name: value for name, value in behaviour_features().items() if name != target
    } | one_hot_encode(samples, "plan")
    split_df = stratified_split(samples, "user_id", None, test=0.25, seed=seed)
    features_df = repartition_deterministically(
        project(
            split_df,
            "user_id",
            "split",
            label=target,
            features=feature_vector(features.values()),
        ),
        "user_id",
    )
    train, test = (
        features_df.filter(F.col("split") == split_name)
        for split_name in ("train", "test")
    )
    estimators = {
        "ridge": LinearRegression(regParam=0.01),
        "forest": RandomForestRegressor(
            numTrees=40, maxDepth=6, featureSubsetStrategy="all", seed=seed
        ),
    }
    predictions = union_all(
        project(
            fit_model(estimator, train).transform(test),
            "label",
            "prediction",
            model=F.lit(name),
        )
        for name, estimator in estimators.items()
    )
    return summarise(
        predictions,
        "model",
        test_rows=F.count("*"),
        **regression_metrics("label", "prediction"),
    )
