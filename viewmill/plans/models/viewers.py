"""Unsupervised viewer segmentation and outlier detection."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewmill.domain import SEED, has_valid_minutes
from viewmill.functions.columns import (
    sum_columns,
    map_values,
    fill_null,
    fill_unknown,
    all_not_null,
    safe_divide,
)
from viewmill.operators.encoding import standardise
from viewmill.operators.evaluation import adjusted_rand_index
from viewmill.operators.forests import isolation_score
from viewmill.operators.frames import project, summarise, collect_aggregates
from viewmill.operators.learning import feature_vector, repartition_deterministically
from viewmill.operators.ordering import with_row_number
from viewmill.session import run_concurrently
from viewmill.sources.raw import load, load_many
from viewmill.sources.storage import materialize
from viewmill.sources.warehouse import Warehouse

VIEWING_FEATURES = ("watch_hours", "genres", "days_active")
ELBOW_MAX_CLUSTERS = 7


def compute_viewing_features(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute hours watched, distinct genres and active days for each viewer."""
    views = events.filter(
        all_not_null("user_id", "watch_started") & has_valid_minutes()
    ).join(movies, "movie_id", "left")
    return materialize(
        summarise(
            views,
            "user_id",
            watch_hours=F.sum("watch_minutes") / 60,
            genres=F.count_distinct("genre"),
            days_active=F.count_distinct(F.col("watch_started").cast("date")),
        )
    )


def _fit_kmeans_models(
    points: DataFrame, segments: int, restarts: int, seed: int
) -> dict[int, KMeansModel]:
    """Return models by k: the best of `restarts` converged fits for k = `segments`, and a coarse fit for each other k."""

    def fit(k: int, restart: int) -> KMeansModel:
        convergence_params = (
            {"maxIter": 100, "tol": 1e-3}
            if k == segments
            else {"maxIter": 20, "tol": 1e-2}
        )
        return KMeans(
            k=k, weightCol="count", seed=seed + restart, **convergence_params
        ).fit(points)

    other_k_values = [k for k in range(2, ELBOW_MAX_CLUSTERS + 1) if k != segments]
    trials = [(segments, restart) for restart in range(restarts)] + [
        (k, 0) for k in other_k_values
    ]
    models = run_concurrently(
        points.sparkSession, [partial(fit, *trial) for trial in trials]
    )
    best_model = min(
        models[:restarts], key=lambda model: round(model.summary.trainingCost, 6)
    )
    return {segments: best_model, **dict(zip(other_k_values, models[restarts:]))}


def viewer_segments(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    segments: int = 3,
    restarts: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Segment viewers with k-means, and report the segment profiles and the elbow curve.

    Segments are numbered by ascending mean watch hours. Viewers with identical features form one weighted point.
    """
    viewers = compute_viewing_features(
        *load_many(spark, data_dir, "watch_events", "movies")
    )
    scaled_features = standardise(
        viewers, {name: F.col(name) for name in VIEWING_FEATURES}
    ).values()
    # Round to remove floating-point noise in the mean, which varies with summation order.
    vector = feature_vector(F.round(value, 8) for value in scaled_features)
    total_sum_of_squares = collect_aggregates(
        viewers,
        squares=fill_null(
            F.sum(sum_columns(value**2 for value in scaled_features)), 0.0
        ),
    )["squares"]

    models, assignments = {}, viewers.withColumn("prediction", F.lit(0))
    if total_sum_of_squares > 0:
        points = repartition_deterministically(
            viewers.groupBy(*VIEWING_FEATURES).count().withColumn("features", vector),
            *VIEWING_FEATURES,
        )
        models = _fit_kmeans_models(points, segments, restarts, seed)
        assignments = models[segments].transform(viewers.withColumn("features", vector))

    cluster_means = summarise(
        assignments,
        "prediction",
        **{name: F.avg(name) for name in VIEWING_FEATURES},
        viewers=F.count("*"),
    )
    profiles = dict(
        enumerate(
            (
                row.asDict()
                for row in cluster_means.orderBy(*VIEWING_FEATURES)
                .limit(segments)
                .collect()
            ),
            start=1,
        )
    )
    cluster_to_segment = {
        profile.pop("prediction"): segment_id
        for segment_id, profile in profiles.items()
    }
    elbow_curve = {
        1: total_sum_of_squares,
        **{k: models[k].summary.trainingCost for k in sorted(models)},
    }
    Warehouse(spark, warehouse).report(
        "viewer_segments", {"segments": profiles, "within_cluster_squares": elbow_curve}
    )
    return project(
        assignments,
        *viewers.columns,
        segment=map_values("prediction", cluster_to_segment).cast("int"),
    )


def segment_plan_agreement(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    seed: int = SEED,
) -> DataFrame:
    """Compute the distribution of subscription plans in each viewer segment.

    An adjusted Rand index near 0 indicates that the segments are not just a proxy for plans.
    """
    plans = load(spark, data_dir, "users").select("user_id", fill_unknown("plan"))
    viewers = viewer_segments(spark, data_dir, warehouse, seed=seed).join(
        plans, "user_id"
    )
    contingency_table = materialize(
        summarise(viewers, "segment", "plan", viewers=F.count("*"))
    )
    return project(
        contingency_table,
        "*",
        segment_share=safe_divide(
            "viewers", F.sum("viewers").over(Window.partitionBy("segment"))
        ),
        adjusted_rand_index=F.lit(
            adjusted_rand_index(contingency_table, "segment", "plan", "viewers")
        ),
    )


def viewer_outliers(
    spark: SparkSession, data_dir: str, *, flagged_pct: int = 3, seed: int = SEED
) -> DataFrame:
    """Flag the most anomalous viewers, such as bots and shared logins, using an isolation forest."""
    viewers = compute_viewing_features(
        *load_many(spark, data_dir, "watch_events", "movies")
    )
    scored = materialize(
        viewers.withColumn(
            "anomaly_score",
            isolation_score(viewers, "user_id", VIEWING_FEATURES, seed=seed),
        )
    )
    ranked = with_row_number(
        scored, [], [F.desc("anomaly_score"), "user_id"], "place", "viewers"
    )
    return project(
        ranked,
        *scored.columns,
        flagged=(F.col("place") - 1) * 100 < F.col("viewers") * flagged_pct,
    )
