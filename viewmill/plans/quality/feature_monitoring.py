"""Pre-training validation, drift detection and profiling for the user feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.errors import DataValidationError
from viewmill.operators.drift import detect_numeric_drift, detect_categorical_drift
from viewmill.operators.expectations import Expectation, check_expectations
from viewmill.operators.frames import with_global_aggregates
from viewmill.operators.ordering import with_row_number
from viewmill.operators.profiling import profile
from viewmill.plans.features.user_features import load_user_features
from viewmill.sources.raw import load
from viewmill.sources.settings import read_settings
from viewmill.sources.storage import materialize
from viewmill.sources.warehouse import Warehouse

NUMERIC_FEATURES = ("tenure_months", "watch_minutes_avg", "support_tickets")


def feature_batch_checkpoint(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    suite_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the feature batch and validate it against a JSON expectation suite.

    Writes a summary of the failures. If `strict` is set, raises `DataValidationError` when the batch fails.
    """
    suite = [
        Expectation(**rule)
        for rule in read_settings(
            spark, suite_path, __package__, "feature_expectations.json"
        )
    ]
    results = materialize(
        check_expectations(load_user_features(spark, data_dir), suite)
    )
    result_rows = results.collect()
    failures = {
        row.expectation: row.unexpected_count for row in result_rows if not row.passed
    }
    passed = result_rows[0].batch_passed
    Warehouse(spark, warehouse).report(
        "feature_checkpoint",
        {"passed": passed, "expectations": len(suite), "failures": failures},
    )
    if strict and not passed:
        raise DataValidationError(f"The feature batch breaks {', '.join(failures)}")
    return results


def _assign_signup_cohort(users: DataFrame) -> DataFrame:
    ranked = with_row_number(
        users, [], [F.asc_nulls_last("signup_date"), "user_id"], "place", "users"
    )
    return ranked.withColumn("is_recent", F.col("place") * 2 > F.col("users"))


def signup_cohort_shares(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.10
) -> DataFrame:
    """Compare country, plan and churn distributions between the earlier and later halves of signups."""
    columns = ["country", "plan", "churned"]
    users = _assign_signup_cohort(
        load(spark, data_dir, "users").select("user_id", "signup_date", *columns)
    )
    return detect_categorical_drift(users, F.col("is_recent"), columns, tolerance)


def feature_drift_report(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Detect feature drift between the earlier and later halves of signups.

    Dataset drift is flagged if at least half the features drift. With `strict`, it raises `DataValidationError`.
    """
    feature_drift = detect_numeric_drift(
        _assign_signup_cohort(load_user_features(spark, data_dir)),
        F.col("is_recent"),
        NUMERIC_FEATURES,
    )
    report = materialize(
        with_global_aggregates(
            feature_drift,
            dataset_drift=F.count_if("drifted") * 2 >= len(NUMERIC_FEATURES),
        )
    )

    stats_by_feature = {row.feature: row.asDict() for row in report.collect()}
    drifted = stats_by_feature["support_tickets"]["dataset_drift"]
    recent_user_count, recent_viewer_count = (
        stats_by_feature[name]["current_count"]
        for name in ("support_tickets", "watch_minutes_avg")
    )
    Warehouse(spark, warehouse).report(
        "feature_drift",
        {
            "verdict": "fail" if drifted else "pass",
            "current_missing_watch_minutes_share": (
                1 - recent_viewer_count / recent_user_count
                if recent_user_count
                else None
            ),
            "features": list(stats_by_feature.values()),
        },
    )
    if strict and drifted:
        raise DataValidationError("The features of recent signups have drifted")
    return report


def feature_profile_report(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Profile the feature columns. PII columns are excluded, so the result can be shared."""
    features = load_user_features(spark, data_dir).select(
        "plan", "country", "churned", *NUMERIC_FEATURES
    )
    return Warehouse(spark, warehouse).publish("feature_profile", profile(features))
