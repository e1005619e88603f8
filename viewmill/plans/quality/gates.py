"""Data quality gates that block publishing of tables and reports until their inputs pass validation."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from viewmill.domain import COUNTRIES, PLANS
from viewmill.errors import DataValidationError
from viewmill.operators.expectations import Expectation, check_expectations
from viewmill.operators.joins import with_membership_flag
from viewmill.session import run_concurrently, create_small_df
from viewmill.sources.raw import load, load_with_inferred_schema
from viewmill.sources.storage import materialize, stage
from viewmill.sources.warehouse import Warehouse

NULL_TOLERANCE = 0.05

USER_CHECKS = (
    Expectation("user_id_unique", "unique", "user_id"),
    Expectation("user_country_known", "in_set", "country", COUNTRIES, nulls="fail"),
    Expectation("user_plan_known", "in_set", "plan", PLANS, nulls="fail"),
)
EVENT_CHECKS = (
    Expectation(
        "minutes_non_negative", "between", "watch_minutes", min=0, nulls="fail"
    ),
    Expectation(
        "minutes_present", "not_null", "watch_minutes", tolerance=NULL_TOLERANCE
    ),
)
EVENT_REFERENTIAL_CHECKS = (
    Expectation(
        "event_user_known", "satisfies", condition="known_user", weight="count"
    ),
)
SUBSCRIPTION_CHECKS = (
    Expectation("amount_present", "not_null", "amount_sgd", tolerance=NULL_TOLERANCE),
)

USER_LOAD_CHECKS = (
    Expectation("has_rows", "row_count", min=1),
    Expectation(
        "columns_as_declared",
        "columns",
        values="user_id name email country language_pref plan signup_date churned".split(),
    ),
    Expectation("user_id_positive", "between", "user_id", min=1, nulls="fail"),
    Expectation("user_id_unique", "unique", "user_id"),
    Expectation(
        "plan_known", "in_set", "plan", PLANS, nulls="fail", tolerance=NULL_TOLERANCE
    ),
    Expectation("email_present", "not_null", "email", critical=False),
)

_log = logging.getLogger(__name__)

CheckResult = tuple[str, int | None, int | None, bool]


def run_isolated(
    source: Callable[[], DataFrame], expectations: Sequence[Expectation]
) -> list[CheckResult]:
    """Return (name, row count, failing row count, passed) for each expectation. Spark errors count as failures.

    All expectations are evaluated in a single scan. If that raises a Spark error, they are retried individually.
    """
    try:
        results = check_expectations(source(), expectations).collect()
    except (PySparkException, Py4JJavaError) as error:
        if len(expectations) > 1:
            return [
                result
                for expectation in expectations
                for result in run_isolated(source, [expectation])
            ]
        _log.error("Check %s could not run: %s", expectations[0].name, error)
        return [(expectations[0].name, None, None, False)]
    return [
        (row.expectation, row.checked_rows, row.unexpected_count, row.passed)
        for row in results
    ]


def warehouse_readiness_gate(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    reports: Mapping[str, Callable[[SparkSession, str], DataFrame]] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run seven checks across users, events and subscriptions, and publish the dependent `reports` only if all pass.

    If `strict` is set, raises `DataValidationError` when any check fails.
    """
    load_table = partial(load, spark, data_dir)

    def count_events_by_user() -> DataFrame:
        return with_membership_flag(
            load_table("watch_events").groupBy("user_id").count(),
            load_table("users"),
            "user_id",
            "known_user",
        )

    suites = (
        (lambda: load_table("users"), USER_CHECKS),
        (lambda: load_table("watch_events"), EVENT_CHECKS),
        (count_events_by_user, EVENT_REFERENTIAL_CHECKS),
        (lambda: load_table("subscriptions"), SUBSCRIPTION_CHECKS),
    )
    results_by_suite = run_concurrently(
        spark, [partial(run_isolated, *suite) for suite in suites]
    )
    results = [result for suite in results_by_suite for result in suite]
    failed_checks = [name for name, _, _, passed in results if not passed]
    status = "HELD" if failed_checks else "SERVING"

    store = Warehouse(spark, warehouse)
    store.report(
        "warehouse_readiness", {"verdict": status, "failed_checks": failed_checks}
    )
    if not failed_checks:
        for name, job in (reports or {}).items():
            store.publish(name, job(spark, data_dir))
    elif strict:
        raise DataValidationError(f"Reporting is held: {', '.join(failed_checks)}")
    return create_small_df(
        spark,
        [(*result, status) for result in results],
        "check_name string, total_rows bigint, failing_rows bigint, passed boolean, verdict string",
    )


def publish_if_valid(
    df: DataFrame,
    expectations: Sequence[Expectation],
    store: Warehouse,
    table_name: str,
) -> DataFrame:
    """Stage `df`, validate the staged data and publish it only if every critical expectation passes.

    Returns the validation results. Failed expectations, including non-critical ones, are logged as warnings.
    """
    staged_df = stage(df)
    results = materialize(check_expectations(staged_df, expectations))
    result_rows = results.collect()
    for row in result_rows:
        if not row.passed:
            _log.warning(
                "%s: %d rows break %s",
                table_name,
                row.unexpected_count,
                row.expectation,
            )
    if result_rows[0].batch_passed:
        store.publish(table_name, staged_df)
    return results


def validated_user_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Overwrite `validated_users` only if the new extract is valid; with `strict`, raise `DataValidationError` if not."""
    results = publish_if_valid(
        load_with_inferred_schema(spark, data_dir, "users"),
        USER_LOAD_CHECKS,
        Warehouse(spark, warehouse),
        "validated_users",
    )
    if strict and not results.first().batch_passed:
        raise DataValidationError("The user extract was not loaded")
    return results
