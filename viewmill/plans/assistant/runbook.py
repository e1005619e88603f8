"""The assistant's security runbook, applied to its request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.functions.columns import any_of, all_not_null
from viewmill.functions.text import to_ascii_pattern
from viewmill.functions.timestamps import truncate_to_day
from viewmill.operators.frames import project, summarise
from viewmill.plans.assistant.screening import (
    INDIRECT_INJECTION_PATTERNS,
    SENSITIVE_PATTERNS,
    with_injection_pattern,
)
from viewmill.plans.assistant.telemetry import evaluate_alert_rules
from viewmill.sources.raw import load
from viewmill.sources.settings import read_settings


def daily_security_metrics(requests: DataFrame) -> DataFrame:
    """Aggregate attack counts, leak counts and total cost per `request_date`. Triggers reference these by name."""
    indirect_injection_regex = "(?i)" + "|".join(INDIRECT_INJECTION_PATTERNS)
    has_sensitive_data = any_of(
        F.col("answer").rlike(to_ascii_pattern(pattern))
        for pattern in SENSITIVE_PATTERNS.values()
    )
    return summarise(
        with_injection_pattern(requests, "query_text"),
        truncate_to_day("requested_at").alias("request_date"),
        injection_attempts=F.count_if(all_not_null("pattern_number")),
        leaking_answers=F.count_if(has_sensitive_data),
        poisoned_retrievals=F.count_if(
            F.exists(
                "retrieved.text", lambda text: text.rlike(indirect_injection_regex)
            )
        ),
        total_cost_sgd=F.sum("cost_sgd"),
    )


def assistant_security_runbook(
    spark: SparkSession, data_dir: str, *, runbook_path: str | None = None
) -> DataFrame:
    """List the security triggers that fire each day, with their response actions and the day's highest severity.

    The runbook is a JSON document containing `triggers` and `severities`, the latter in ascending order.
    """
    runbook = read_settings(spark, runbook_path, __package__, "security_runbook.json")
    metrics = daily_security_metrics(load(spark, data_dir, "assistant_requests"))
    return project(
        evaluate_alert_rules(
            metrics, ["request_date"], runbook["triggers"], runbook["severities"]
        ),
        "request_date",
        trigger_name="rule",
        metric_value="metric_value",
        severity="severity",
        phase="phase",
        day_severity="worst_severity",
        action="action",
    )
