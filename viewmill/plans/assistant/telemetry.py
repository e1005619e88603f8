"""Latency, cost and alerts from the assistant's request log, and the token budget of its conversations."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.domain import CHARACTERS_PER_TOKEN
from viewmill.functions.columns import (
    first_matching_label,
    non_null_elements,
    fill_null,
    fill_unknown,
    all_not_null,
    record,
    integer_divide,
)
from viewmill.functions.text import zero_pad
from viewmill.functions.timestamps import (
    HOUR,
    truncate_to_day,
    floor_time,
    micros_between,
    start_of_day,
)
from viewmill.functions.vectors import largest_index
from viewmill.operators.frames import explode_dimensions, project, summarise
from viewmill.operators.ordering import with_running_totals
from viewmill.operators.quantiles import quantiles
from viewmill.sources.raw import load
from viewmill.sources.settings import read_settings
from viewmill.sources.warehouse import Warehouse

LOW_SCORE_THRESHOLD = 0.70
QUESTION_LENGTH_BUCKETS = ((1, 5), (6, 10), (11, 15), (16, 25))
TIMED_STAGES = ("embedding", "rerank", "llm")
SEVERITIES = ("warning", "critical")

_COMPARISON_OPERATORS = {
    "above": operator.gt,
    "from": operator.ge,
    "below": operator.lt,
}


def _span_duration_ms(span: Column) -> Column:
    return fill_null(span["end_ms"] - span["start_ms"], 0.0)


def _stage_duration_ms(spans: Column, stage: str | None = None) -> Column:
    stage_spans = (
        F.filter(spans, lambda span: span["name"] == stage) if stage else spans
    )
    return F.aggregate(
        non_null_elements(stage_spans),
        F.lit(0.0),
        lambda total, span: total + _span_duration_ms(span),
    )


def aggregate_service_metrics(
    requests: DataFrame, group_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Compute request count, refusal rate, exact latency percentiles, cost, retrieval quality and `extra_aggs` per group."""
    summary = summarise(
        requests,
        *group_by,
        requests=F.count("*"),
        refusal_rate=F.avg(F.col("refused").cast("int")),
        total_cost_sgd=F.sum("cost_sgd"),
        mean_score=F.avg("top_chunk_score"),
        low_score_rate=F.avg(
            (F.col("top_chunk_score") < LOW_SCORE_THRESHOLD).cast("int")
        ),
        **extra_aggs,
    )
    latency = quantiles(
        requests, group_by, "latency_ms", p50_ms=0.5, p95_ms=0.95, p99_ms=0.99
    )
    return summary.join(latency, list(group_by), "left").select(
        *group_by,
        "requests",
        "refusal_rate",
        "p50_ms",
        "p95_ms",
        "p99_ms",
        "total_cost_sgd",
        "mean_score",
        "low_score_rate",
        *extra_aggs,
    )


def request_log_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise latency, refusals, cost and stage times, overall and by prompt version, hour and question length."""
    query_length = F.col("query_token_len")
    dimensions = {
        "all": F.lit("all"),
        "prompt_version": fill_unknown("prompt_version"),
        "hour": zero_pad(F.hour("requested_at"), 2),
        "length": first_matching_label(
            {
                f"{low}-{high}": query_length.between(low, high)
                for low, high in QUESTION_LENGTH_BUCKETS
            },
            "other",
        ),
    }
    is_answered = ~F.col("refused") & all_not_null("latency_ms")
    stage_shares = {
        f"{stage}_share": F.when(
            is_answered,
            _stage_duration_ms(F.col("spans"), stage)
            / F.greatest("latency_ms", F.lit(1.0)),
        )
        for stage in TIMED_STAGES
    }
    requests = explode_dimensions(
        load(spark, data_dir, "assistant_requests").withColumns(stage_shares),
        dimensions,
    )
    return aggregate_service_metrics(
        requests,
        ["dimension", "member"],
        **{name: fill_null(F.avg(name), 0.0) for name in stage_shares},
    )


def request_trace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each request's trace: total duration, slowest span and failed spans."""
    traces = load(spark, data_dir, "assistant_requests").withColumn(
        "spans", non_null_elements("spans")
    )
    durations = F.transform("spans", _span_duration_ms)
    return project(
        traces,
        "request_id",
        span_count=F.size("spans"),
        span_ms=_stage_duration_ms(F.col("spans")),
        total_ms="latency_ms",
        slowest_span=F.get("spans", largest_index(durations))["name"],
        slowest_ms=F.array_max(durations),
        failed_spans=F.filter("spans", lambda span: span["status"] == "error")["name"],
    )


def evaluate_alert_rules(
    metrics: DataFrame,
    keys: Sequence[str],
    rules: Sequence[Mapping],
    severities: Sequence[str] = SEVERITIES,
) -> DataFrame:
    """Return one alert per metrics row and fired rule, with the rule's `phase` and `action`. Null metrics never fire.

    `severities` must be in ascending order. `worst_severity` is the highest severity among a metrics row's alerts.
    """
    if unknown := {rule["severity"] for rule in rules} - set(severities):
        raise ValueError(
            f"The severities {sorted(unknown)} have no place in {list(severities)}"
        )

    def build_alert(rule: Mapping) -> Column:
        value = F.round(F.col(rule["metric"]).cast("double"), 6)
        threshold = float(rule["threshold"])
        response_fields = {
            name: F.lit(rule.get(name)).cast("string") for name in ("phase", "action")
        }
        details = record(
            rule=rule["rule"],
            metric_value=value,
            threshold=threshold,
            severity=rule["severity"],
            **response_fields,
        )
        return F.when(_COMPARISON_OPERATORS[rule["fires"]](value, threshold), details)

    evaluated = project(
        metrics, *keys, fired=F.array_compact(F.array(*map(build_alert, rules)))
    )
    worst_severity = first_matching_label(
        {
            severity: F.array_contains("fired.severity", severity)
            for severity in reversed(severities)
        }
    )
    return project(evaluated, *keys, F.inline("fired"), worst_severity=worst_severity)


def hourly_assistant_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    rules_path: str | None = None,
    severities: Sequence[str] = SEVERITIES,
) -> DataFrame:
    """Evaluate a JSON list of threshold rules on hourly metrics, and store the alerts with their response actions."""
    requests = load(spark, data_dir, "assistant_requests").withColumn(
        "hour_start", floor_time("requested_at", HOUR)
    )
    rules = read_settings(spark, rules_path, __package__, "alert_rules.json")
    alerts = evaluate_alert_rules(
        aggregate_service_metrics(requests, ["hour_start"]),
        ["hour_start"],
        rules,
        severities,
    )
    hourly_alerts = alerts.withColumnRenamed("worst_severity", "hour_severity")
    return (
        Warehouse(spark, warehouse)
        .publish("assistant_alerts", hourly_alerts)
        .drop("phase", "action")
    )


def assistant_cost_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    daily_budget_sgd: float = 90,
    alert_pct: float = 120,
    stop_pct: float = 150,
) -> DataFrame:
    """Project daily spend from the running total at each request, and label the request ALLOW, ALERT or HARD_STOP.

    Elapsed time is clamped to at least six minutes, so that the day's first request does not inflate the projection.
    """
    requests = load(spark, data_dir, "assistant_requests")
    request_costs = project(
        requests,
        "request_id",
        "requested_at",
        "cost_sgd",
        request_date=truncate_to_day("requested_at"),
    )
    running_totals = with_running_totals(
        request_costs,
        ["request_date"],
        ["requested_at", "request_id"],
        queries_today=F.lit(1),
        spend_today_sgd="cost_sgd",
    )
    elapsed_seconds = integer_divide(
        micros_between(start_of_day("request_date"), "requested_at"), 10**6
    )
    projected_spend = (
        F.col("spend_today_sgd") * 24 / F.greatest(elapsed_seconds / 3600, F.lit(0.1))
    )
    limits = {
        "HARD_STOP": daily_budget_sgd * stop_pct / 100,
        "ALERT": daily_budget_sgd * alert_pct / 100,
    }
    return project(
        running_totals,
        *("request_id", "request_date", "queries_today", "spend_today_sgd"),
        projected_daily_sgd=projected_spend,
        action=first_matching_label(
            {
                action: F.round(projected_spend, 6) >= limit
                for action, limit in limits.items()
            },
            "ALLOW",
        ),
    )


def conversation_token_budget(
    spark: SparkSession,
    data_dir: str,
    *,
    overhead_tokens: int = 2000,
    context_limit: int = 128_000,
    usd_per_million: float = 2.50,
) -> DataFrame:
    """Estimate cumulative context window usage and input cost for each conversation turn.

    `overhead_tokens` covers the instructions and retrieved chunks that are sent with every turn.
    """
    messages = load(spark, data_dir, "conversations").filter(all_not_null("turn"))
    turns = summarise(
        messages,
        "conv_id",
        "turn",
        turn_tokens=F.sum(
            F.ceil(fill_null(F.length("text"), 0) / CHARACTERS_PER_TOKEN)
        ),
    )
    cumulative_tokens = F.col("spoken") + overhead_tokens
    context_share = cumulative_tokens / context_limit
    return project(
        with_running_totals(turns, ["conv_id"], ["turn"], spoken="turn_tokens"),
        *turns.columns,
        cumulative_tokens=cumulative_tokens,
        context_share=context_share,
        input_cost_usd=cumulative_tokens * usd_per_million / 1e6,
        quality_risk=first_matching_label(
            {"HIGH": context_share > 0.75, "MEDIUM": context_share > 0.40}, "LOW"
        ),
    )
