"""Warehouse cost attribution and incident reporting."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewmill.functions.columns import (
    ColumnOrName,
    any_of,
    first_matching_label,
    is_true,
    fill_null,
    fill_unknown,
    percent,
    all_not_null,
    safe_divide,
)
from viewmill.functions.timestamps import elapsed_time, truncate_to_month
from viewmill.operators.frames import named, project, summarise
from viewmill.sources.raw import load

USD_PER_TIB = 5.0
PAGING_SEVERITIES = ("SEV1", "SEV2")


def scan_cost(scanned_bytes: ColumnOrName, usd_per_tib: float = USD_PER_TIB) -> Column:
    """Return the on-demand cost in USD of scanning `scanned_bytes`."""
    return fill_null(scanned_bytes, 0).cast("double") * usd_per_tib / 1024**4


def warehouse_cost_attribution(
    spark: SparkSession,
    data_dir: str,
    *,
    usd_per_tib: float = USD_PER_TIB,
    monthly_budget_usd: float = 150.0,
) -> DataFrame:
    """Attribute monthly scan costs to teams and jobs, with month-over-month change and budget status."""
    monthly_costs = summarise(
        load(spark, data_dir, "query_log"),
        *named(
            team=fill_null("team", "untagged"),
            job=fill_null("job", "untagged"),
            month_start=truncate_to_month("started_at"),
        ),
        queries=F.count("*"),
        cost_usd=scan_cost(
            F.sum(F.col("bytes_scanned").cast("decimal(28,0)")), usd_per_tib
        ),
    )
    job_window = Window.partitionBy("team", "job").orderBy("month_start")
    cost = F.col("cost_usd")
    prev_cost = F.when(
        F.lag("month_start").over(job_window) == F.add_months("month_start", -1),
        F.lag(cost).over(job_window),
    )
    status = first_matching_label(
        {"ok": cost < 0.8 * monthly_budget_usd, "warning": cost <= monthly_budget_usd},
        "over_budget",
    )
    return project(
        monthly_costs,
        "*",
        previous_cost_usd=prev_cost,
        change_pct=percent(cost - prev_cost, prev_cost),
        budget_status=status,
    )


def costly_query_flags(
    spark: SparkSession, data_dir: str, *, usd_per_tib: float = USD_PER_TIB
) -> DataFrame:
    """Flag queries that scan most of an unpartitioned table, have poor partition pruning or select every column."""
    scan_ratio = safe_divide(
        "bytes_scanned", F.when(F.col("table_bytes") > 0, F.col("table_bytes")), 0
    )
    flags = {
        "unpartitioned_scan": is_true(~F.col("is_partitioned") & (scan_ratio > 0.5)),
        "poor_pruning": is_true(F.col("is_partitioned") & (scan_ratio > 0.3)),
        "all_columns": is_true(F.col("columns_selected") == F.col("total_columns")),
    }
    flagged_queries = load(spark, data_dir, "query_log").filter(any_of(flags.values()))
    return project(
        flagged_queries,
        "query_id",
        "source_table",
        scan_ratio=scan_ratio,
        **flags,
        cost_usd=scan_cost("bytes_scanned", usd_per_tib),
    )


def incident_severity() -> Column:
    """Classify an incident as SEV1 to SEV4 by users affected, revenue impact, workaround availability and data loss."""
    has_revenue_impact = is_true("revenue_impact")
    has_no_workaround = ~is_true("workaround_exists")
    users_affected_pct = fill_null("users_affected_pct", 0)
    return first_matching_label(
        {
            "SEV1": is_true("data_loss") | (has_revenue_impact & has_no_workaround),
            "SEV2": has_revenue_impact | (users_affected_pct >= 10),
            "SEV3": (users_affected_pct >= 1) | has_no_workaround,
        },
        "SEV4",
    )


def incident_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incident counts, pages and durations by root cause, on-call rotation and severity."""
    incidents = (
        load(spark, data_dir, "query_log")
        .filter(all_not_null("incident"))
        .select("incident.*")
    )
    duration_minutes = fill_null(
        F.floor(
            elapsed_time(
                F.array_min("action_times"),
                F.array_max("action_times"),
                timedelta(minutes=1),
            )
        ),
        0,
    )
    return summarise(
        incidents.withColumn("severity", incident_severity()),
        fill_unknown("root_cause"),
        fill_unknown("on_call"),
        "severity",
        incidents=F.count("*"),
        pages=F.count_if(F.col("severity").isin(*PAGING_SEVERITIES)),
        total_hours=F.sum(duration_minutes) / 60,
        longest_minutes=F.max(duration_minutes),
    )


def incident_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a post-mortem timeline of each incident's actions, with whole minutes elapsed since the first action."""
    incidents = (
        load(spark, data_dir, "query_log")
        .filter(all_not_null("incident"))
        .select("query_id", "incident.*")
    )
    classified_incidents = project(
        incidents,
        "query_id",
        "action_times",
        severity=incident_severity(),
        began=F.array_min("action_times"),
    )
    actions = classified_incidents.select(
        "*",
        F.posexplode(F.sort_array(F.array_compact("action_times"))).alias(
            "index", "acted_at"
        ),
    )
    return project(
        actions,
        "query_id",
        "severity",
        step=F.col("index") + 1,
        acted_at="acted_at",
        elapsed_minutes=F.floor(
            elapsed_time("began", "acted_at", timedelta(minutes=1))
        ),
    )
