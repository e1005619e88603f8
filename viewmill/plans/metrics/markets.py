"""Comparisons between countries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewmill.domain import PLANS, attributed_revenue, has_valid_minutes
from viewmill.functions.columns import (
    map_values,
    fill_null,
    fill_unknown,
    all_not_null,
    safe_divide,
)
from viewmill.functions.timestamps import truncate_to_day, timestamp_literal
from viewmill.operators.frames import named, project, summarise
from viewmill.operators.ordering import top_k_per_group
from viewmill.operators.reshaping import mode_per_group, value_counts
from viewmill.plans.modelling.staging import stage_users
from viewmill.sources.raw import load, load_many, run_sql

COUNTRY_NAMES = {
    "SG": "Singapore",
    "MY": "Malaysia",
    "ID": "Indonesia",
    "PH": "Philippines",
    "TH": "Thailand",
    "VN": "Vietnam",
    "IN": "India",
}

# Customer priority segment for each plan.
PLAN_PRIORITIES = {"Premium": "VIP", "Basic": "Core", "Free": "Free Tier"}

LEADING_MARKETS_SQL = """
    WITH viewers AS (
        SELECT country, user_id, count(*) AS views, sum(watch_minutes) AS minutes
        FROM {watch_events}
        WHERE country IS NOT NULL AND watch_minutes BETWEEN 1 AND 300
        GROUP BY country, user_id
    ), markets AS (
        SELECT v.country, sum(views) AS sessions, count(*) AS viewers, sum(minutes) AS minutes
        FROM viewers v JOIN {users} u ON u.user_id = v.user_id
        WHERE NOT churned
        GROUP BY v.country
        HAVING sum(views) >= :min_sessions
    ), compared AS (
        SELECT country, sessions, viewers, minutes / sessions AS avg_minutes,
               (SELECT sum(minutes) / sum(sessions) FROM markets) AS benchmark_minutes
        FROM markets
    )
    SELECT * FROM compared WHERE avg_minutes > benchmark_minutes
"""


def above_average_markets(
    spark: SparkSession, data_dir: str, *, min_sessions: int = 30
) -> DataFrame:
    """Return countries whose active users have at least `min_sessions` sessions and above-average session length."""
    return run_sql(spark, data_dir, LEADING_MARKETS_SQL, min_sessions=min_sessions)


def subscriber_priority_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    plan_priorities: Mapping[str, str] = PLAN_PRIORITIES,
    churned_label: str = "Lost",
) -> DataFrame:
    """Count users by market name and priority segment: Lost, VIP, Core or Free Tier.

    Whitespace and case are normalised first. Unrecognised markets and plans are counted as unknown.
    """
    segmented_users = project(
        stage_users(load(spark, data_dir, "users")),
        market=map_values("country", COUNTRY_NAMES, "unknown"),
        priority=F.when(F.col("is_churned"), churned_label).otherwise(
            map_values("plan", plan_priorities, "unknown")
        ),
    )
    return value_counts(segmented_users, "market", "priority").withColumnRenamed(
        "count", "users"
    )


def country_plan_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot session count, mean watch minutes and completion rate by plan, with one row per country."""
    events, users = load_many(spark, data_dir, "watch_events", "users")
    completed_flag = F.col("completed").cast("int")
    user_stats = summarise(
        events,
        "user_id",
        "country",
        views=F.count("*"),
        timed=F.count("watch_minutes"),
        minutes=F.sum("watch_minutes"),
        judged=F.count(completed_flag),
        finished=F.sum(completed_flag),
    )
    stats_with_tier = user_stats.join(
        project(
            users.filter(F.col("plan").isin(*PLANS)), "user_id", tier=F.lower("plan")
        ),
        "user_id",
    )
    tiers = [plan.lower() for plan in PLANS]
    measures = named(
        sessions=F.sum("views"),
        avg_minutes=safe_divide(F.sum("minutes"), F.sum("timed")),
        completion_rate=safe_divide(F.sum("finished"), F.sum("judged")),
    )
    return (
        stats_with_tier.groupBy(fill_unknown("country"))
        .pivot("tier", tiers)
        .agg(*measures)
        .fillna(0, [f"{tier}_sessions" for tier in tiers])
    )


def quarterly_revenue_grid(
    spark: SparkSession, data_dir: str, *, year: int = 2024
) -> DataFrame:
    """Compute each country's attributed revenue and quarter-over-quarter change for all four quarters of a year."""
    events, users = load_many(spark, data_dir, "watch_events", "users")
    started_at = F.col("watch_started")
    year_events = events.filter(
        (started_at >= timestamp_literal(f"{year}-01-01"))
        & (started_at < timestamp_literal(f"{year + 1}-01-01"))
    )
    quarter = F.concat(F.lit("Q"), F.quarter(truncate_to_day(started_at))).alias(
        "quarter"
    )
    quarters = ["Q1", "Q2", "Q3", "Q4"]
    pivoted_revenue = (
        summarise(year_events, "user_id", "completed", quarter, views=F.count("*"))
        .join(users, "user_id")
        .groupBy(fill_unknown("country"))
        .pivot("quarter", quarters)
        .agg(F.sum(attributed_revenue("plan", "completed") * F.col("views")))
    )
    revenue = fill_null("revenue", 0)
    return project(
        pivoted_revenue.unpivot("country", quarters, "quarter", "revenue"),
        "country",
        "quarter",
        revenue_sgd=revenue.cast("double"),
        change_sgd=(
            revenue
            - F.lag(revenue).over(Window.partitionBy("country").orderBy("quarter"))
        ).cast("double"),
    )


def country_session_extremes(
    spark: SparkSession, data_dir: str, *, top_k: int = 2
) -> DataFrame:
    """Summarise valid sessions by country: total minutes of the `top_k` longest, length range and most used device."""
    sessions = (
        load(spark, data_dir, "watch_events")
        .filter(has_valid_minutes())
        .select(fill_unknown("country"), "device", "watch_minutes")
    )
    longest_sessions = top_k_per_group(
        sessions, ["country"], [F.desc("watch_minutes")], top_k, "place"
    )
    return (
        summarise(longest_sessions, "country", longest_minutes=F.sum("watch_minutes"))
        .join(
            summarise(
                sessions,
                "country",
                minutes_range=F.max("watch_minutes") - F.min("watch_minutes"),
            ),
            "country",
        )
        .join(
            mode_per_group(
                sessions.filter(all_not_null("device")), ["country"], "device"
            ),
            "country",
            "left",
        )
        .withColumnRenamed("device", "usual_device")
    )
