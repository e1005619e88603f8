"""Subscriber and revenue metrics.

Each job pre-aggregates events to one row per user before joining, so high-volume accounts do not cause
join skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.domain import (
    REPORTING_DATE,
    attributed_revenue,
    is_active,
    plan_price,
    clean_watch_minutes,
)
from viewmill.functions.columns import (
    first_matching_label,
    fill_null,
    fill_unknown,
    percent,
    all_not_null,
    safe_divide,
)
from viewmill.functions.timestamps import truncate_to_day, days_until
from viewmill.operators.frames import explode_dimensions, project, summarise
from viewmill.session import run_concurrently
from viewmill.sources.raw import load_many
from viewmill.sources.warehouse import Warehouse

# Minimum days since signup for each tenure band; anything less is "new".
TENURE_BANDS = {"veteran": 730, "loyal": 365, "growing": 180}
LATEST_EVENTS_LIMIT = 20


def compute_subscriber_kpis(users: DataFrame, events: DataFrame) -> DataFrame:
    """Compute user counts, churn, recurring revenue and watch time, overall and by country, plan and signup month."""
    dimensions = {
        "all": F.lit("all"),
        "country": fill_unknown("country"),
        "plan": fill_unknown("plan"),
        "signup_month": fill_null(
            F.substring(F.col("signup_date").cast("string"), 1, 7), "unknown"
        ),
    }
    users_with_minutes = users.join(
        summarise(events, "user_id", minutes=F.sum("watch_minutes")), "user_id", "left"
    )
    revenue = fill_null(F.sum(F.when(is_active(), plan_price("plan"))), 0).cast(
        "double"
    )
    return summarise(
        explode_dimensions(users_with_minutes, dimensions),
        "dimension",
        "member",
        total_users=F.count("*"),
        active_users=F.count_if(is_active()),
        churn_pct=percent(F.count_if("churned"), F.count("*")),
        mrr_sgd=revenue,
        arpu_sgd=safe_divide(revenue, F.count_if(is_active())),
        watch_minutes=fill_null(F.sum("minutes"), 0),
    )


def dashboard_kpis(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    countries: Sequence[str] = (),
    plans: Sequence[str] = (),
    view: str = "dashboard_kpis",
) -> DataFrame:
    """Compute dashboard KPIs, optionally filtered by country and plan, and register them as a temporary view.

    Also publishes the two side panel tables: watch time by genre and the latest events.
    """
    users, events, movies = load_many(
        spark, data_dir, "users", "watch_events", "movies"
    )
    for column, filter_values in (("country", countries), ("plan", plans)):
        if filter_values:
            users = users.filter(F.col(column).isin(*filter_values))
    filtered_events = events.join(users, "user_id", "left_semi")
    title_minutes = summarise(
        filtered_events, "movie_id", minutes=F.sum("watch_minutes")
    ).join(movies, "movie_id", "left")
    latest_events = filtered_events.orderBy(
        F.desc("watch_started"), F.desc("received_at"), "event_id"
    ).limit(LATEST_EVENTS_LIMIT)
    panels = {
        "dashboard_genre_minutes": summarise(
            title_minutes,
            fill_unknown("genre"),
            watch_minutes=fill_null(F.sum("minutes"), 0),
        ),
        "dashboard_latest_events": latest_events.select(
            "event_id",
            "user_id",
            "movie_id",
            "watch_started",
            "watch_minutes",
            "device",
        )
        .join(users.select("user_id", "name", "plan"), "user_id")
        .join(movies.select("movie_id", "title"), "movie_id", "left"),
    }
    store = Warehouse(spark, warehouse)
    run_concurrently(
        spark, [partial(store.publish, name, df) for name, df in panels.items()]
    )
    compute_subscriber_kpis(users, events).createOrReplaceTempView(view)
    return spark.table(view)


def user_activity_mart(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish sessions, minutes, completion rate and distinct movies per active user, with zeros for non-viewers."""
    users, events = load_many(spark, data_dir, "users", "watch_events")
    activity = summarise(
        events,
        "user_id",
        sessions=F.count("*"),
        minutes=F.sum(clean_watch_minutes("watch_minutes")),
        finished=F.count_if("completed"),
        titles=F.count_distinct("movie_id"),
    )
    mart = project(
        users.filter(is_active()).join(activity, "user_id", "left"),
        "user_id",
        "plan",
        country=F.upper("country"),
        monthly_revenue_sgd=plan_price("plan").cast("double"),
        sessions=fill_null("sessions", 0),
        total_minutes=fill_null("minutes", 0),
        completion_pct=percent("finished", "sessions", 0),
        distinct_movies=fill_null("titles", 0),
        is_inactive=F.col("sessions").isNull(),
    )
    return Warehouse(spark, warehouse).publish("user_activity", mart)


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users with no watch events per plan, and compute the monthly revenue lost if they churn."""
    users, events = load_many(spark, data_dir, "users", "watch_events")
    viewers = events.select("user_id").distinct().withColumn("watched", F.lit(True))
    inactive_count = F.count_if(F.col("watched").isNull())
    return summarise(
        users.filter(is_active())
        .join(viewers, "user_id", "left")
        .withColumn("plan", fill_unknown("plan")),
        "plan",
        active_users=F.count("*"),
        inactive_users=inactive_count,
        inactive_pct=percent(inactive_count, F.count("*")),
        revenue_at_risk_sgd=(inactive_count * plan_price("plan")).cast("double"),
    )


def quarterly_arpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report attributed revenue per paying viewer, by country and quarter."""
    events, users = load_many(spark, data_dir, "watch_events", "users")
    user_quarter_stats = summarise(
        events.filter(all_not_null("watch_started")),
        "user_id",
        F.trunc(truncate_to_day("watch_started"), "quarter").alias("quarter"),
        finished=F.count_if("completed"),
    )
    country_quarter_stats = summarise(
        user_quarter_stats.join(users.filter(F.col("plan") != "Free"), "user_id"),
        fill_unknown("country"),
        "quarter",
        viewers=F.count("*"),
        revenue=F.sum(F.col("finished") * attributed_revenue("plan", F.lit(True))).cast(
            "double"
        ),
    )
    return project(
        country_quarter_stats,
        "country",
        period=F.format_string("%d-Q%d", F.year("quarter"), F.quarter("quarter")),
        active_viewers="viewers",
        attributed_revenue_sgd="revenue",
        arpu_sgd=safe_divide("revenue", "viewers"),
    )


def tenure_cohorts(
    spark: SparkSession, data_dir: str, *, as_of: date | str = REPORTING_DATE
) -> DataFrame:
    """Compare the revenue and engagement of active users by tenure band and signup year."""
    users, events = load_many(spark, data_dir, "users", "watch_events")
    user_stats = summarise(
        events,
        "user_id",
        sessions=F.count("*"),
        timed=F.count("watch_minutes"),
        minutes=F.sum("watch_minutes"),
    )
    tenure_days = days_until("signup_date", as_of)
    return summarise(
        users.filter(is_active() & all_not_null("signup_date")).join(
            user_stats, "user_id", "left"
        ),
        first_matching_label(
            {band: tenure_days >= min_days for band, min_days in TENURE_BANDS.items()},
            "new",
        ).alias("tenure_band"),
        F.year("signup_date").alias("signup_year"),
        total_users=F.count("*"),
        monthly_revenue_sgd=F.sum(plan_price("plan")).cast("double"),
        viewers=F.count("sessions"),
        sessions=fill_null(F.sum("sessions"), 0),
        avg_minutes=safe_divide(F.sum("minutes"), F.sum("timed")),
    )
