"""The per-user feature table, built from the raw tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.functions.columns import fill_null
from viewmill.functions.timestamps import days_until
from viewmill.operators.frames import project, summarise
from viewmill.sources.raw import load_many
from viewmill.sources.warehouse import Warehouse

FEATURE_DATE = date(2026, 6, 1)
DAYS_PER_MONTH = 30.44


def user_features(
    users: DataFrame,
    events: DataFrame,
    tickets: DataFrame,
    as_of: date | str = FEATURE_DATE,
) -> DataFrame:
    """Build one feature row per user. Each fact table is aggregated before the join to avoid fan-out."""
    watch_stats = summarise(events, "user_id", watch_minutes_avg=F.avg("watch_minutes"))
    ticket_counts = summarise(tickets, "user_id", tickets=F.count("*"))
    return project(
        users.join(watch_stats, "user_id", "left").join(
            ticket_counts, "user_id", "left"
        ),
        "user_id",
        "plan",
        "country",
        "signup_date",
        tenure_months=F.round(days_until("signup_date", as_of) / DAYS_PER_MONTH, 1),
        watch_minutes_avg="watch_minutes_avg",
        support_tickets=fill_null("tickets", 0),
        churned="churned",
    )


def load_user_features(
    spark: SparkSession, data_dir: str, as_of: date | str = FEATURE_DATE
) -> DataFrame:
    """Build `user_features` from the raw tables in `data_dir`."""
    return user_features(
        *load_many(spark, data_dir, "users", "watch_events", "support_tickets"), as_of
    )


def user_feature_table(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    as_of: date | str = FEATURE_DATE,
) -> DataFrame:
    """Publish each user's tenure, mean session length and ticket count for churn modelling."""
    return Warehouse(spark, warehouse).publish(
        "user_features", load_user_features(spark, data_dir, as_of).drop("signup_date")
    )
