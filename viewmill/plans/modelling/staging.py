"""Staging models that clean each raw table, producing one output row per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmill.domain import plan_price, clean_watch_minutes
from viewmill.functions.columns import first_matching_label
from viewmill.operators.frames import project


def stage_users(users: DataFrame) -> DataFrame:
    """Normalise text columns and add the plan price. Unknown values are left for data quality tests to report."""
    plan = F.initcap(F.trim("plan"))
    return project(
        users,
        "user_id",
        user_name=F.trim("name"),
        email=F.lower(F.trim("email")),
        country=F.upper(F.trim("country")),
        language_pref=F.lower(F.trim("language_pref")),
        plan=plan,
        monthly_revenue_sgd=plan_price(plan).cast("double"),
        signup_date="signup_date",
        is_churned="churned",
    )


def stage_movies(movies: DataFrame) -> DataFrame:
    """Normalise text columns and derive `era` from the release year."""
    year = F.col("release_year")
    return project(
        movies,
        "movie_id",
        title=F.trim("title"),
        original_lang=F.lower(F.trim("original_lang")),
        genre=F.initcap(F.trim("genre")),
        release_year=year,
        runtime_min="runtime_min",
        era=first_matching_label(
            {
                "classic": year < 2000,
                "modern": year <= 2015,
                "contemporary": year > 2015,
            }
        ),
    )


def stage_events(events: DataFrame) -> DataFrame:
    """Clamp `watch_minutes` and normalise `device` and `country`."""
    return project(
        events,
        "event_id",
        "user_id",
        "movie_id",
        "watch_started",
        watch_minutes=clean_watch_minutes("watch_minutes"),
        completed="completed",
        device=F.trim("device"),
        country=F.upper("country"),
    )
