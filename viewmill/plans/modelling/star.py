"""The warehouse star schema: four dimensions and a fact table with one row per watch event."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.domain import (
    COUNTRIES,
    DEVICES,
    PLANS,
    REPORTING_DATE,
    attributed_revenue,
)
from viewmill.functions.columns import map_values
from viewmill.functions.timestamps import truncate_to_day, days_until
from viewmill.operators.expectations import Expectation, count_violations
from viewmill.operators.frames import project
from viewmill.plans.modelling.staging import stage_events, stage_movies, stage_users
from viewmill.session import run_concurrently, create_small_df
from viewmill.sources.raw import load, load_many
from viewmill.sources.warehouse import Warehouse

CALENDAR_RANGE = (date(2020, 1, 1), date(2026, 12, 31))
DEVICE_KEYS = {device: key for key, device in enumerate(DEVICES, start=1)}
LONG_FILM_MINUTES = 120

USER_TESTS = (
    Expectation("user_id_not_null", "not_null", "user_id"),
    Expectation("user_id_unique", "unique", "user_id"),
    Expectation("email_not_null", "not_null", "email"),
    Expectation("email_unique", "unique", "email"),
    Expectation("plan_accepted", "in_set", "plan", PLANS),
    Expectation("country_accepted", "in_set", "country", COUNTRIES),
)
FACT_TESTS = (
    Expectation("event_id_not_null", "not_null", "event_id"),
    Expectation("event_id_unique", "unique", "event_id"),
    *[
        Expectation(f"{dimension}_found", "not_null", f"{dimension}_key")
        for dimension in ("user", "movie", "date", "device")
    ],
)


def surrogate_key(natural_key: str) -> Column:
    """Hash the natural key into a surrogate key that needs no global sort and is stable across rebuilds."""
    return F.md5(F.col(natural_key).cast("string"))


def build_user_dimension(
    staged_users: DataFrame, as_of: date | str = REPORTING_DATE
) -> DataFrame:
    """Add a surrogate key and tenure in days to the staged users."""
    return staged_users.select(
        "user_id",
        surrogate_key("user_id").alias("user_key"),
        "user_name",
        "email",
        "country",
        "language_pref",
        "plan",
        "monthly_revenue_sgd",
        "signup_date",
        days_until("signup_date", as_of).alias("tenure_days"),
        "is_churned",
    )


def build_movie_dimension(staged_movies: DataFrame) -> DataFrame:
    """Add a surrogate key and a long-film flag to the staged movies."""
    return project(
        staged_movies,
        "*",
        movie_key=surrogate_key("movie_id"),
        is_long_film=F.col("runtime_min") >= LONG_FILM_MINUTES,
    )


def build_date_dimension(
    spark: SparkSession, date_range: tuple[date, date] = CALENDAR_RANGE
) -> DataFrame:
    """Generate one row per day, with `date_key` starting at 1. Weeks are ISO weeks and Monday is weekday 1."""
    start, end = date_range
    keys = spark.range(1, (end - start).days + 2, numPartitions=1).select(
        F.col("id").cast("int").alias("date_key")
    )
    return project(
        keys.withColumn("full_date", F.date_add(F.lit(start), F.col("date_key") - 1)),
        "*",
        year=F.year("full_date"),
        quarter=F.quarter("full_date"),
        month=F.month("full_date"),
        iso_week=F.weekofyear("full_date"),
        weekday=F.weekday("full_date") + 1,
        is_weekend=F.weekday("full_date") >= 5,
    )


def build_viewing_fact(
    staged_events: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    date_range: tuple[date, date] = CALENDAR_RANGE,
) -> DataFrame:
    """Return events with dimension keys and attributed revenue. Unmatched rows are kept with a null key.

    Date and device keys are computed directly from the event columns, which avoids two joins on the largest table.
    """
    day = truncate_to_day("watch_started")
    events_with_keys = staged_events.join(
        users.select("user_id", "user_key", "plan"), "user_id", "left"
    ).join(movies.select("movie_id", "movie_key"), "movie_id", "left")
    return project(
        events_with_keys,
        "event_id",
        "user_key",
        "movie_key",
        date_key=F.when(
            day.between(*date_range), F.datediff(day, F.lit(date_range[0])) + 1
        ),
        device_key=map_values("device", DEVICE_KEYS),
        watch_minutes="watch_minutes",
        completed_flag="completed",
        event_country="country",
        revenue_attributed_sgd=attributed_revenue("plan", "completed").cast("double"),
    )


def user_dimension_build(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    as_of: date | str = REPORTING_DATE,
) -> DataFrame:
    """Publish staged users and the user dimension, and report how many rows fail each data quality test."""
    store = Warehouse(spark, warehouse)
    staged_users = store.publish(
        "stg_users", stage_users(load(spark, data_dir, "users"))
    )
    dim_user = store.publish("dim_user", build_user_dimension(staged_users, as_of))
    store.report("dim_user_tests", count_violations(dim_user, USER_TESTS))
    return dim_user


def star_schema_build(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    as_of: date | str = REPORTING_DATE,
) -> DataFrame:
    """Rebuild the star schema from the raw tables, run data quality tests on the fact table and return it."""
    store = Warehouse(spark, warehouse)
    events, users, movies = load_many(
        spark, data_dir, "watch_events", "users", "movies"
    )
    dimensions = {
        "dim_user": build_user_dimension(stage_users(users), as_of),
        "dim_movie": build_movie_dimension(stage_movies(movies)),
        "dim_date": build_date_dimension(spark),
        "dim_device": create_small_df(
            spark, DEVICE_KEYS.items(), "device string, device_key int"
        ).coalesce(1),
    }
    dim_user, dim_movie, *_ = run_concurrently(
        spark, [partial(store.publish, name, df) for name, df in dimensions.items()]
    )
    fact = store.publish(
        "fact_watch_events",
        build_viewing_fact(stage_events(events), dim_user, dim_movie),
    )
    store.report("fact_watch_events_tests", count_violations(fact, FACT_TESTS))
    return fact
