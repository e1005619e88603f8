"""The nine headline metrics of the weekly business review."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.domain import PLANS, PLAN_PRICES, is_active, plan_price
from viewmill.functions.columns import explode_records, fill_null, all_not_null, record
from viewmill.functions.timestamps import timestamp_literal
from viewmill.operators.frames import summarise
from viewmill.sources.raw import load_many
from viewmill.sources.storage import materialize
from viewmill.sources.warehouse import Warehouse

REVENUE_METRIC = "Monthly MRR (S$)"
VIEWERS_METRIC = "Active Viewers"
COMPLETION_METRIC = "Completion Rate (%)"


def _divide_to_one_decimal(numerator: Column, denominator: Column) -> Column:
    """Divide integers and round to one decimal place, using decimal arithmetic so that ties round consistently."""
    return F.round(F.try_divide(numerator.cast("decimal(20,0)"), denominator), 1)


def compute_headline_metrics(
    users: DataFrame,
    events: DataFrame,
    movies: DataFrame,
    prices: Mapping[str, float] = PLAN_PRICES,
) -> DataFrame:
    """Return (`metric_group`, `metric`, `value`) rows. Events are aggregated per user and per title before joining."""
    user_activity = summarise(
        events,
        "user_id",
        sessions=F.count("*"),
        timed=F.count("watch_minutes"),
        minutes=F.sum("watch_minutes"),
        finished=F.count_if("completed"),
    )
    top_title = (
        summarise(events, "movie_id", views=F.count("*"))
        .join(movies, "movie_id")
        .orderBy(F.desc("views"), "movie_id")
        .limit(1)
        .select("title")
    )
    is_paying_without_sessions = (
        is_active() & F.col("plan").isin(*prices) & F.col("sessions").isNull()
    )
    metrics = summarise(
        users.join(user_activity, "user_id", "full"),
        **{plan: F.count_if(is_active() & (F.col("plan") == plan)) for plan in PLANS},
        revenue=F.round(
            fill_null(F.sum(F.when(is_active(), plan_price("plan", prices))), 0), 2
        ),
        viewers=F.count_if(all_not_null("user_id", "sessions")),
        session=_divide_to_one_decimal(F.sum("minutes"), F.sum("timed")),
        completion=_divide_to_one_decimal(F.sum("finished") * 100, F.sum("sessions")),
        idle_payers=F.count_if(is_paying_without_sessions),
    ).withColumn("top_title", top_title.scalar())
    metric_specs = [
        *[("Subscriber Health", f"Active {plan}", plan) for plan in reversed(PLANS)],
        ("Revenue", REVENUE_METRIC, "revenue"),
        ("Engagement", VIEWERS_METRIC, "viewers"),
        ("Engagement", "Avg Session (min)", "session"),
        ("Engagement", COMPLETION_METRIC, "completion"),
        ("Content", "Top Movie", "top_title"),
        ("Risk", "Inactive Paying Users", "idle_payers"),
    ]
    return metrics.select(
        explode_records(
            record(
                metric_group=group,
                metric=metric,
                value=F.col(source_column).cast("string"),
            )
            for group, metric, source_column in metric_specs
        )
    )


def sanity_failures(values: Mapping[str, str | None]) -> list[str]:
    """Return a message for each sanity check that the review's metrics fail."""
    failure_conditions = {
        "revenue is not positive": float(values[REVENUE_METRIC]) <= 0,
        "completion is outside 0 to 100": not 0
        <= float(values[COMPLETION_METRIC] or 0)
        <= 100,
        "there are no viewers": int(values[VIEWERS_METRIC]) == 0,
    }
    return [message for message, failed in failure_conditions.items() if failed]


def weekly_business_review(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    first_day: date | str | None = None,
    last_day: date | str | None = None,
) -> DataFrame:
    """Report subscribers, revenue, engagement, top title and inactive paying users, for all time or a date range."""
    users, events, movies = load_many(
        spark, data_dir, "users", "watch_events", "movies"
    )
    if first_day:
        events = events.filter(F.col("watch_started") >= timestamp_literal(first_day))
    if last_day:
        events = events.filter(
            F.col("watch_started")
            < timestamp_literal(last_day) + F.lit(timedelta(days=1))
        )
    review = materialize(compute_headline_metrics(users, events, movies))
    values = {row.metric: row.value for row in review.collect()}
    Warehouse(spark, warehouse).report(
        "weekly_review", {"metrics": values, "sanity_failures": sanity_failures(values)}
    )
    return review
