"""Experiment sizing and analysis, and confounding checks for observational data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.domain import DEVICES, has_valid_minutes
from viewmill.functions.columns import (
    explode_literals,
    is_true,
    fill_null,
    all_not_null,
    safe_divide,
    integer_divide,
)
from viewmill.functions.timestamps import truncate_to_day, timestamp_literal
from viewmill.operators.frames import project, summarise, with_global_aggregates
from viewmill.operators.statistics import (
    chi_square_tests,
    correlations,
    sample_size_per_arm,
    stratified_correlation,
    t_tests,
)
from viewmill.sources.raw import load, load_many


def prompt_ab_test(
    spark: SparkSession,
    data_dir: str,
    *,
    control: str = "v1",
    treatment: str = "v2",
    alpha: float = 0.05,
) -> DataFrame:
    """Test whether a new prompt version changes the assistant's latency, retrieval score, cost or refusals."""
    version = F.col("prompt_version")
    metrics = ["latency_ms", "top_chunk_score", "cost_sgd", "refused"]
    results = t_tests(
        load(spark, data_dir, "assistant_requests"),
        version == control,
        version == treatment,
        metrics,
    )
    return results.withColumn("significant", is_true(F.col("p_value") < alpha))


def experiment_sizing(
    spark: SparkSession, data_dir: str, *, lift_points: Sequence[int] = (3, 5, 10)
) -> DataFrame:
    """Estimate the sample size and days of traffic needed to detect a lift in completion rate, per country."""
    events = load(spark, data_dir, "watch_events").filter(
        all_not_null("country", "watch_started", "completed")
    )
    traffic = summarise(
        events,
        "country",
        sessions=F.count("*"),
        finished=F.count_if("completed"),
        days=F.datediff(
            truncate_to_day(F.max("watch_started")),
            truncate_to_day(F.min("watch_started")),
        )
        + 1,
    )
    sessions = F.col("sessions")
    lift = F.col("lift_points")
    baseline_rate = safe_divide("finished", "sessions")
    is_attainable = F.col("finished") * 100 + lift * sessions <= sessions * 100
    sessions_per_arm = F.when(
        is_attainable, sample_size_per_arm(baseline_rate, baseline_rate + lift / 100)
    )
    return project(
        traffic.withColumn("lift_points", explode_literals(lift_points)),
        "country",
        "lift_points",
        baseline_rate=baseline_rate,
        daily_sessions=safe_divide(sessions, "days"),
        sessions_per_arm=sessions_per_arm,
        days_needed=integer_divide(
            2 * sessions_per_arm * F.col("days") + sessions - 1, sessions
        ),
    )


def ticket_churn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn and support contact probabilities per plan, and check ticket counts for Poisson-like dispersion."""
    users, tickets = load_many(spark, data_dir, "users", "support_tickets")
    accounts = users.filter(all_not_null("plan", "churned")).join(
        tickets.groupBy("user_id").count(), "user_id", "left"
    )
    ticket_count = fill_null("count", 0)
    churned = F.col("churned")
    contacted = ticket_count > 0

    def probability(event: Column, given: Column | bool = True) -> Column:
        return F.avg(F.when(F.lit(given), event.cast("int")))

    return summarise(
        accounts,
        "plan",
        total_users=F.count("*"),
        churn_rate=probability(churned),
        contact_rate=probability(contacted),
        joint_rate=probability(churned & contacted),
        churn_given_contact=probability(churned, contacted),
        churn_given_no_contact=probability(churned, ~contacted),
        contact_given_churn=probability(contacted, churned),
        mean_tickets=F.avg(ticket_count),
        ticket_variance=F.var_samp(ticket_count),
        poisson_like=F.round(F.abs(F.avg(ticket_count) - F.var_samp(ticket_count)), 12)
        < 1,
    )


def completion_simpson_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for Simpson's paradox: whether the Premium vs Basic completion gap reverses when stratified by device."""
    events, users = load_many(spark, data_dir, "watch_events", "users")
    views = events.filter(all_not_null("completed") & F.col("device").isin(*DEVICES))
    user_device_counts = summarise(
        views,
        "user_id",
        "device",
        sessions=F.count("*"),
        finished=F.count_if("completed"),
    )
    counts_with_plan = user_device_counts.join(
        users.filter(F.col("plan").isin("Premium", "Basic")), "user_id"
    )

    def sum_for_plan(column: str, plan: str) -> Column:
        return F.sum(F.when(F.col("plan") == plan, F.col(column)).otherwise(0))

    premium_rate, basic_rate = (
        safe_divide(sum_for_plan("finished", plan), sum_for_plan("sessions", plan))
        for plan in ("Premium", "Basic")
    )
    strata = summarise(
        counts_with_plan.withColumn(
            "stratum", explode_literals([F.col("device"), "All"])
        ),
        "stratum",
        premium_sessions=sum_for_plan("sessions", "Premium"),
        basic_sessions=sum_for_plan("sessions", "Basic"),
        premium_rate=premium_rate,
        basic_rate=basic_rate,
        gap=premium_rate - basic_rate,
    )
    is_pooled = F.col("stratum") == "All"
    report = with_global_aggregates(
        strata,
        pooled=F.max(F.when(is_pooled, F.col("gap"))),
        gaps=F.collect_list(F.when(~is_pooled, F.col("gap"))),
    )

    def is_reversed(gap: Column) -> Column:
        return is_true(F.signum(gap) * F.signum("pooled") < 0)

    return project(
        report,
        *strata.columns,
        reversed=is_reversed(F.col("gap")),
        paradox=(F.size("gaps") > 0) & F.forall("gaps", is_reversed),
    )


def spend_watch_confounding(
    spark: SparkSession, data_dir: str, *, stratum: str = "plan"
) -> DataFrame:
    """Check whether the correlation between spend and watch time persists or reverses within each stratum."""
    samples = load(spark, data_dir, "churn_samples")
    return stratified_correlation(
        samples, stratum, "monthly_spend_sgd", "watch_minutes_avg"
    )


def rollout_diff_in_diff(
    spark: SparkSession,
    data_dir: str,
    *,
    treated_device: str = "TV",
    rollout_date: date | str = date(2025, 1, 1),
) -> DataFrame:
    """Estimate a player rollout's effect on session length per country, using difference-in-differences.

    The other devices serve as the control group.
    """
    events = load(spark, data_dir, "watch_events").filter(
        all_not_null("country", "watch_started")
        & has_valid_minutes()
        & F.col("device").isin(*DEVICES)
    )
    is_treated = F.col("device") == treated_device
    is_post_rollout = F.col("watch_started") >= timestamp_literal(rollout_date)
    means = {
        f"{arm}_{period}": F.avg(F.when(in_arm & in_period, F.col("watch_minutes")))
        for arm, in_arm in (("treated", is_treated), ("control", ~is_treated))
        for period, in_period in (
            ("before", ~is_post_rollout),
            ("after", is_post_rollout),
        )
    }
    effect = (means["treated_after"] - means["treated_before"]) - (
        means["control_after"] - means["control_before"]
    )
    return summarise(
        events, "country", sessions=F.count("*"), **means, effect=F.round(effect, 9)
    )


def churn_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise associations among churn and its features: Pearson if numeric, chi-square if categorical."""
    samples = load(spark, data_dir, "churn_samples")
    numeric_cols = [
        "churned",
        "days_since_last_watch",
        "monthly_spend_sgd",
        "support_tickets_count",
        "tenure_months",
        "watch_minutes_avg",
    ]
    pearson = correlations(samples, numeric_cols).withColumn(
        "measure", F.lit("pearson")
    )
    cramers_v = chi_square_tests(samples, ["churned", "country", "plan"]).withColumn(
        "measure", F.lit("cramers_v")
    )
    return pearson.unionByName(cramers_v, allowMissingColumns=True).select(
        "column_a",
        "column_b",
        "measure",
        "pair_rows",
        "strength",
        "chi_square",
        "dof",
        "p_value",
    )
