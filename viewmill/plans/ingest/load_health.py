"""Volume and freshness alerts for daily loads."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewmill.errors import DataValidationError
from viewmill.functions.columns import (
    ColumnOrName,
    as_column,
    first_matching_label,
    all_not_null,
    safe_divide,
)
from viewmill.functions.timestamps import (
    HOUR,
    truncate_to_day,
    elapsed_time,
    start_of_day,
    timestamp_literal,
)
from viewmill.operators.frames import project, summarise
from viewmill.sources.raw import load
from viewmill.sources.storage import materialize
from viewmill.sources.warehouse import Warehouse

# Each day's data is loaded at 02:00 the following day.
NIGHTLY_RUN_OFFSET = timedelta(days=1, hours=2)
EXPECTED_INTERVAL_HOURS = 25
HISTORY_DAYS = 7
ANOMALY_Z_THRESHOLD = 2
SEVERE_DROP_Z_THRESHOLD = -10


def freshness(age: ColumnOrName, threshold: Column | float) -> Column:
    """Classify data age: ok up to the threshold, late up to twice the threshold, otherwise critical."""
    return first_matching_label(
        {"ok": as_column(age) <= threshold, "late": as_column(age) <= threshold * 2.0},
        "critical",
    )


def compute_daily_health(
    df: DataFrame, source_col: str, time_col: str, end_date: date | str | None = None
) -> DataFrame:
    """Compute daily volume, freshness and alert severity for each source.

    Covers each source's first event date through `end_date`, or through its last event date if omitted.
    Missing dates get a row count of 0. Window functions run over daily aggregates rather than raw events.
    """
    dated_df = df.filter(all_not_null(time_col)).withColumn(
        "event_date", truncate_to_day(time_col)
    )
    last_day = (
        truncate_to_day(timestamp_literal(end_date))
        if end_date
        else F.col("event_date")
    )
    daily_counts = materialize(
        summarise(
            dated_df.filter(F.col("event_date") <= last_day),
            source_col,
            "event_date",
            rows=F.count("*"),
            latest=F.max(time_col),
        )
    )
    date_window = Window.partitionBy(source_col).orderBy("event_date")
    gap_end_date = F.coalesce(
        F.date_sub(F.lead("event_date").over(date_window), 1), last_day
    )
    gap_filled_counts = (
        daily_counts.withColumn("quiet_until", gap_end_date)
        .select(
            source_col,
            "rows",
            "latest",
            F.posexplode(F.sequence("event_date", "quiet_until")).alias(
                "age", "event_date"
            ),
        )
        .withColumn("row_count", F.when(F.col("age") == 0, F.col("rows")).otherwise(0))
    )
    history_window = date_window.rowsBetween(-HISTORY_DAYS, -1)
    history_mean = F.avg("row_count").over(history_window)
    daily_metrics = project(
        gap_filled_counts,
        source_col,
        "event_date",
        "row_count",
        history_mean=history_mean,
        z_score=F.round(
            safe_divide(
                F.col("row_count") - history_mean,
                F.stddev_samp("row_count").over(history_window),
                0,
            ),
            6,
        ),
        elapsed_hours=elapsed_time(
            "latest", start_of_day("event_date") + F.lit(NIGHTLY_RUN_OFFSET), HOUR
        ),
    )
    is_anomaly = F.abs("z_score") > ANOMALY_Z_THRESHOLD
    freshness_status = freshness("elapsed_hours", EXPECTED_INTERVAL_HOURS)
    severity = first_matching_label(
        {
            "P1": (freshness_status == "critical")
            | (F.col("z_score") < SEVERE_DROP_Z_THRESHOLD),
            "P2": (freshness_status == "late") | is_anomaly,
        },
        "P3",
    )
    return project(
        daily_metrics,
        *daily_metrics.columns[:-1],
        volume_anomaly=is_anomaly,
        elapsed_hours="elapsed_hours",
        freshness=freshness_status,
        severity=severity,
    )


def load_health_monitor(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    day: date | str | None = None,
) -> DataFrame:
    """Check daily freshness, compare event volume with the previous week, and store P1 and P2 alerts.

    If `day` is set, checks only that day and raises `DataValidationError` if it is P1 or no events exist up to
    that day. Stored alerts for days outside the run are left unchanged.
    """
    events = load(spark, data_dir, "watch_events").withColumn(
        "source", F.lit("watch_events")
    )
    health = compute_daily_health(events, "source", "watch_started", day).drop("source")
    health = materialize(
        health.filter(F.col("event_date") == truncate_to_day(timestamp_literal(day)))
        if day
        else health
    )
    alerts_table = Warehouse(spark, warehouse).table("load_alerts")
    alerts_table.replace_keys(
        health.select("event_date"), health.filter(F.col("severity") != "P3")
    )
    if day:
        health_row = health.first()
        if health_row is None or health_row.severity == "P1":
            raise DataValidationError(
                f"P1 for the load of {day}: {health_row or 'no events so far'}"
            )
    return health
