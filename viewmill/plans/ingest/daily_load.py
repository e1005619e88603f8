"""The nightly load of viewing events, for one day or as a backfill."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.domain import COUNTRIES, DEVICES, MAX_SESSION_MINUTES, session_bucket
from viewmill.errors import DataValidationError
from viewmill.functions.columns import (
    first_matching_label,
    fill_null,
    percent,
    all_not_null,
)
from viewmill.functions.timestamps import truncate_to_day, timestamp_literal
from viewmill.operators.expectations import Expectation, failures_by_group
from viewmill.operators.frames import project, summarise, collect_aggregates
from viewmill.session import create_small_df
from viewmill.sources.files import read_csv
from viewmill.sources.raw import SCHEMAS
from viewmill.sources.storage import stage
from viewmill.sources.warehouse import Warehouse

DAILY_CHECKS = (
    Expectation("event_id_null", "not_null", "event_id"),
    Expectation("event_id_repeated", "unique", "event_id"),
    Expectation("user_id_null", "not_null", "user_id"),
    Expectation(
        "watch_minutes",
        "between",
        "watch_minutes",
        min=1,
        max=MAX_SESSION_MINUTES,
        nulls="fail",
    ),
    Expectation("device", "in_set", "device", DEVICES, nulls="fail"),
    Expectation("country", "in_set", "country", COUNTRIES, nulls="fail"),
)


def load_event_files(
    spark: SparkSession,
    csv_path: str,
    warehouse: str | None = None,
    *,
    day: date | str | None = None,
    until: date | str | None = None,
    strict: bool = False,
    quoted_line_breaks: bool = False,
) -> DataFrame:
    """Load a CSV extract for a single `day`, the inclusive range from `day` to `until`, or all dates.

    Returns one row per day. With `strict`, days that fail validation raise `DataValidationError` after the valid days
    have loaded. Events contain no free text, so large files can be split across tasks. Set `quoted_line_breaks` for
    feeds with multiline fields; this makes the files non-splittable.
    """
    date_range = (
        (date.fromisoformat(str(day)), date.fromisoformat(str(until or day)))
        if day
        else None
    )
    if (until and not day) or (date_range and date_range[0] > date_range[1]):
        raise ValueError("until needs a day that is not later")
    events = read_csv(
        spark, csv_path, SCHEMAS["watch_events"], quoted_line_breaks=quoted_line_breaks
    )
    load_summary = load_days(events, Warehouse(spark, warehouse), date_range)
    if strict:
        blocked_days = (
            load_summary.filter(F.col("status") == "blocked")
            .select("event_date", "failed_checks")
            .collect()
        )
        if blocked_days:
            raise DataValidationError(
                "Blocked days: "
                + "; ".join(
                    f"{event_date} ({failed_checks})"
                    for event_date, failed_checks in blocked_days
                )
            )
    return load_summary


def load_days(
    events: DataFrame, store: Warehouse, date_range: tuple[date, date] | None = None
) -> DataFrame:
    """Stage, validate and publish a date range in a single pass and a single commit.

    Partitions for days that fail validation are left unchanged. All other partitions in the range are overwritten,
    or cleared if they no longer have source rows, so reruns and restarts neither lose nor duplicate rows. Files in
    partitions outside the range are never listed.
    """
    dated_events = events.withColumn("event_date", truncate_to_day("watch_started"))
    in_range = (
        F.col("event_date").between(*date_range)
        if date_range
        else all_not_null("event_date")
    )
    staged_events = store.publish("staged_watch_events", dated_events.filter(in_range))

    validation_results = stage(_validate_days(staged_events))
    blocked_day = F.when(
        F.col("status") == "blocked", F.struct("event_date", "failed_checks")
    )
    validation_summary = collect_aggregates(
        validation_results,
        first=F.min("event_date"),
        last=F.max("event_date"),
        blocked=F.collect_list(blocked_day),
    )
    start_date, end_date = date_range or (
        validation_summary["first"],
        validation_summary["last"],
    )
    day_count = (end_date - start_date).days + 1 if start_date else 0

    valid_events = staged_events.join(
        validation_results.filter(F.col("status") == "loaded"),
        "event_date",
        "left_semi",
    ).withColumns(
        {
            "session_bucket": session_bucket("watch_minutes"),
            "loaded_at": timestamp_literal(datetime.now(UTC).replace(tzinfo=None)),
        }
    )
    table = store.table("daily_watch_events")
    existing_partitions = project(
        create_small_df(store.spark, zip(table.partitions()), "day string"),
        event_date=truncate_to_day("day"),
    )
    stale_partitions = existing_partitions.filter(
        F.col("event_date").between(start_date, end_date)
    ).join(validation_results, "event_date", "left_anti")
    table.replace_partitions(
        valid_events,
        "event_date",
        cleared=[row.event_date for row in stale_partitions.collect()],
    )
    failures = dict(
        sorted(
            (str(row["event_date"]), row["failed_checks"])
            for row in validation_summary["blocked"]
        )
    )
    store.report("daily_load", {"days": day_count, "failed_days": failures})

    session_counts = {
        f"{name}_sessions": F.count_if(F.col("session_bucket") == name)
        for name in ("short", "medium", "long")
    }
    daily_metrics = summarise(
        valid_events,
        "event_date",
        loaded_rows=F.count("*"),
        unique_users=F.count_distinct("user_id"),
        avg_minutes=F.avg("watch_minutes"),
        completion_pct=percent(F.count_if("completed"), F.count("*")),
        **session_counts,
    )
    daily_status = _fill_missing_days(validation_results, start_date, day_count)
    return daily_status.join(daily_metrics, "event_date", "left").fillna(
        0, ["loaded_rows", "unique_users", *session_counts]
    )


def _validate_days(staged_events: DataFrame) -> DataFrame:
    """Return the status, failed checks and row count for each day that has rows."""
    return project(
        failures_by_group(staged_events, DAILY_CHECKS, ["event_date"]),
        "event_date",
        status=first_matching_label({"blocked": F.size("failed") > 0}, "loaded"),
        failed_checks=F.concat_ws(",", "failed"),
        extracted_rows="total_rows",
    )


def _fill_missing_days(
    validation_results: DataFrame, start_date: date | None, day_count: int
) -> DataFrame:
    """Join validation results to a date spine beginning at `start_date`, marking days without rows as empty."""
    offsets = validation_results.sparkSession.range(day_count)
    date_spine = project(
        offsets,
        event_date=F.date_add(F.lit(start_date).cast("date"), F.col("id").cast("int")),
    )
    return project(
        date_spine.join(validation_results, "event_date", "left"),
        "event_date",
        status=fill_null("status", "empty"),
        failed_checks=fill_null("failed_checks", ""),
        extracted_rows=fill_null("extracted_rows", 0),
    )
