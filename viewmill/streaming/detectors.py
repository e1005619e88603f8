"""Streaming jobs that depend on per-key event order.

Rules with small per-user state use Spark's keyed state. Two jobs cannot: alerts with unbounded lateness need the full
history, and rate limiting exists precisely to handle hot keys. These jobs combine each micro-batch with a stored
table, using skew-tolerant operators that also support backfills.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial
from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.functions.columns import explode_literals, fill_null, all_not_null
from viewmill.functions.timestamps import (
    HOUR,
    MICROSECOND,
    epoch_micros,
    from_epoch_micros,
    micros_between,
)
from viewmill.operators.frames import project, summarise, collect_aggregates
from viewmill.operators.joins import lookup_join
from viewmill.operators.ordering import with_running_totals
from viewmill.operators.timeline import throttle_events, with_trailing_sum
from viewmill.sources.storage import materialize
from viewmill.sources.warehouse import Table
from viewmill.streaming.keyed_state import BYTES_PER_BATCH, with_keyed_state
from viewmill.streaming.runner import MicroBatch, Pacing, StreamJob
from viewmill.streaming.viewing_rules import (
    BINGE_MIN_COMPLETIONS,
    BINGE_COOLDOWN_MICROS,
    BINGE_WINDOW_MICROS,
    alert_changes,
    break_notifications,
    first_crossing,
)

BINGE_ALERTS_SCHEMA = "user_id bigint, alert_at timestamp_ntz, completions bigint"
RATE_LIMIT_DECISIONS_SCHEMA = "request_id bigint, client_key string, window_start timestamp_ntz, request_number bigint, allowed boolean"


def stream_still_watching_prompts(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    after_minutes: int = 90,
    check_order: bool = True,
    **pacing: Unpack[Pacing],
) -> DataFrame:
    """Prompt each user once, when cumulative watch time reaches `after_minutes`. State is two counters per user.

    If `check_order` is set, a batch that violates arrival order fails the job; otherwise it is processed as is.
    """
    if after_minutes <= 0:
        raise ValueError("after_minutes must be positive")
    job = StreamJob(spark, data_dir, warehouse, "still_watching_prompts", **pacing)
    prompts = with_keyed_state(
        job.source("watch_events", BYTES_PER_BATCH),
        ["user_id"],
        [fill_null("watch_minutes", 0)],
        partial(first_crossing, threshold=after_minutes),
        memory="minutes bigint, events bigint",
        output="event_id bigint, prompted_at bigint, total_minutes bigint, events_seen bigint",
        check_order=check_order,
    )
    return _run_append_stream(job, prompts, "prompted_at")


def stream_break_notifications(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    lateness_hours: float = 24,
    check_order: bool = True,
    **pacing: Unpack[Pacing],
) -> DataFrame:
    """Emit a break notification when a user's third completion in two hours arrives, at most once per four hours.

    Notifications are append-only. Only events received within `lateness_hours` after their start time count, so state
    holds only recent start times and expires once the user has been idle too long for a late event to need it.
    If `check_order` is set, a batch that violates arrival order fails the job; otherwise it is processed as is.
    """
    job = StreamJob(spark, data_dir, warehouse, "break_notifications", **pacing)
    completions, lateness_micros = _read_on_time_completions(job, lateness_hours)
    notifications = with_keyed_state(
        completions.filter(F.col("watch_started") <= F.col("received_at")),
        ["user_id"],
        [epoch_micros("watch_started")],
        partial(break_notifications, lateness=lateness_micros),
        memory="starts array<bigint>, free_from bigint",
        output="watch_started bigint, event_id bigint, received_at bigint, completions bigint",
        check_order=check_order,
    )
    return _run_append_stream(job, notifications, "watch_started", "received_at")


def _read_on_time_completions(
    job: StreamJob, lateness_hours: float
) -> tuple[DataFrame, int]:
    """Return the completions received within the allowed lateness, and that threshold in microseconds."""
    if lateness_hours < 0:
        raise ValueError("lateness_hours must not be negative")
    lateness_micros = HOUR * lateness_hours // MICROSECOND
    is_on_time = micros_between("watch_started", "received_at") <= lateness_micros
    return (
        job.source("watch_events", BYTES_PER_BATCH).filter(
            F.col("completed") & is_on_time
        ),
        lateness_micros,
    )


def _run_append_stream(job: StreamJob, stream: DataFrame, *time_cols: str) -> DataFrame:
    """Convert `time_cols` from epoch microseconds to timestamps, append to the job's table and return its contents."""
    table = job.store.table(job.name)
    output = stream.withColumns({name: from_epoch_micros(name) for name in time_cols})
    job.run(
        output, lambda batch: table.append(batch.rows, properties=batch.receipt), table
    )
    return table.read(like=output)


def count_completions(events: DataFrame) -> DataFrame:
    """Count completed views (`finished`) per user and start time (`at`, in epoch microseconds)."""
    completions = events.filter(
        F.col("completed") & all_not_null("user_id", "watch_started")
    )
    return summarise(
        completions,
        "user_id",
        epoch_micros("watch_started").alias("at"),
        finished=F.count("*"),
    )


def detect_binges(
    completions: DataFrame, is_judged: Column | str = "true"
) -> DataFrame:
    """Return binge alerts from the output of `count_completions`.

    Only rows matching `is_judged` can trigger an alert, but all rows count towards the trailing window totals.
    """
    totals = with_trailing_sum(
        completions, "user_id", "at", "finished", BINGE_WINDOW_MICROS, "completions"
    )
    candidates = totals.filter(is_judged).filter(
        F.col("completions") >= BINGE_MIN_COMPLETIONS
    )
    candidates = materialize(
        candidates.select("user_id", "at", "completions").distinct()
    )
    alerts = candidates.join(
        throttle_events(candidates, "user_id", "at", BINGE_COOLDOWN_MICROS),
        ["user_id", "at"],
    )
    return project(
        alerts, "user_id", alert_at=from_epoch_micros("at"), completions="completions"
    )


def _recompute_alerts(
    prior_alerts: DataFrame, affected_users: DataFrame, history: DataFrame
) -> DataFrame:
    """Recompute each affected user's alerts from `since` onwards, respecting cooldowns from `prior_alerts`."""
    cooldowns = summarise(
        prior_alerts,
        "user_id",
        paused_until=F.max(epoch_micros("alert_at")) + BINGE_COOLDOWN_MICROS,
    )
    start_times = project(
        affected_users.join(cooldowns, "user_id", "left"),
        "user_id",
        start=F.greatest("since", "paused_until"),
    )
    completions = lookup_join(history, start_times, "user_id", "inner").filter(
        F.col("at") > F.col("start") - BINGE_WINDOW_MICROS
    )
    return detect_binges(completions, is_judged=F.col("at") >= F.col("start"))


def stream_binge_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    lateness_hours: float | None = None,
    **pacing: Unpack[Pacing],
) -> DataFrame:
    """Alert when a user finishes three titles within two hours, at most once per four hours.

    Late events can create, move or retract alerts. By default, lateness is unbounded, which requires a table of all
    completions. If `lateness_hours` is set, events received more than that long after their start time are dropped, and
    only recent completions are kept, in Spark's state store. In that mode, files must land in event arrival order.
    """
    name = "binge_alerts" if lateness_hours is None else "timely_binge_alerts"
    job = StreamJob(spark, data_dir, warehouse, name, **pacing)
    alerts_table = job.store.table(job.name)
    if lateness_hours is None:
        _update_alerts_from_history(job, alerts_table)
    else:
        _update_alerts_from_state(job, alerts_table, lateness_hours)
    return alerts_table.read(like=BINGE_ALERTS_SCHEMA)


def _update_alerts_from_state(
    job: StreamJob, alerts_table: Table, lateness_hours: float
) -> None:
    completions, lateness_micros = _read_on_time_completions(job, lateness_hours)
    changes = with_keyed_state(
        completions,
        ["user_id"],
        [epoch_micros("watch_started")],
        partial(alert_changes, lateness=lateness_micros),
        memory="starts array<bigint>, counts array<bigint>, open_from bigint, free_from bigint",
        output="alert_at bigint, completions bigint",
        check_order=True,
    )

    def process_batch(batch: MicroBatch) -> None:
        batch_changes = materialize(
            batch.rows.withColumn("alert_at", from_epoch_micros("alert_at"))
        )
        upserts = batch_changes.filter(F.col("completions") > 0)
        alerts_table.replace_keys(
            batch_changes.select("alert_at", "user_id"),
            upserts,
            properties=batch.receipt,
        )

    job.run(changes, process_batch, alerts_table)


def _update_alerts_from_history(job: StreamJob, alerts_table: Table) -> None:
    """Recompute alerts from each user's earliest event in each batch, skipping files older than the lookback window."""
    history_table = job.store.table("binge_completions")

    def process_batch(batch: MicroBatch) -> None:
        new_completions = materialize(count_completions(batch.rows))
        if batch.is_new_to(history_table):
            history_table.append(new_completions, properties=batch.receipt)
        affected_users = materialize(
            summarise(new_completions, "user_id", since=F.min("at"))
        )
        cutoff = (
            collect_aggregates(affected_users, earliest=F.min("since"))["earliest"] or 0
        ) - max(BINGE_COOLDOWN_MICROS, BINGE_WINDOW_MICROS)
        recent_history = history_table.read().filter(F.col("at") >= cutoff)
        recent_alerts = alerts_table.read(like=BINGE_ALERTS_SCHEMA).filter(
            F.col("alert_at") >= from_epoch_micros(F.lit(cutoff))
        )
        user_alerts = recent_alerts.join(affected_users, "user_id")
        is_retained = epoch_micros("alert_at") < F.col("since")
        recomputed = materialize(
            _recompute_alerts(
                user_alerts.filter(is_retained), affected_users, recent_history
            )
        )
        alerts_table.replace_keys(
            user_alerts.filter(~is_retained).select("alert_at", "user_id"),
            recomputed,
            properties=batch.receipt,
        )

    job.run(
        job.source("watch_events").select("user_id", "watch_started", "completed"),
        process_batch,
        alerts_table,
    )


def assign_request_numbers(
    requests: DataFrame, open_windows: DataFrame | None, window: timedelta
) -> DataFrame:
    """Assign each request a `window_start` and a `request_number` within that window.

    `open_windows` holds the `window_start` and `requests` count of windows opened by earlier requests.
    """
    window_micros = window // MICROSECOND
    rows = project(
        requests,
        "request_id",
        "client_key",
        at=epoch_micros("requested_at"),
        requests=F.lit(1),
    )
    if open_windows is not None:
        rows = rows.unionByName(
            project(
                open_windows, "client_key", "requests", at=epoch_micros("window_start")
            ),
            allowMissingColumns=True,
        )

    # A window overlaps at most two time buckets of the same length, so the range join can run as an equi-join.
    bucket_start = F.col("at") - F.pmod("at", F.lit(window_micros))
    windows = project(
        throttle_events(rows, "client_key", "at", window_micros),
        "client_key",
        opened="at",
        period=explode_literals([bucket_start, bucket_start + window_micros]),
    )
    windowed = lookup_join(
        rows.withColumn("period", bucket_start),
        windows,
        ["client_key", "period"],
        "inner",
    ).filter((F.col("at") - F.col("opened")).between(0, window_micros - 1))
    numbered = with_running_totals(
        windowed.drop("period"),
        ["client_key", "opened"],
        ["at", F.asc_nulls_first("request_id")],
        number="requests",
    )
    return project(
        numbered.filter(all_not_null("request_id")),
        "request_id",
        "client_key",
        window_start=from_epoch_micros("opened"),
        request_number="number",
    )


def stream_rate_limit(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    limit: int = 100,
    seconds: int = 60,
    check_order: bool = True,
    **pacing: Unpack[Pacing],
) -> DataFrame:
    """Flag requests that exceed `limit` within a fixed-length window starting at the client's first request.

    Only open windows are kept as state. If `check_order` is set, an out-of-order batch fails the job; otherwise
    its requests are matched only against windows that are still open.
    """
    job = StreamJob(spark, data_dir, warehouse, "rate_limit_decisions", **pacing)
    decisions_table = job.store.table(job.name)
    windows_table = job.store.table("rate_limit_windows")
    window = timedelta(seconds=seconds)

    def process_batch(batch: MicroBatch) -> None:
        batch = (
            batch.following(windows_table, "requested_at", "request_id")
            if check_order
            else batch
        )
        prior_windows = windows_table.read(
            like="client_key string, window_start timestamp_ntz, requests bigint"
        )
        numbered = materialize(
            assign_request_numbers(batch.rows, prior_windows, window)
        )
        if batch.is_new_to(decisions_table):
            decisions_table.append(
                numbered.withColumn("allowed", F.col("request_number") <= limit),
                properties=batch.receipt,
            )
        all_windows = project(
            numbered, "client_key", "window_start", requests="request_number"
        ).unionByName(prior_windows)
        open_windows = all_windows.filter(
            F.col("window_start") + F.lit(window)
            > all_windows.agg(F.max("window_start")).scalar()
        )
        windows_table.replace(
            summarise(
                open_windows, "client_key", "window_start", requests=F.max("requests")
            ),
            properties=batch.receipt,
        )

    requests = job.source("assistant_requests").filter(all_not_null("client_key"))
    job.run(
        requests.select("request_id", "client_key", "requested_at"),
        process_batch,
        windows_table,
    )
    return decisions_table.read(like=RATE_LIMIT_DECISIONS_SCHEMA)
