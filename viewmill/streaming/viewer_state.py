"""Per-viewer state for the apps: resume positions and recently watched titles.

Both use Spark's keyed state. Each batch is first reduced map-side to the few rows per key that can affect the state.
Use `StreamJob.keyed_state` to read the state of a running job. Once caught up, the job publishes its state as a table.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from functools import partial
from itertools import chain
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.domain import REPORTING_DATE
from viewmill.functions.columns import all_not_null
from viewmill.functions.timestamps import (
    MICROSECOND,
    from_epoch_micros,
    timestamp_literal,
)
from viewmill.operators.frames import project
from viewmill.streaming.keyed_state import BYTES_PER_BATCH, Step, with_keyed_state
from viewmill.streaming.runner import Pacing, StreamJob

_POSITION_STATE_SCHEMA = (
    "written_at bigint, event_id bigint, minutes bigint, device string"
)
_RECENT_VIEWS_STATE_SCHEMA = (
    "arrivals array<bigint>, event_ids array<bigint>, movie_ids array<bigint>"
)

_POSITION_TOMBSTONE = -1


def _get_latest_rows(rows: Iterator[tuple], limit: int) -> list[tuple]:
    return heapq.nlargest(
        limit, rows, key=lambda row: (row[0], row[1] is None, row[1] or 0)
    )


def _update_position_state(
    memory: tuple | None, writes: Iterator[tuple], *, lifetime: int
) -> Step:
    (latest,) = _get_latest_rows(chain([memory] if memory else [], writes), 1)
    written_at, _, minutes, _ = latest
    return Step(
        None if minutes == _POSITION_TOMBSTONE else latest, written_at + lifetime
    )


def _update_recent_views_state(
    memory: tuple | None, views: Iterator[tuple], *, keep: int
) -> Step:
    return Step(
        tuple(map(list, zip(*_get_latest_rows(chain(zip(*memory or ()), views), keep))))
    )


def stream_resume_positions(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    lifetime_days: int = 7,
    as_of: date | datetime | str | None = REPORTING_DATE,
    **pacing: Unpack[Pacing],
) -> DataFrame:
    """Track each user's resume position per unfinished title, with a TTL of `lifetime_days` from the last update.

    Positions are removed from state immediately on completion, or by a state timeout on expiry. Expiry is evaluated
    at `as_of`, or at the latest arrival time if `as_of` is None or the job runs continuously.
    """
    job = StreamJob(spark, data_dir, warehouse, "resume_positions", **pacing)
    ttl = timedelta(days=lifetime_days)
    reference_time = F.col("received_at")
    is_unexpired = F.lit(True)
    if as_of and not job.every:
        reference_time = timestamp_literal(as_of)
        is_unexpired = F.col("received_at") > timestamp_literal(as_of) - F.lit(ttl)
    # Expired rows are safe to filter at the source, since any unexpired row for the same key supersedes them.
    updates = (
        job.source("watch_events", BYTES_PER_BATCH)
        .filter(is_unexpired)
        .filter("completed or watch_minutes >= 0")
    )
    value_cols = [
        F.when(F.col("completed"), _POSITION_TOMBSTONE).otherwise(
            F.col("watch_minutes")
        ),
        "device",
    ]
    update_state = partial(_update_position_state, lifetime=ttl // MICROSECOND)
    job.run_for_state(
        with_keyed_state(
            updates,
            ["user_id", "movie_id"],
            value_cols,
            update_state,
            memory=_POSITION_STATE_SCHEMA,
            clock=reference_time,
            keep_last=1,
        )
    )
    state = job.keyed_state(
        f"user_id bigint, movie_id bigint, {_POSITION_STATE_SCHEMA}"
    )
    positions = project(
        state.withColumn("received_at", from_epoch_micros("written_at")).filter(
            is_unexpired
        ),
        "user_id",
        "movie_id",
        resume_sec=F.col("minutes") * 60,
        device="device",
        expires_at=F.col("received_at") + F.lit(ttl),
    )
    return job.store.publish(job.name, positions)


def stream_recent_titles(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    keep: int = 5,
    **pacing: Unpack[Pacing],
) -> DataFrame:
    """Track each user's last `keep` titles by arrival time, newest first, including repeat views."""
    if keep < 1:
        raise ValueError("keep must be positive")
    job = StreamJob(spark, data_dir, warehouse, "recent_titles", **pacing)
    views = job.source("watch_events", BYTES_PER_BATCH).filter(all_not_null("movie_id"))
    update_state = partial(_update_recent_views_state, keep=keep)
    job.run_for_state(
        with_keyed_state(
            views,
            ["user_id"],
            ["movie_id"],
            update_state,
            memory=_RECENT_VIEWS_STATE_SCHEMA,
            keep_last=keep,
        )
    )
    state = job.keyed_state(f"user_id bigint, {_RECENT_VIEWS_STATE_SCHEMA}")
    recent_titles = project(
        state,
        "user_id",
        recent_movie_ids="movie_ids",
        updated_at=from_epoch_micros(F.col("arrivals")[0]),
    )
    return job.store.publish(job.name, recent_titles)
