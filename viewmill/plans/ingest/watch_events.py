"""Watch event ingestion: upserts, incremental loads, raw-to-clean ELT and late-arrival reconciliation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.domain import (
    MAX_SESSION_MINUTES,
    SEED,
    SESSION_BOUNDS,
    has_valid_minutes,
    session_bucket,
)
from viewmill.functions.columns import all_matching_labels, fill_null, all_not_null
from viewmill.functions.timestamps import (
    truncate_to_day,
    start_of_day,
    timestamp_literal,
    truncate_to_month,
)
from viewmill.operators.changes import get_unlogged_rows, upsert
from viewmill.operators.frames import project, summarise, collect_aggregates
from viewmill.operators.joins import lookup_join
from viewmill.operators.sampling import sample_keys
from viewmill.plans.ingest.load_health import NIGHTLY_RUN_OFFSET
from viewmill.sources.raw import load
from viewmill.sources.warehouse import Table, Warehouse


def upsert_events(batch: DataFrame, store: Warehouse) -> DataFrame:
    """Upsert a batch by event ID and return all stored events, quarantining invalid rows with all failure reasons.

    A later delivery corrects only the watch minutes. Only key ranges containing an ID from the batch are rewritten.
    """
    reasons = all_matching_labels(
        {
            "missing_event_id": F.col("event_id").isNull(),
            "missing_user_id": F.col("user_id").isNull(),
            "negative_minutes": F.col("watch_minutes") < 0,
            "excessive_minutes": F.col("watch_minutes") > MAX_SESSION_MINUTES,
        }
    )
    checked_events = batch.withColumn("reasons", reasons)
    quarantine_table = store.table("quarantined_watch_events")
    events_table = store.table("current_watch_events")
    quarantine_table.append(
        get_unlogged_rows(
            checked_events.filter(F.size("reasons") > 0),
            quarantine_table.read(like=checked_events),
            ["event_id", "received_at"],
        )
    )
    valid_events = project(
        checked_events.filter(F.size("reasons") == 0),
        "event_id",
        "user_id",
        "watch_minutes",
        last_received_at="received_at",
    )
    events_table.merge(
        valid_events.select("event_id"),
        lambda existing_events: upsert(
            existing_events,
            valid_events,
            ["event_id"],
            "last_received_at",
            ["watch_minutes"],
        ),
    )
    return events_table.read()


def watch_event_upsert(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Maintain one current row per watch event so that retries and corrections are not double-counted."""
    return upsert_events(
        load(spark, data_dir, "watch_events"), Warehouse(spark, warehouse)
    )


@dataclass(frozen=True)
class IncrementalLoadResult:
    """The result of one incremental load."""

    loaded_rows: int
    high_water_mark: datetime | None
    target_rows: int


def load_incremental(
    source: DataFrame, target: Table, time_col: str = "received_at"
) -> IncrementalLoadResult:
    """Append source rows newer than the target's high-water mark, and advance it to their latest timestamp.

    The high-water mark is committed after the rows are written, in the same atomic step that makes them visible,
    so an interrupted load neither loses nor duplicates rows.
    """
    state = target.properties
    high_water_mark = state.get("high_water_mark")
    new_rows = source.filter(
        F.col(time_col) > timestamp_literal(high_water_mark)
        if high_water_mark
        else all_not_null(time_col)
    )
    batch_stats = collect_aggregates(
        new_rows, rows=F.count("*"), latest=F.max(time_col).cast("string")
    )
    high_water_mark = batch_stats["latest"] or high_water_mark
    target_row_count = state.get("rows", 0) + batch_stats["rows"]
    if batch_stats["rows"]:
        target.append(
            new_rows.filter(F.col(time_col) <= timestamp_literal(high_water_mark)),
            properties={"high_water_mark": high_water_mark, "rows": target_row_count},
        )
    return IncrementalLoadResult(
        batch_stats["rows"],
        datetime.fromisoformat(high_water_mark) if high_water_mark else None,
        target_row_count,
    )


def rebuild_clean_events(
    store: Warehouse, session_bounds: tuple[int, int] = SESSION_BOUNDS
) -> None:
    """Rebuild the clean table from the stored raw table, so rule changes do not require a new extract."""
    clean_events = project(
        store.read("raw_watch_events").filter(has_valid_minutes()),
        "event_id",
        "user_id",
        "movie_id",
        "watch_started",
        "watch_minutes",
        "completed",
        device_clean=F.trim("device"),
        country="country",
        session_bucket=session_bucket("watch_minutes", session_bounds),
        event_month=truncate_to_month("watch_started"),
    )
    store.publish("clean_watch_events", clean_events, partition_by=["event_month"])


def read_clean_events(
    store: Warehouse, columns: Sequence[str] = ("*",), where: Column | str = "true"
) -> DataFrame:
    """Read clean events, scanning only the requested columns. Filtering on `event_month` enables partition pruning."""
    return store.read("clean_watch_events").filter(where).select(*columns)


def clean_events_table(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    session_bounds: tuple[int, int] = SESSION_BOUNDS,
) -> DataFrame:
    """Load watch events unchanged into the raw table, then build and return the clean table."""
    store = Warehouse(spark, warehouse)
    store.publish("raw_watch_events", load(spark, data_dir, "watch_events"))
    rebuild_clean_events(store, session_bounds)
    return read_clean_events(store).drop("event_month")


def late_arrival_reconcile(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Count on-time, late and future-dated events per day, and store those the nightly load missed for backfill."""
    events = (
        load(spark, data_dir, "watch_events")
        .filter(all_not_null("watch_started"))
        .withColumn("event_date", truncate_to_day("watch_started"))
    )
    is_before_cutoff = F.col("received_at") < start_of_day("event_date") + F.lit(
        NIGHTLY_RUN_OFFSET
    )
    events_with_id = events.filter(all_not_null("event_id"))
    join_keys = ["event_date", "event_id"]
    missed_events = lookup_join(
        events_with_id.filter(~is_before_cutoff),
        events_with_id.filter(is_before_cutoff).select(*join_keys).distinct(),
        join_keys,
        "left_anti",
    )
    missed_events = Warehouse(spark, warehouse).publish(
        "watch_events_to_reload", missed_events
    )

    delay_days = F.datediff(truncate_to_day("received_at"), "event_date")
    arrival_stats = summarise(
        events,
        "event_date",
        on_time_rows=F.count_if(delay_days == 0),
        late_rows=F.count_if(delay_days > 0),
        future_dated_rows=F.count_if(delay_days < 0),
        longest_delay=F.max(delay_days),
    )
    return project(
        arrival_stats.join(
            summarise(missed_events, "event_date", missed=F.count_distinct("event_id")),
            "event_date",
            "left",
        ),
        "event_date",
        "on_time_rows",
        "late_rows",
        "future_dated_rows",
        missing_events=fill_null("missed", 0),
        needs_reload=all_not_null("missed"),
        max_days_late=F.greatest("longest_delay", F.lit(0)),
    )


def deterministic_event_sample(
    spark: SparkSession, data_dir: str, *, fraction: float = 0.15, seed: int = SEED
) -> DataFrame:
    """Sample events by ID for review. Selection is deterministic across runs and independent of other rows."""
    sample = sample_keys(
        load(spark, data_dir, "watch_events"), "event_id", fraction, seed
    )
    return sample.select(
        "event_id", "user_id", "movie_id", "watch_minutes", "country", "received_at"
    )
