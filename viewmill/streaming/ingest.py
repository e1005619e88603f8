"""Event stream ingestion and consumer lag reporting."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass, field
from datetime import date, datetime
from typing import Unpack

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewmill.functions.columns import (
    explode_records,
    is_true,
    fill_null,
    all_not_null,
    record,
)
from viewmill.functions.timestamps import (
    HOUR,
    MICROSECOND,
    epoch_micros,
    timestamp_literal,
)
from viewmill.operators.changes import batch_range_filter
from viewmill.operators.frames import project, summarise, collect_aggregates
from viewmill.operators.ordering import first_per_group
from viewmill.session import create_small_df
from viewmill.sources.raw import load
from viewmill.sources.storage import materialize
from viewmill.streaming.runner import MicroBatch, Pacing, StreamJob

# Commit cutoff per event log consumer: every message received before this time has been committed.
COMMITTED_BEFORE = {"warehouse": date(2025, 6, 30), "recommender": date(2025, 6, 1)}

_HOUR_MICROS = HOUR // MICROSECOND


def deduplicate_within_watermark(events: DataFrame, watermark_hours: int) -> DataFrame:
    """Emit each `event_id` on arrival, dropping duplicates within the watermark and events older than it.

    Streaming deduplication runs only after the shuffle, so deduplicate map-side first to limit skew from hot keys.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                "event_id", use_threads=False
            ).aggregate([("at", "max")]).to_batches()

    event_ids = project(
        events.filter(all_not_null("event_id")),
        "event_id",
        at=epoch_micros("received_at"),
    )
    latest = event_ids.mapInArrow(deduplicate_batches, "event_id bigint, at_max bigint")
    timestamped = project(latest, "event_id", at=F.timestamp_micros("at_max"))
    return (
        timestamped.withWatermark("at", f"{watermark_hours} hours")
        .dropDuplicatesWithinWatermark(["event_id"])
        .select("event_id")
    )


@dataclass(frozen=True)
class _DedupStateHorizon:
    """Eviction boundary of the deduplication state: every stored ID above `forgotten` is guaranteed to be in state.

    `clock` is the latest arrival time so far. `recent` pairs the start of each unexpired hourly bucket with the
    maximum ID received in it. Times are in epoch microseconds.
    """

    clock: int = _HOUR_MICROS
    forgotten: int = -(2**63)
    recent: list = field(default_factory=list)

    def in_order(self) -> Column:
        return epoch_micros("received_at") >= self.clock

    def after(self, events: DataFrame, watermark_hours: int) -> _DedupStateHorizon:
        received_at = epoch_micros("received_at")
        latest_arrival = max(
            self.clock,
            collect_aggregates(events, latest=F.max(received_at))["latest"] or 0,
        )
        cutoff = latest_arrival - watermark_hours * _HOUR_MICROS
        hour = F.greatest(
            received_at - F.pmod(received_at, F.lit(_HOUR_MICROS)),
            F.lit(max(cutoff, 0)),
        ).alias("hour")
        max_id_by_hour = dict(
            sorted(
                map(
                    tuple,
                    [
                        *self.recent,
                        *summarise(events, hour, id=F.max("event_id")).collect(),
                    ],
                )
            )
        )
        recent = [
            (start, max_id)
            for start, max_id in max_id_by_hour.items()
            if start > max(cutoff, 0)
        ]
        return _DedupStateHorizon(
            latest_arrival,
            max(
                [
                    self.forgotten,
                    *(max_id for _, max_id in max_id_by_hour.items() - set(recent)),
                ]
            ),
            recent,
        )


def stream_deduplicated_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    reader: str = "streamed",
    memory_hours: int = 24,
    **pacing: Unpack[Pacing],
) -> DataFrame:
    """Append the first delivery of each event ID to `<reader>_watch_events`, quarantining rows with a null ID.

    Spark's state store holds the IDs from the last `memory_hours`, so recent duplicates and IDs above the highest
    evicted ID need no table lookup. Other rows are checked against stored rows in the same ID range, so duplicates
    are detected regardless of lateness. If files land out of order, an earlier delivery replaces the stored one.
    """
    if memory_hours < 1:
        raise ValueError("memory_hours must be positive")
    job = StreamJob(spark, data_dir, warehouse, f"{reader}_watch_events", **pacing)
    events_table = job.store.table(job.name)
    quarantine_table = job.store.table(f"{job.name}_without_id")
    stream = job.source("watch_events").drop("completed_status", "subtitle_lang")
    deduplicated_ids = deduplicate_within_watermark(stream, memory_hours).withColumn(
        "is_sighting", F.lit(True)
    )

    def process_batch(batch: MicroBatch) -> None:
        rows = materialize(batch.rows)
        horizon = _DedupStateHorizon(**events_table.properties.get("horizon", {}))
        deliveries = rows.filter(~is_true("is_sighting")).drop("is_sighting")
        if batch.is_new_to(quarantine_table):
            quarantine_table.append(
                deliveries.filter(~all_not_null("event_id")), properties=batch.receipt
            )
        valid_deliveries = deliveries.filter(all_not_null("event_id"))
        first_deliveries = first_per_group(
            valid_deliveries, ["event_id"], ["received_at"]
        )
        commit_properties = batch.receipt | {
            "horizon": asdict(horizon.after(valid_deliveries, memory_hours))
        }

        flagged = first_deliveries.join(
            rows.filter("is_sighting").select("event_id", "is_sighting"),
            "event_id",
            "left",
        )
        candidates = materialize(
            flagged.filter(F.col("is_sighting") | ~horizon.in_order()).drop(
                "is_sighting"
            )
        )
        possible_duplicates = candidates.filter(
            ~horizon.in_order() | (F.col("event_id") <= horizon.forgotten)
        )
        existing = events_table.read(like=stream).filter(
            batch_range_filter(possible_duplicates, "event_id")
        )
        joined = candidates.join(
            project(existing, "event_id", stored_at="received_at"), "event_id", "left"
        )
        upserts = materialize(
            joined.filter(~is_true(F.col("stored_at") <= F.col("received_at")))
        )
        replaced_ids = upserts.filter(all_not_null("stored_at")).select("event_id")
        events_table.replace_keys(
            replaced_ids, upserts.drop("stored_at"), properties=commit_properties
        )

    job.run(
        stream.unionByName(deduplicated_ids, allowMissingColumns=True),
        process_batch,
        events_table,
    )
    return events_table.read(like=stream)


def consumer_lag_report(
    spark: SparkSession,
    data_dir: str,
    *,
    partitions: int = 3,
    committed_before: Mapping[str, date | datetime | str] = COMMITTED_BEFORE,
) -> DataFrame:
    """Report each consumer's lag in messages, per partition and in total, for a log partitioned by user ID."""
    commits = {
        f"_{index}": (consumer, timestamp_literal(cutoff))
        for index, (consumer, cutoff) in enumerate(committed_before.items())
    }
    offsets = summarise(
        load(spark, data_dir, "watch_events"),
        F.pmod(fill_null("user_id", 0), F.lit(partitions))
        .cast("int")
        .alias("log_partition"),
        end_offset=F.count("*"),
        **{
            name: F.count_if(F.col("received_at") < cutoff)
            for name, (_, cutoff) in commits.items()
        },
    )
    all_partition_offsets = (
        create_small_df(spark, zip(range(partitions)), "log_partition int")
        .join(offsets, "log_partition", "left")
        .fillna(0)
    )
    committed_offsets = explode_records(
        record(consumer=consumer, committed_offset=F.col(name))
        for name, (consumer, _) in commits.items()
    )
    lag = F.col("end_offset") - F.col("committed_offset")
    return project(
        all_partition_offsets.select("log_partition", "end_offset", committed_offsets),
        "consumer",
        "log_partition",
        "end_offset",
        "committed_offset",
        lag_messages=lag,
        total_lag=F.sum(lag).over(Window.partitionBy("consumer")),
    )
