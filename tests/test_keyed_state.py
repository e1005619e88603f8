"""Streaming break notifications and binge alerts must be independent of batch boundaries and keep state bounded."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.compare import assert_same_rows
from tests.support.tables import frame, read_dataset_rows, append_table_files
from viewmill.streaming.detectors import (
    detect_binges,
    count_completions,
    stream_binge_alerts,
    stream_break_notifications,
)
from viewmill.streaming.viewing_rules import alert_changes, break_notifications

START = datetime(2025, 3, 1)
HOUR = timedelta(hours=1)
HALF_HOUR_MICROS = 1_800_000_000


def arrival_order(row):
    return row["received_at"], row["event_id"] is None, row["event_id"] or 0


def reference_notifications(events, lateness=24 * HOUR):
    recent_starts = defaultdict(list)
    last_notified = {}
    for row in sorted(events, key=arrival_order):
        user_id, start = row["user_id"], row["watch_started"]
        if (
            row["completed"]
            and user_id is not None
            and start
            and start <= row["received_at"] <= start + lateness
        ):
            recent_starts[user_id] = [
                ts for ts in recent_starts[user_id] if ts > start - 2 * HOUR
            ] + [start]
            if len(recent_starts[user_id]) >= 3 and (
                user_id not in last_notified
                or start > last_notified[user_id] + 4 * HOUR
            ):
                last_notified[user_id] = start
                yield user_id, start, row["event_id"], row["received_at"], len(
                    recent_starts[user_id]
                )


def generate_skewed_events(num_days):
    """Yield daily event batches with new users each day, plus one persistent hot key with about a third of all rows."""
    rng = random.Random(1)
    for day in range(num_days):
        arrival_times = sorted(
            START + HOUR * (24 * day + rng.randrange(48) / 2) for _ in range(90)
        )
        yield [
            {
                "event_id": 2**60 + 100 * day + i,
                "user_id": rng.choice([-1, -1, *range(4 * day, 4 * day + 4)]),
                "completed": rng.random() < 0.9,
                "watch_started": received_at
                - HOUR * rng.choice([-1, 0, 0, 0.5, 1, 2, 6, 6.5]),
                "received_at": received_at,
            }
            for i, received_at in enumerate(arrival_times)
        ]


def read_state_start_counts(spark, checkpoint_path, batch_id):
    state_df = (
        spark.read.format("statestore")
        .option("batchId", batch_id)
        .load(checkpoint_path)
    )
    return [
        len(row.starts) for row in state_df.select("value.groupState.starts").collect()
    ]


def test_notification_state_stays_bounded_across_batches_and_restart(
    spark, store, tmp_path
):
    session = spark.newSession()
    daily_batches = list(generate_skewed_events(50))
    session.conf.set("spark.sql.shuffle.partitions", "1")
    for run_batches in (daily_batches[:20], daily_batches[20:]):
        for rows in run_batches:
            input_dir = append_table_files(tmp_path / "data", watch_events=rows[::-1])
        result_df = stream_break_notifications(
            session, input_dir, store.root, lateness_hours=6, files_per_batch=1
        )
    expected = list(
        reference_notifications(
            [row for rows in daily_batches for row in rows], 6 * HOUR
        )
    )
    assert len(expected) > 200
    assert_same_rows(result_df, expected)
    for batch_id in (5, 50):
        start_counts = read_state_start_counts(
            session, f"{store.root}/streams/break_notifications", batch_id
        )
        assert 0 < len(start_counts) <= 9 and sum(start_counts) < 40


def test_streaming_binge_alerts_match_batch_results_after_restart(
    spark, store, tmp_path
):
    daily_batches = list(generate_skewed_events(8))
    for run_batches in (daily_batches[:3], daily_batches[3:]):
        for rows in run_batches:
            input_dir = append_table_files(tmp_path / "data", watch_events=rows)
        alerts_df = stream_binge_alerts(
            spark, input_dir, store.root, lateness_hours=6, files_per_batch=1
        )
    on_time_rows = [
        row
        for rows in daily_batches
        for row in rows
        if row["received_at"] <= row["watch_started"] + 6 * HOUR
    ]
    assert_same_rows(
        alerts_df,
        detect_binges(count_completions(frame(spark, "watch_events", on_time_rows))),
    )
    start_counts = read_state_start_counts(
        spark, f"{store.root}/streams/timely_binge_alerts", 8
    )
    assert 0 < len(start_counts) <= 9 and sum(start_counts) < 70


@pytest.mark.job("stream_break_notifications")
def test_notifications_match_reference_on_supplied_dataset(run, data_dir):
    assert run.rows
    assert_same_rows(
        run.rows,
        list(reference_notifications(read_dataset_rows(data_dir, "watch_events"))),
    )


@pytest.mark.parametrize("rule", [break_notifications, alert_changes])
@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([0, 0, 1, 2, 7, 14]), st.integers(0, 6), st.booleans()
        ),
        min_size=1,
    )
)
def test_batch_boundaries_and_state_timeouts_do_not_affect_output(rule, event_specs):
    received_at, arrivals = 0, []
    for event_id, (gap, delay, batch_key) in enumerate(event_specs):
        received_at += gap * HALF_HOUR_MICROS
        arrivals.append(
            (batch_key, (received_at, event_id, received_at - delay * HALF_HOUR_MICROS))
        )

    def apply_rule(batches):
        latest_outputs, result = {}, None
        for rows in batches:
            state = (
                result.memory if result and result.needed_until > rows[0][0] else None
            )
            result = rule(state, iter(rows), lateness=6 * HALF_HOUR_MICROS)
            latest_outputs |= {output[0]: output for output in result.outputs}
        return {output for output in latest_outputs.values() if output[-1]}

    micro_batches = [
        [row for _, row in rows]
        for _, rows in groupby(arrivals, key=lambda arrival: arrival[0])
    ]
    assert apply_rule(micro_batches) == apply_rule([[row for _, row in arrivals]])
