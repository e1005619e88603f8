"""Stateful rules for prompts, binge alerts and break notifications. Each is a `Rule` over one user's keyed state."""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate

from viewmill.functions.timestamps import HOUR, MICROSECOND
from viewmill.streaming.keyed_state import Step

# A binge is at least this many completions within the window. The extra microsecond of cooldown ensures that the next
# alert or notification comes strictly more than four hours later.
BINGE_MIN_COMPLETIONS = 3
BINGE_WINDOW_MICROS = 2 * HOUR // MICROSECOND
BINGE_COOLDOWN_MICROS = 4 * HOUR // MICROSECOND + 1

_MIN_TIMESTAMP_MICROS = -(2**62)


def first_crossing(
    memory: tuple | None, arrivals: Iterator[tuple], *, threshold: int
) -> Step:
    """Emit (event ID, arrival time, total minutes, event count) when total watch time first reaches the threshold."""
    total_minutes, event_count = memory or (0, 0)
    if total_minutes < threshold:
        for arrival_ts, event_id, watch_minutes in arrivals:
            total_minutes = total_minutes + watch_minutes
            event_count = event_count + 1
            if total_minutes >= threshold:
                return Step(
                    (total_minutes, event_count),
                    outputs=[(event_id, arrival_ts, total_minutes, event_count)],
                )
    return Step((total_minutes, event_count))


def break_notifications(
    memory: tuple | None, arrivals: Iterator[tuple], *, lateness: int
) -> Step:
    """Emit a break notification for each completion that meets the binge threshold on arrival, outside the cooldown.

    Each output is (start time, event ID, arrival time, completion count).
    """
    start_heap, cooldown_end = memory or ([], _MIN_TIMESTAMP_MICROS)
    notifications = []
    for arrival_ts, event_id, start_ts in arrivals:
        while start_heap and start_heap[0] <= start_ts - BINGE_WINDOW_MICROS:
            heapq.heappop(start_heap)
        heapq.heappush(start_heap, start_ts)
        if len(start_heap) >= BINGE_MIN_COMPLETIONS and start_ts >= cooldown_end:
            notifications.append((start_ts, event_id, arrival_ts, len(start_heap)))
            cooldown_end = start_ts + BINGE_COOLDOWN_MICROS
    return Step(
        (start_heap, cooldown_end),
        max(max(start_heap) + BINGE_WINDOW_MICROS, cooldown_end) + lateness,
        notifications,
    )


def alert_changes(
    memory: tuple | None, arrivals: Iterator[tuple], *, lateness: int
) -> Step:
    """Emit (alert time, completion count) for each new or updated alert, with a count of 0 for a retraction.

    The user's watermark is the latest arrival time minus `lateness`; no on-time row can start before it. Alerts before
    the watermark are final, so only the end of their cooldown is kept in state.
    """
    start_times, counts, watermark, cooldown_end = memory or (
        [],
        [],
        _MIN_TIMESTAMP_MICROS,
        _MIN_TIMESTAMP_MICROS,
    )
    completions_by_start = Counter(dict(zip(start_times, counts)))
    min_alert_ts = max(watermark, cooldown_end)
    old_alerts = _compute_alerts(completions_by_start, min_alert_ts)
    for arrival_ts, _, start_ts in arrivals:
        completions_by_start[start_ts] += 1
        watermark = max(watermark, arrival_ts - lateness)
    new_alerts = _compute_alerts(completions_by_start, min_alert_ts)

    cooldown_end = max(
        (ts + BINGE_COOLDOWN_MICROS for ts in new_alerts if ts < watermark),
        default=cooldown_end,
    )
    retained_counts = {
        ts: count
        for ts, count in completions_by_start.items()
        if ts > watermark - BINGE_WINDOW_MICROS
    }
    changes = [
        (ts, new_alerts.get(ts, 0))
        for ts in old_alerts | new_alerts
        if old_alerts.get(ts) != new_alerts.get(ts)
    ]
    return Step(
        ([*retained_counts], [*retained_counts.values()], watermark, cooldown_end),
        max(completions_by_start) + BINGE_COOLDOWN_MICROS + lateness,
        changes,
    )


def _compute_alerts(
    completions_by_start: Mapping[int, int], min_alert_ts: int
) -> dict[int, int]:
    start_times = sorted(completions_by_start)
    alerts = {}
    prefix_sums = list(
        accumulate(map(completions_by_start.get, start_times), initial=0)
    )
    for ts, cumulative_count in zip(start_times, prefix_sums[1:]):
        window_count = (
            cumulative_count
            - prefix_sums[bisect_right(start_times, ts - BINGE_WINDOW_MICROS)]
        )
        if window_count >= BINGE_MIN_COMPLETIONS and ts >= min_alert_ts:
            alerts[ts], min_alert_ts = window_count, ts + BINGE_COOLDOWN_MICROS
    return alerts
