WITH arrivals AS (
    SELECT
        watch_started::DATE AS event_date,
        event_id,
        received_at::DATE - watch_started::DATE AS delay,
        min(received_at) OVER (PARTITION BY watch_started::DATE, event_id) >= watch_started::DATE
            + INTERVAL 26 HOUR AS missed
    FROM watch_events
    WHERE watch_started IS NOT NULL
)
SELECT
    event_date,
    count(*) FILTER (delay = 0) AS on_time_rows,
    count(*) FILTER (delay > 0) AS late_rows,
    count(*) FILTER (delay < 0) AS future_dated_rows,
    count(DISTINCT event_id) FILTER (missed) AS missing_events,
    count(event_id) FILTER (missed) > 0 AS needs_reload,
    greatest(max(delay), 0)::INTEGER AS max_days_late
FROM arrivals
GROUP BY event_date
