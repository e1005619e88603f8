WITH windows AS (
    SELECT unnest(range(min(watch_started)::DATE::TIMESTAMP, max(watch_started), INTERVAL 6 HOUR)) AS window_start
    FROM watch_events
)
SELECT
    window_start,
    window_start + INTERVAL 24 HOUR AS window_end,
    count(watch_started) AS event_count,
    CASE WHEN count(watch_started) = 0 THEN 0 ELSE avg(watch_minutes) END AS avg_minutes
FROM windows
LEFT JOIN watch_events ON watch_started >= window_start AND watch_started < window_start + INTERVAL 24 HOUR
GROUP BY window_start
