SELECT
    date_trunc('hour', watch_started) AS window_start,
    count(*) AS event_count,
    avg(coalesce(watch_minutes, 0)) AS avg_minutes,
    100 * avg((completed IS TRUE)::INT) AS completion_pct
FROM watch_events
WHERE watch_started IS NOT NULL
GROUP BY 1
