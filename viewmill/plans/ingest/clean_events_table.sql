SELECT
    event_id,
    user_id,
    movie_id,
    watch_started,
    watch_minutes,
    completed,
    trim(device, ' ') AS device_clean,
    country,
    CASE WHEN watch_minutes < 30 THEN 'short' WHEN watch_minutes < 90 THEN 'medium' ELSE 'long' END AS session_bucket
FROM watch_events
WHERE watch_minutes BETWEEN 1 AND 300
