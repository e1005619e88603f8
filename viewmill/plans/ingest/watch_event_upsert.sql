SELECT
    event_id,
    first(user_id ORDER BY received_at) AS user_id,
    last(watch_minutes ORDER BY received_at) AS watch_minutes,
    max(received_at) AS last_received_at
FROM watch_events
WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND coalesce(watch_minutes, 0) BETWEEN 0 AND 300
GROUP BY event_id
