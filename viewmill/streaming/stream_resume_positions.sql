SELECT user_id, movie_id, watch_minutes::BIGINT * 60 AS resume_sec, device, received_at + INTERVAL 7 DAY AS expires_at
FROM watch_events
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND (completed OR watch_minutes >= 0)
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY received_at DESC, event_id DESC NULLS FIRST) = 1
    AND completed IS NOT TRUE AND expires_at > TIMESTAMP '2025-07-01'
