WITH running AS (
    SELECT
        user_id,
        event_id,
        received_at AS prompted_at,
        (sum(coalesce(watch_minutes, 0)) OVER so_far)::BIGINT AS total_minutes,
        count(*) OVER so_far AS events_seen
    FROM watch_events
    WHERE user_id IS NOT NULL
    WINDOW so_far AS (PARTITION BY user_id ORDER BY received_at, event_id NULLS LAST ROWS UNBOUNDED PRECEDING)
)
SELECT *
FROM running
WHERE total_minutes >= 90
QUALIFY events_seen = min(events_seen) OVER (PARTITION BY user_id)
