SELECT * EXCLUDE (completed_status, subtitle_lang)
FROM watch_events
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
