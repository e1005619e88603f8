WITH views AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY watch_started, event_id, received_at) AS place
    FROM (
        SELECT DISTINCT *
        FROM watch_events
        WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND watch_started IS NOT NULL
    )
),
known AS (
    SELECT * FROM views WHERE watch_minutes IS NOT NULL
)
SELECT
    gap.event_id,
    gap.received_at,
    gap.user_id,
    earlier.watch_minutes AS forward_fill,
    later.watch_minutes AS backward_fill,
    earlier.watch_minutes + coalesce(
        (later.watch_minutes::DOUBLE - earlier.watch_minutes) * (gap.place - earlier.place)
            / (later.place - earlier.place),
        0
    ) AS interpolated,
    (SELECT avg(watch_minutes) FROM known) AS mean_fill,
    (SELECT median(watch_minutes::DOUBLE) FROM known) AS median_fill
FROM views gap
ASOF LEFT JOIN known earlier ON earlier.user_id = gap.user_id AND earlier.place < gap.place
ASOF LEFT JOIN known later ON later.user_id = gap.user_id AND later.place > gap.place
WHERE gap.watch_minutes IS NULL
