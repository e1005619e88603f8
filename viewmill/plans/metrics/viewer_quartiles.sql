WITH viewers AS (
    SELECT user_id, coalesce(sum(watch_minutes), 0)::BIGINT AS total_minutes
    FROM watch_events
    WHERE user_id IS NOT NULL
    GROUP BY 1
)
SELECT
    *,
    row_number() OVER ranking AS viewer_position,
    (ntile(4) OVER ranking)::INTEGER AS quartile,
    dense_rank() OVER (ORDER BY total_minutes DESC) AS minutes_rank,
    total_minutes > avg(total_minutes) OVER () AS above_average
FROM viewers
WINDOW ranking AS (ORDER BY total_minutes DESC, user_id)
