SELECT
    user_id,
    list(movie_id ORDER BY received_at DESC, event_id DESC NULLS FIRST)[:5] AS recent_movie_ids,
    max(received_at) AS updated_at
FROM watch_events
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
GROUP BY user_id
