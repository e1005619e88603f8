SELECT
    event_id,
    user_id,
    users.name AS user_name,
    plan,
    users.country AS user_country,
    title AS movie_title,
    genre,
    watch_minutes,
    completed,
    device,
    watch_started
FROM watch_events
JOIN users USING (user_id)
JOIN movies USING (movie_id)
WHERE watch_minutes > 0
