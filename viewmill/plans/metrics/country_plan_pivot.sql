SELECT
    coalesce(e.country, 'unknown') AS country,
    count(*) FILTER (plan = 'Free') AS free_sessions,
    avg(watch_minutes) FILTER (plan = 'Free') AS free_avg_minutes,
    avg(completed::INT) FILTER (plan = 'Free') AS free_completion_rate,
    count(*) FILTER (plan = 'Basic') AS basic_sessions,
    avg(watch_minutes) FILTER (plan = 'Basic') AS basic_avg_minutes,
    avg(completed::INT) FILTER (plan = 'Basic') AS basic_completion_rate,
    count(*) FILTER (plan = 'Premium') AS premium_sessions,
    avg(watch_minutes) FILTER (plan = 'Premium') AS premium_avg_minutes,
    avg(completed::INT) FILTER (plan = 'Premium') AS premium_completion_rate
FROM watch_events e
JOIN users USING (user_id)
WHERE plan IN ('Free', 'Basic', 'Premium')
GROUP BY 1
