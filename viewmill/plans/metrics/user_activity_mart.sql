SELECT
    user_id,
    plan,
    upper(u.country) AS country,
    (CASE plan WHEN 'Premium' THEN 12.90 WHEN 'Basic' THEN 8.90 ELSE 0 END)::DOUBLE AS monthly_revenue_sgd,
    count(received_at) AS sessions,
    coalesce(sum(least(watch_minutes, 300)) FILTER (watch_minutes >= 0), 0)::BIGINT AS total_minutes,
    100 * count(*) FILTER (completed) / count(*) AS completion_pct,
    count(DISTINCT movie_id) AS distinct_movies,
    count(received_at) = 0 AS is_inactive
FROM users u
LEFT JOIN watch_events USING (user_id)
WHERE NOT churned
GROUP BY user_id, plan, u.country
