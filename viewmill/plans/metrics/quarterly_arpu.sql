SELECT
    coalesce(u.country, 'unknown') AS country,
    year(watch_started) || '-Q' || quarter(watch_started) AS period,
    count(DISTINCT user_id) AS active_viewers,
    sum(
        CASE WHEN completed AND plan = 'Premium' THEN 0.43 WHEN completed AND plan = 'Basic' THEN 0.2967 ELSE 0 END
    )::DOUBLE AS attributed_revenue_sgd,
    attributed_revenue_sgd / active_viewers AS arpu_sgd
FROM watch_events
JOIN users u USING (user_id)
WHERE watch_started IS NOT NULL AND plan <> 'Free'
GROUP BY 1, 2
