WITH active AS (
    SELECT
        coalesce(plan, 'unknown') AS plan,
        NOT EXISTS (SELECT 1 FROM watch_events e WHERE e.user_id = u.user_id) AS idle
    FROM users u
    WHERE NOT churned
)
SELECT
    plan,
    count(*) AS active_users,
    count(*) FILTER (idle) AS inactive_users,
    100 * inactive_users / active_users AS inactive_pct,
    (
        inactive_users * CASE plan WHEN 'Premium' THEN 12.90 WHEN 'Basic' THEN 8.90 ELSE 0 END
    )::DOUBLE AS revenue_at_risk_sgd
FROM active
GROUP BY plan
