WITH viewers AS (
    SELECT
        *,
        (SELECT sum(watch_minutes) FROM watch_events e WHERE e.user_id = u.user_id) AS minutes,
        CASE WHEN NOT churned THEN CASE plan WHEN 'Premium' THEN 12.90 WHEN 'Basic' THEN 8.90 END END AS price
    FROM users u
),
members AS (
    SELECT 'all' AS dimension, 'all' AS member, * FROM viewers
    UNION ALL
    SELECT 'country', coalesce(country, 'unknown'), * FROM viewers
    UNION ALL
    SELECT 'plan', coalesce(plan, 'unknown'), * FROM viewers
    UNION ALL
    SELECT 'signup_month', coalesce(strftime(signup_date, '%Y-%m'), 'unknown'), * FROM viewers
)
SELECT
    dimension,
    member,
    count(*) AS total_users,
    count(*) FILTER (NOT churned) AS active_users,
    100 * count(*) FILTER (churned) / count(*) AS churn_pct,
    coalesce(sum(price), 0)::DOUBLE AS mrr_sgd,
    mrr_sgd / nullif(active_users, 0) AS arpu_sgd,
    coalesce(sum(minutes), 0)::BIGINT AS watch_minutes
FROM members
GROUP BY dimension, member
