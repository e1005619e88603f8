WITH members AS (
    SELECT
        DATE '2025-07-01' - signup_date AS tenure,
        year(signup_date)::INTEGER AS signup_year,
        plan,
        count(received_at) AS n,
        count(watch_minutes) AS timed,
        sum(watch_minutes) AS minutes
    FROM users
    LEFT JOIN watch_events USING (user_id)
    WHERE NOT churned AND signup_date IS NOT NULL
    GROUP BY user_id, signup_date, plan
)
SELECT
    CASE
        WHEN tenure >= 730 THEN 'veteran'
        WHEN tenure >= 365 THEN 'loyal'
        WHEN tenure >= 180 THEN 'growing'
        ELSE 'new'
    END AS tenure_band,
    signup_year,
    count(*) AS total_users,
    sum(CASE plan WHEN 'Premium' THEN 12.90 WHEN 'Basic' THEN 8.90 ELSE 0 END)::DOUBLE AS monthly_revenue_sgd,
    count(*) FILTER (n > 0) AS viewers,
    sum(n)::BIGINT AS sessions,
    sum(minutes) / nullif(sum(timed), 0) AS avg_minutes
FROM members
GROUP BY 1, 2
