WITH features AS (
    SELECT
        user_id,
        plan,
        country,
        churned,
        signup_date,
        round((DATE '2026-06-01' - signup_date) / 30.44, 1) AS tenure_months,
        (SELECT avg(watch_minutes::DOUBLE) FROM watch_events e WHERE e.user_id = u.user_id) AS watch_minutes_avg,
        (SELECT count(*) FROM support_tickets t WHERE t.user_id = u.user_id) AS tickets
    FROM users u
),
counts(expectation, checked_rows, unexpected_count) AS (
    SELECT 'user_id_not_null', count(*), count(*) - count(user_id) FROM features
    UNION ALL
    SELECT 'user_id_unique', count(user_id), count(user_id) - count(DISTINCT user_id) FROM features
    UNION ALL
    SELECT 'plan_not_null', count(*), count(*) - count(plan) FROM features
    UNION ALL
    SELECT 'plan_in_set', count(plan), count(*) FILTER (plan NOT IN ('Free', 'Basic', 'Premium'))
    FROM features
    UNION ALL
    SELECT 'country_in_set', count(country), count(*) FILTER (country NOT IN ('SG', 'MY', 'ID', 'PH', 'TH', 'VN', 'IN'))
    FROM features
    UNION ALL
    SELECT 'tenure_months_between', count(tenure_months), count(*) FILTER (tenure_months NOT BETWEEN 0 AND 60)
    FROM features
    UNION ALL
    SELECT 'watch_minutes_avg_not_null', count(*), count(*) - count(watch_minutes_avg) FROM features
    UNION ALL
    SELECT
        'watch_minutes_avg_between',
        count(watch_minutes_avg),
        count(*) FILTER (watch_minutes_avg NOT BETWEEN 0 AND 300)
    FROM features
    UNION ALL
    SELECT 'support_tickets_between', count(tickets), count(*) FILTER (tickets NOT BETWEEN 0 AND 50)
    FROM features
)
SELECT
    *,
    100 * unexpected_count / greatest(checked_rows, 1) AS unexpected_percent,
    unexpected_count = 0 AS passed,
    max(unexpected_count) OVER () = 0 AS batch_passed
FROM counts
