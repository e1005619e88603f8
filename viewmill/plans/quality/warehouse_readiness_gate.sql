WITH counts(check_name, total_rows, failing_rows) AS (
    SELECT 'user_id_unique', count(*), count(*) - count(DISTINCT user_id) FROM users
    UNION ALL
    SELECT
        'user_country_known',
        count(*),
        count(*) FILTER (coalesce(country, '') NOT IN ('SG', 'MY', 'ID', 'PH', 'TH', 'VN', 'IN'))
    FROM users
    UNION ALL
    SELECT 'user_plan_known', count(*), count(*) FILTER (coalesce(plan, '') NOT IN ('Free', 'Basic', 'Premium'))
    FROM users
    UNION ALL
    SELECT 'minutes_non_negative', count(*), count(*) FILTER (coalesce(watch_minutes, -1) < 0)
    FROM watch_events
    UNION ALL
    SELECT 'event_user_known', count(*), count(*) - count(u.user_id)
    FROM watch_events e
    LEFT JOIN users u ON u.user_id = e.user_id
    UNION ALL
    SELECT 'minutes_present', count(*), count(*) - count(watch_minutes) FROM watch_events
    UNION ALL
    SELECT 'amount_present', count(*), count(*) - count(amount_sgd) FROM subscriptions
),
judged AS (
    SELECT
        *,
        CASE WHEN check_name LIKE '%present' THEN failing_rows * 20 < total_rows ELSE failing_rows = 0 END AS passed
    FROM counts
)
SELECT *, CASE WHEN bool_and(passed) OVER () THEN 'SERVING' ELSE 'HELD' END AS verdict FROM judged
