WITH views AS (
    SELECT row_number() OVER () AS view_number, event_id, user_id, watch_started FROM watch_events
)
SELECT
    event_id,
    v.user_id,
    watch_started,
    subscription_id,
    CASE WHEN subscription_id IS NULL THEN 'Unknown' ELSE s.plan END AS plan_at_time,
    u.plan AS current_plan
FROM views v
LEFT JOIN subscriptions s
    ON s.user_id = v.user_id AND start_date <= watch_started AND watch_started < coalesce(end_date, DATE '9999-12-31')
LEFT JOIN users u ON u.user_id = v.user_id
QUALIFY row_number() OVER (PARTITION BY view_number ORDER BY start_date, subscription_id) = 1
