WITH latest(source, expected_hours, latest_at) AS (
    SELECT 'watch_events', 1, max(received_at) FROM watch_events WHERE received_at <= DATE '2025-07-01'
    UNION ALL
    SELECT 'assistant_requests', 1, max(requested_at)
    FROM assistant_requests
    WHERE requested_at <= DATE '2025-07-01'
    UNION ALL
    SELECT 'query_log', 6, max(started_at) FROM query_log WHERE started_at <= DATE '2025-07-01'
    UNION ALL
    SELECT 'subscription_events', 24, max(occurred_at)
    FROM subscription_events
    WHERE occurred_at <= DATE '2025-07-01'
    UNION ALL
    SELECT 'support_tickets', 24, max(created_at) FROM support_tickets WHERE created_at <= DATE '2025-07-01'
)
SELECT
    *,
    date_diff('microsecond', latest_at, TIMESTAMP '2025-07-01') / 3600e6 AS elapsed_hours,
    CASE
        WHEN elapsed_hours <= expected_hours THEN 'ok'
        WHEN elapsed_hours <= 2 * expected_hours THEN 'late'
        ELSE 'critical'
    END AS freshness
FROM latest
