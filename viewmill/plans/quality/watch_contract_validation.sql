WITH nulls AS (
    UNPIVOT (
        SELECT count(*) - count(COLUMNS(* EXCLUDE (subtitle_lang, received_at))) FROM watch_events
    ) ON COLUMNS(*) INTO NAME field VALUE violations
),
counts(field, rule, violations) AS (
    SELECT field, 'not_null', violations FROM nulls
    UNION ALL
    SELECT 'event_id', 'unique', count(event_id) - count(DISTINCT event_id) FROM watch_events
    UNION ALL
    SELECT 'watch_minutes', 'min', count(*) FROM watch_events WHERE watch_minutes < 1
    UNION ALL
    SELECT 'device', 'allowed_values', count(*)
    FROM watch_events
    WHERE device NOT IN ('Mobile', 'TV', 'Web', 'Tablet')
    UNION ALL
    SELECT 'country', 'allowed_values', count(*)
    FROM watch_events
    WHERE country NOT IN ('SG', 'MY', 'ID', 'PH', 'TH', 'VN', 'IN')
    UNION ALL
    SELECT 'completed_status', 'allowed_values', count(*)
    FROM watch_events
    WHERE completed_status NOT IN ('not_started', 'in_progress', 'completed')
    UNION ALL
    SELECT 'subtitle_lang', 'allowed_values', count(*)
    FROM watch_events
    WHERE subtitle_lang NOT IN ('en', 'ms', 'id', 'tl', 'th', 'vi', 'hi', 'ta')
)
SELECT *, CASE WHEN violations = 0 THEN 'pass' ELSE 'fail' END AS status FROM counts
UNION ALL
SELECT 'received_at', 'extra_field', 0, 'info'
