WITH actions AS (
    SELECT query_id, incident.*, unnest(incident.action_times) AS acted_at FROM query_log
)
SELECT
    query_id,
    CASE
        WHEN data_loss OR (revenue_impact AND workaround_exists IS NOT TRUE) THEN 'SEV1'
        WHEN revenue_impact OR users_affected_pct >= 10 THEN 'SEV2'
        WHEN users_affected_pct >= 1 OR workaround_exists IS NOT TRUE THEN 'SEV3'
        ELSE 'SEV4'
    END AS severity,
    (row_number() OVER in_order)::INTEGER AS step,
    acted_at,
    date_diff('microsecond', min(acted_at) OVER in_order, acted_at) // 60000000 AS elapsed_minutes
FROM actions
WHERE acted_at IS NOT NULL
WINDOW in_order AS (PARTITION BY query_id ORDER BY acted_at)
