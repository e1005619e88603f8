WITH graded AS (
    SELECT
        coalesce(root_cause, 'unknown') AS root_cause,
        coalesce(on_call, 'unknown') AS on_call,
        CASE
            WHEN data_loss OR (revenue_impact AND workaround_exists IS NOT TRUE) THEN 'SEV1'
            WHEN revenue_impact OR users_affected_pct >= 10 THEN 'SEV2'
            WHEN users_affected_pct >= 1 OR workaround_exists IS NOT TRUE THEN 'SEV3'
            ELSE 'SEV4'
        END AS severity,
        coalesce(date_diff('microsecond', list_min(action_times), list_max(action_times)) // 60000000, 0) AS minutes
    FROM (SELECT incident.* FROM query_log WHERE incident IS NOT NULL)
)
SELECT
    root_cause,
    on_call,
    severity,
    count(*) AS incidents,
    count(*) FILTER (severity <= 'SEV2') AS pages,
    sum(minutes) / 60 AS total_hours,
    max(minutes) AS longest_minutes
FROM graded
GROUP BY ALL
