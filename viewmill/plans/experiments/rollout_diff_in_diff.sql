WITH views AS (
    SELECT country, watch_minutes AS x, device = 'TV' AS treated, watch_started >= TIMESTAMP '2025-01-01' AS later
    FROM watch_events
    WHERE country IS NOT NULL AND watch_started IS NOT NULL AND watch_minutes BETWEEN 1 AND 300
        AND device IN ('Mobile', 'TV', 'Tablet', 'Web')
)
SELECT
    country,
    count(*) AS sessions,
    avg(x) FILTER (treated AND NOT later) AS treated_before,
    avg(x) FILTER (treated AND later) AS treated_after,
    avg(x) FILTER (NOT treated AND NOT later) AS control_before,
    avg(x) FILTER (NOT treated AND later) AS control_after,
    round((treated_after - treated_before) - (control_after - control_before), 9) AS effect
FROM views
GROUP BY country
