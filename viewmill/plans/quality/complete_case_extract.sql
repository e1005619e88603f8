WITH marked AS (
    SELECT coalesce(country, 'unknown') AS market, list_value(*COLUMNS('^gap_')) AS gaps
    FROM (
        SELECT country, (COLUMNS(*) IS NULL AND avg((COLUMNS(*) IS NULL)::INT) OVER () <= 0.5) AS "gap_\0"
        FROM watch_events
    )
)
SELECT
    market AS country,
    count(*) AS total_rows,
    count(*) FILTER (NOT list_contains(gaps, true)) AS kept_rows,
    100 * kept_rows / total_rows AS kept_pct
FROM marked
GROUP BY market
