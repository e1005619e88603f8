WITH sessions AS (
    SELECT
        coalesce(country, 'unknown') AS market,
        device,
        watch_minutes,
        count(device) OVER (PARTITION BY market, device) AS uses
    FROM watch_events
    WHERE watch_minutes BETWEEN 1 AND 300
)
SELECT
    market AS country,
    list_sum(max(watch_minutes, 2))::BIGINT AS longest_minutes,
    max(watch_minutes) - min(watch_minutes) AS minutes_range,
    first(device ORDER BY uses DESC, device) AS usual_device
FROM sessions
GROUP BY market
