-- None of these zones has changed its offset since 1990.
WITH shifted AS (
    SELECT
        *,
        (
            watch_started + to_minutes(
                CASE
                    WHEN country IN ('SG', 'MY', 'PH') THEN 480
                    WHEN country IN ('ID', 'TH', 'VN') THEN 420
                    WHEN country = 'IN' THEN 330
                    ELSE 0
                END
            )
        )::DATE AS local_date
    FROM watch_events
    WHERE watch_started IS NOT NULL
)
SELECT
    coalesce(country, 'unknown') AS country,
    local_date,
    isodow(local_date)::INTEGER AS weekday,
    count(watch_minutes) AS sessions,
    coalesce(sum(watch_minutes), 0)::BIGINT AS total_minutes,
    count(*) FILTER (local_date <> watch_started::DATE) AS moved_rows
FROM shifted
GROUP BY 1, 2
