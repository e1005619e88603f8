WITH traffic AS (
    SELECT
        country,
        unnest([3, 5, 10]) AS lift_points,
        count(*) AS n,
        count(*) FILTER (completed) / count(*) AS p,
        max(watch_started::DATE) - min(watch_started::DATE) + 1 AS days
    FROM watch_events
    WHERE country IS NOT NULL AND watch_started IS NOT NULL AND completed IS NOT NULL
    GROUP BY country
),
rates AS (
    SELECT *, CASE WHEN round(p + lift_points / 100, 12) <= 1 THEN p + lift_points / 100 END AS q, (p + q) / 2 AS m
    FROM traffic
)
SELECT
    country,
    lift_points,
    p AS baseline_rate,
    n / days AS daily_sessions,
    ceil(
        pow(1.96 * sqrt(2 * m * (1 - m)) + 0.842 * sqrt(p * (1 - p) + q * (1 - q)), 2) / pow(q - p, 2)
    )::BIGINT AS sessions_per_arm,
    (2 * sessions_per_arm * days + n - 1) // n AS days_needed
FROM rates
