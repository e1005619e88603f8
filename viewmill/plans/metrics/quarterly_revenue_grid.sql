WITH views AS (
    SELECT
        coalesce(u.country, 'unknown') AS country,
        quarter(watch_started) AS watched_in,
        unnest([1, 2, 3, 4]) AS number,
        CASE WHEN completed AND plan = 'Premium' THEN 0.43 WHEN completed AND plan = 'Basic' THEN 0.2967 END AS earned
    FROM watch_events
    JOIN users u USING (user_id)
    WHERE year(watch_started) = 2024
),
grid AS (
    SELECT country, 'Q' || number AS quarter, coalesce(sum(earned) FILTER (watched_in = number), 0) AS total
    FROM views
    GROUP BY ALL
)
SELECT
    country,
    quarter,
    total::DOUBLE AS revenue_sgd,
    (total - lag(total) OVER (PARTITION BY country ORDER BY quarter))::DOUBLE AS change_sgd
FROM grid
