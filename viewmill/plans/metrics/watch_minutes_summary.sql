WITH timed AS (
    SELECT coalesce(device, 'unknown') AS device, watch_minutes AS x
    FROM watch_events
    WHERE watch_minutes IS NOT NULL
),
quartiles AS (
    SELECT
        device,
        quantile_cont(x::DOUBLE, 0.25) AS q1,
        quantile_cont(x::DOUBLE, 0.5) AS median,
        quantile_cont(x::DOUBLE, 0.75) AS q3
    FROM timed
    GROUP BY device
),
fenced AS (
    SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM timed
    JOIN quartiles USING (device)
)
SELECT
    device,
    count(*) AS sessions,
    avg(x) AS mean_minutes,
    stddev_samp(x) AS stddev_minutes,
    min(x) AS min_minutes,
    max(x) AS max_minutes,
    q1,
    median,
    q3,
    min(x) FILTER (inside) AS whisker_low,
    max(x) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS outliers,
    mean_minutes - 1.96 * stddev_minutes / sqrt(sessions) AS ci_low,
    mean_minutes + 1.96 * stddev_minutes / sqrt(sessions) AS ci_high
FROM fenced
GROUP BY device, q1, median, q3
