WITH busy AS (
    SELECT watch_started::DATE AS event_date, count(*) AS n, max(watch_started) AS latest
    FROM watch_events
    WHERE watch_started IS NOT NULL
    GROUP BY 1
),
calendar AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date
    FROM busy
),
days AS (
    SELECT event_date, coalesce(n, 0) AS row_count, max(latest) OVER (ORDER BY event_date) AS latest
    FROM calendar
    LEFT JOIN busy USING (event_date)
),
measured AS (
    SELECT
        event_date,
        row_count,
        avg(row_count) OVER week AS history_mean,
        round(
            coalesce((row_count - avg(row_count) OVER week) / nullif(stddev_samp(row_count) OVER week, 0), 0), 6
        ) AS z_score,
        date_diff('microsecond', latest, event_date + INTERVAL 26 HOUR) / 3600e6 AS elapsed_hours
    FROM days
    WINDOW week AS (ORDER BY event_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT
    event_date,
    row_count,
    history_mean,
    z_score,
    abs(z_score) > 2 AS volume_anomaly,
    elapsed_hours,
    CASE WHEN elapsed_hours <= 25 THEN 'ok' WHEN elapsed_hours <= 50 THEN 'late' ELSE 'critical' END AS freshness,
    CASE
        WHEN elapsed_hours > 50 OR z_score < -10 THEN 'P1'
        WHEN elapsed_hours > 25 OR abs(z_score) > 2 THEN 'P2'
        ELSE 'P3'
    END AS severity
FROM measured
