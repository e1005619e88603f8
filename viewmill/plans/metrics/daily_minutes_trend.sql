WITH days AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY country ORDER BY event_date) AS place,
        count(*) OVER (PARTITION BY country) AS places
    FROM (
        SELECT country, watch_started::DATE AS event_date, sum(watch_minutes)::BIGINT AS total_minutes
        FROM watch_events
        WHERE country IS NOT NULL AND watch_started IS NOT NULL AND watch_minutes IS NOT NULL
        GROUP BY 1, 2
    )
)
SELECT
    country,
    event_date,
    total_minutes,
    total_minutes - lag(total_minutes) OVER series AS change,
    (sum(total_minutes) OVER series)::BIGINT AS running_total,
    CASE WHEN place >= 7 THEN avg(total_minutes) OVER (series ROWS 6 PRECEDING) END AS rolling_mean,
    (
        SELECT sum(p.total_minutes * pow(0.75, d.place - p.place)) / sum(pow(0.75, d.place - p.place))
        FROM days p
        WHERE p.country = d.country AND p.place <= d.place
    ) AS smoothed,
    total_minutes - CASE
        WHEN place IN (1, places) THEN avg(total_minutes) OVER (PARTITION BY country)
        ELSE avg(total_minutes) OVER (series ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)
    END AS detrended,
    (
        SELECT 100 * (d.total_minutes - p.total_minutes) / nullif(p.total_minutes, 0)
        FROM days p
        WHERE p.country = d.country AND year(p.event_date) = year(d.event_date) - 1
            AND strftime(p.event_date, '%m-%d') = strftime(d.event_date, '%m-%d')
    ) AS yearly_change_pct
FROM days d
WINDOW series AS (PARTITION BY country ORDER BY event_date)
