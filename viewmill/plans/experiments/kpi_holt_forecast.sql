WITH RECURSIVE months AS (
    SELECT i, (DATE '2024-01-01' + to_months(i::INTEGER))::DATE AS first_day FROM range(18) r(i)
),
facts AS (
    SELECT user_id, 'watch_minutes' AS metric, i, watch_minutes::DOUBLE AS amount
    FROM watch_events
    JOIN months ON date_trunc('month', watch_started) = first_day
    UNION ALL
    SELECT user_id, 'tickets', i, 1
    FROM support_tickets
    JOIN months ON date_trunc('month', created_at) = first_day
    UNION ALL
    SELECT user_id, 'mrr_sgd', i, amount_sgd
    FROM subscriptions
    JOIN months ON start_date <= first_day AND (end_date IS NULL OR first_day < end_date)
    UNION ALL
    SELECT user_id, unnest(['watch_minutes', 'tickets', 'mrr_sgd']), i, 0
    FROM (SELECT user_id, unnest(range(18)) AS i FROM users)
),
series AS (
    SELECT country, metric, list(y ORDER BY i) AS y
    FROM (
        SELECT country, metric, i, sum(amount) AS y
        FROM facts
        JOIN users USING (user_id)
        WHERE country IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
),
holt(country, metric, y, seen, level, trend, errors) AS (
    SELECT country, metric, y, 1, y[1], y[2] - y[1], []::DOUBLE[] FROM series
    UNION ALL
    SELECT
        country,
        metric,
        y,
        seen + 1,
        (y[seen + 1] + level + trend) / 2,
        0.2 * ((y[seen + 1] + level + trend) / 2 - level) + 0.8 * trend,
        list_append(errors, y[seen + 1] - level - trend)
    FROM holt
    WHERE seen < 18
),
ahead AS (
    SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS horizon, 2 * list_stddev_pop(errors[4:]) AS band
    FROM holt
    WHERE seen = 18
)
SELECT
    country,
    metric,
    horizon,
    round(level + horizon * trend, 6) AS forecast,
    round(level + horizon * trend - band, 6) AS lower_bound,
    round(level + horizon * trend + band, 6) AS upper_bound
FROM ahead
