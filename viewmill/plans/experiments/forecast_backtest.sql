WITH RECURSIVE titles AS (
    SELECT movie_id, histogram(date_diff('month', DATE '2024-01-01', watch_started)) AS views
    FROM watch_events
    WHERE movie_id IS NOT NULL AND watch_started >= DATE '2024-01-01' AND watch_started < DATE '2025-07-01'
    GROUP BY movie_id
),
series AS (
    SELECT movie_id, list_transform(range(18), lambda i: coalesce(views[i], 0)::DOUBLE) AS y FROM titles
),
holt(movie_id, y, n, level, trend) AS (
    SELECT movie_id, y, 1, y[1], y[2] - y[1] FROM series
    UNION ALL
    SELECT
        movie_id,
        y,
        n + 1,
        (y[n + 1] + level + trend) / 2,
        0.2 * ((y[n + 1] + level + trend) / 2 - level) + 0.8 * trend
    FROM holt
    WHERE n < 15
),
folds AS (
    SELECT movie_id, y, n, level, trend, regr_slope(y[i], i) AS slope, regr_intercept(y[i], i) AS intercept
    FROM (SELECT *, unnest(range(1, n + 1)) AS i FROM holt WHERE n IN (6, 9, 12, 15))
    GROUP BY ALL
),
rolled AS (
    SELECT *, (y[n - 2] + y[n - 1] + y[n]) / 3 AS r1, (y[n - 1] + y[n] + r1) / 3 AS r2, (y[n] + r1 + r2) / 3 AS r3
    FROM folds
)
SELECT
    movie_id,
    (n // 3 - 1)::INTEGER AS fold,
    round(avg(abs(y[n + h] - y[n])), 9) AS last_mae,
    round(avg(abs(y[n + h] - [r1, r2, r3][h])), 9) AS rolling_mae,
    round(avg(abs(y[n + h] - intercept - slope * (n + h))), 9) AS trend_mae,
    round(avg(abs(y[n + h] - level - h * trend)), 9) AS holt_mae
FROM (SELECT *, unnest([1, 2, 3]) AS h FROM rolled)
GROUP BY movie_id, n
